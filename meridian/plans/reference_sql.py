"""Builders for the DuckDB reference statements of the profiling and cleaning jobs.

The statements restate, in plain SQL over the raw tables, what a job returns; tests compare the
Spark jobs with them.  Exact quantiles here use ranks (``row_number``) directly from their
definition: the p-quantile is the smallest value with at least p*n values at or below it.
"""

from __future__ import annotations

from collections.abc import Sequence


def quote(name: str) -> str:
    """A double-quoted SQL identifier."""
    return '"' + name.replace('"', '""') + '"'


def long_values(table: str, cols: Sequence[str]) -> str:
    """``("column", value)`` rows of the given columns as doubles, nulls dropped."""
    return " UNION ALL ".join(
        f"SELECT '{c}' AS \"column\", CAST({quote(c)} AS DOUBLE) AS value FROM {table} WHERE {quote(c)} IS NOT NULL"
        for c in cols
    )


def quantiles(table: str, cols: Sequence[str], probs: Sequence[float] = (0.25, 0.5, 0.75)) -> str:
    """``("column", q25, q50, q75)`` exact discrete quantiles."""
    picks = ", ".join(
        f"min(value) FILTER (WHERE rn >= {p} * n) AS q{round(p * 100):02d}" for p in probs
    )
    return f"""SELECT "column", {picks} FROM (
      SELECT "column", value, row_number() OVER (PARTITION BY "column" ORDER BY value) AS rn,
             count(*) OVER (PARTITION BY "column") AS n FROM ({long_values(table, cols)})) GROUP BY "column" """


def fences(table: str, cols: Sequence[str], k: float = 1.5) -> str:
    """``("column", q1, median, q3, lower_fence, upper_fence)``."""
    return f"""SELECT "column", q25 AS q1, q50 AS median, q75 AS q3, q25 - {k} * (q75 - q25) AS lower_fence,
      q75 + {k} * (q75 - q25) AS upper_fence FROM ({quantiles(table, cols)})"""


def fence_value(table: str, cols: Sequence[str], col: str, field: str) -> str:
    """A scalar subquery for one fence statistic of one column."""
    return f"""(SELECT {field} FROM ({fences(table, cols)}) WHERE "column" = '{col}')"""


def select_all(table_cols: Sequence[str], replaced: dict[str, str]) -> str:
    """A select list of the table's columns with some replaced by expressions."""
    return ", ".join(f"{replaced[c]} AS {quote(c)}" if c in replaced else quote(c) for c in table_cols)


def capped(table: str, table_cols: Sequence[str], cols: Sequence[str]) -> str:
    """Rows with ``cols`` clamped to their fences, other columns unchanged."""
    rep = {}
    for c in cols:
        lo, hi = fence_value(table, cols, c, "lower_fence"), fence_value(table, cols, c, "upper_fence")
        rep[c] = f"CASE WHEN {quote(c)} < {lo} THEN {lo} WHEN {quote(c)} > {hi} THEN {hi} ELSE {quote(c)} END"
    return f"SELECT {select_all(table_cols, rep)} FROM {table}"


def outlier_share(table: str, cols: Sequence[str], k: float = 1.5) -> str:
    """Per column: q1, q3, fences and ``100 * outliers / all rows``."""
    return f"""SELECT f."column", q1, q3, lower_fence, upper_fence,
      count(*) FILTER (WHERE value < lower_fence OR value > upper_fence) * 100.0
        / (SELECT count(*) FROM {table}) AS outlier_pct
    FROM ({fences(table, cols, k)}) f JOIN ({long_values(table, cols)}) u ON f."column" = u."column"
    GROUP BY f."column", q1, q3, lower_fence, upper_fence"""


def correlations(source: str, cols: Sequence[str]) -> str:
    """``(col_a, col_b, corr)`` for every ordered pair over ``source`` (a subquery)."""
    cells = []
    for i, a in enumerate(cols):
        for b in cols[i:]:
            both = f"{quote(a)} IS NOT NULL AND {quote(b)} IS NOT NULL"
            va = f"var_samp({quote(a)}) FILTER (WHERE {both})"
            vb = f"var_samp({quote(b)}) FILTER (WHERE {both})"
            if a == b:
                expr = f"CASE WHEN var_samp({quote(a)}) > 0 THEN 1.0 END"
            else:
                expr = (f"CASE WHEN {va} > 0 AND {vb} > 0 THEN covar_samp({quote(a)}, {quote(b)}) / sqrt({va} * {vb}) "
                        f"END")
            cells.append((a, b, expr))
    select = ", ".join(f"{e} AS {quote(a + '|' + b)}" for a, b, e in cells)
    names = ", ".join(quote(a + "|" + b) for a, b, _ in cells)
    return f"""WITH w AS (SELECT {select} FROM ({source})),
    p AS (SELECT * FROM w UNPIVOT INCLUDE NULLS (corr FOR pair IN ({names})))
    SELECT split_part(pair, '|', 1) AS col_a, split_part(pair, '|', 2) AS col_b, CAST(corr AS DOUBLE) AS corr FROM p
    UNION ALL
    SELECT split_part(pair, '|', 2), split_part(pair, '|', 1), CAST(corr AS DOUBLE) FROM p
    WHERE split_part(pair, '|', 1) <> split_part(pair, '|', 2)"""


def summary_stats(table: str, cols: Sequence[str]) -> str:
    """``("column", statistic, value)`` with mean, sample sd, min, max and population variance."""
    return f"""
WITH s AS (SELECT "column", avg(value) AS mean, stddev_samp(value) AS stddev, min(value) AS min,
                  max(value) AS max, var_pop(value) AS var
           FROM ({long_values(table, cols)}) GROUP BY "column")
SELECT "column", statistic, CAST(value AS DOUBLE) AS value
FROM s UNPIVOT INCLUDE NULLS (value FOR statistic IN (mean, stddev, min, max, var))"""


def histograms(table: str, cols: Sequence[str], bins: int = 50) -> str:
    """``("column", bin, lower, upper, count)`` equal-width histograms."""
    return f"""
WITH u AS ({long_values(table, cols)}),
r AS (SELECT "column", min(value) AS lo, max(value) AS hi FROM u GROUP BY "column"),
b AS (SELECT u."column", lo, hi,
             CASE WHEN hi = lo THEN 1
                  ELSE least({bins}, 1 + CAST(floor({bins} * (value - lo) / (hi - lo)) AS INT)) END AS bin
      FROM u JOIN r ON u."column" = r."column")
SELECT "column", CAST(bin AS INT) AS bin, lo + (bin - 1) * ((hi - lo) / {bins}) AS lower,
       lo + bin * ((hi - lo) / {bins}) AS upper, count(*) AS count
FROM b GROUP BY "column", bin, lo, hi"""


def box_stats(table: str, cols: Sequence[str], k: float = 1.5) -> str:
    """Per column: quartiles, whisker ends inside the fences and the outlier share."""
    return f"""
SELECT f."column", q1, median, q3,
       min(value) FILTER (WHERE value >= lower_fence) AS whisker_low,
       max(value) FILTER (WHERE value <= upper_fence) AS whisker_high,
       count(*) FILTER (WHERE value < lower_fence OR value > upper_fence) * 100.0
         / (SELECT count(*) FROM {table}) AS outlier_pct
FROM ({fences(table, cols, k)}) f JOIN ({long_values(table, cols)}) u ON f."column" = u."column"
GROUP BY f."column", q1, median, q3, lower_fence, upper_fence"""


def null_report(table: str, cols: Sequence[str]) -> str:
    """``("column", null_count)`` for every column."""
    return " UNION ALL ".join(
        f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE {quote(c)} IS NULL) AS null_count FROM {table}"
        for c in cols
    )
