"""Data profiling: overviews, null counts, summary statistics, outliers, distributions, correlations.

Every report is one or two aggregate passes over the table, whatever the number of columns: the
per-column expressions are built from the schema and evaluated together, and only small result
rows (a few numbers per column) ever reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meridian.operators.quantiles import Fence, iqr_fences


def _stack(row_df: DataFrame, structs: list[Column]) -> DataFrame:
    """Turn one wide row into many narrow rows."""
    return row_df.select(F.inline(F.array(*structs)))


def table_overview(df: DataFrame) -> DataFrame:
    """One row per column: position, name, type, plus the table's row and column counts."""
    fields = df.schema.fields
    structs = [
        F.struct(
            F.lit(i + 1).alias("column_position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("column_type"),
            F.col("row_count"),
            F.lit(len(fields)).alias("column_count"),
        )
        for i, f in enumerate(fields)
    ]
    return _stack(df.agg(F.count(F.lit(1)).alias("row_count")), structs)


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(column, value)`` for every distinct value of each column; null is a value of its own."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in cols])
    return df.select(F.inline(pairs)).distinct()


def null_report(df: DataFrame) -> DataFrame:
    """``(column, null_count)`` in table order; NaN is not null."""
    row = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    return _stack(row, [F.struct(F.lit(c).alias("column"), F.col(c).alias("null_count")) for c in df.columns])


SUMMARY_STATISTICS = ("mean", "stddev", "min", "max", "var")


def summary_stats(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(column, statistic, value)`` with mean, sample stddev, min, max and population variance."""
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [
            F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__stddev"),
            F.min(x).alias(f"{c}__min"),
            F.max(x).alias(f"{c}__max"),
            F.var_pop(x).alias(f"{c}__var"),
        ]
    structs = [
        F.struct(F.lit(c).alias("column"), F.lit(s).alias("statistic"), F.col(f"`{c}__{s}`").alias("value"))
        for c in cols
        for s in SUMMARY_STATISTICS
    ]
    return _stack(df.agg(*aggs), structs)


def column_range(df: DataFrame, col: str, prefix: str | None = None) -> DataFrame:
    """One row with the global minimum and maximum of a column."""
    name = prefix or col
    return df.agg(F.min(col).alias(f"min_{name}"), F.max(col).alias(f"max_{name}"))


def _lit(v) -> Column:
    return F.lit(None).cast("double") if v is None else F.lit(float(v))


def outlier_flag(col: str, fence: Fence) -> Column:
    """True when the value lies strictly outside the fences; never true for null."""
    if fence.lower is None:
        return F.lit(False)
    x = F.col(col)
    return x.isNotNull() & ((x < F.lit(fence.lower)) | (x > F.lit(fence.upper)))


def outlier_percentage(
    df: DataFrame, cols: Sequence[str], k: float = 1.5, rel_error: float = 0.0, fences: dict[str, Fence] | None = None
) -> DataFrame:
    """Per column: q1, q3, fences and ``100 * outliers / all rows`` (null rows in the denominator)."""
    fences = fences or iqr_fences(df, cols, k, rel_error)
    row = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(outlier_flag(c, fences[c])).alias(c) for c in cols],
    )
    structs = [
        F.struct(
            F.lit(c).alias("column"),
            _lit(fences[c].q1).alias("q1"),
            _lit(fences[c].q3).alias("q3"),
            _lit(fences[c].lower).alias("lower_fence"),
            _lit(fences[c].upper).alias("upper_fence"),
            F.try_divide(F.col(c) * F.lit(100.0), F.col("_rows")).alias("outlier_pct"),
        )
        for c in cols
    ]
    return _stack(row, structs)


def box_stats(df: DataFrame, cols: Sequence[str], k: float = 1.5) -> DataFrame:
    """Per column: exact quartiles, whisker ends inside the fences, and the outlier share."""
    fences = iqr_fences(df, cols, k)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in cols:
        f = fences[c]
        x = F.col(c).cast("double")
        if f.lower is None:
            aggs += [F.lit(None).cast("double").alias(f"{c}__lo"), F.lit(None).cast("double").alias(f"{c}__hi")]
        else:
            aggs += [
                F.min(F.when(x >= F.lit(f.lower), x)).alias(f"{c}__lo"),
                F.max(F.when(x <= F.lit(f.upper), x)).alias(f"{c}__hi"),
            ]
        aggs.append(F.count_if(outlier_flag(c, f)).alias(f"{c}__out"))
    structs = [
        F.struct(
            F.lit(c).alias("column"),
            _lit(fences[c].q1).alias("q1"),
            _lit(fences[c].median).alias("median"),
            _lit(fences[c].q3).alias("q3"),
            F.col(f"`{c}__lo`").alias("whisker_low"),
            F.col(f"`{c}__hi`").alias("whisker_high"),
            F.try_divide(F.col(f"`{c}__out`") * F.lit(100.0), F.col("_rows")).alias("outlier_pct"),
        )
        for c in cols
    ]
    return _stack(df.agg(*aggs), structs)


def category_distribution(df: DataFrame, col: str, name: str = "pct") -> DataFrame:
    """Percentage of rows per value (null a value of its own), most frequent first, ties by value.

    The table total is a scalar subquery, so no cross join and no driver round trip is needed.
    """
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.select(F.sum("_n")).scalar()
    return (
        counts.select(F.col(col), (F.col("_n") * F.lit(100.0) / total).alias(name), F.col("_n"))
        .orderBy(F.desc("_n"), F.asc_nulls_last(col))
        .drop("_n")
    )


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation ``(col_a, col_b, corr)`` of every ordered pair.

    Each row is unfolded into one ``(pair, a, b)`` row per column pair with both values present
    (pairwise deletion of nulls), and one small aggregate per pair runs in the same stage, folded
    map-side before the shuffle; this keeps the plan the same size whatever the number of columns.
    A pair with fewer than two rows or a constant side gives null instead of failing, and
    ``corr(a, a)`` is exactly 1.
    """
    pairs = list(combinations(cols, 2))
    spark = df.sparkSession
    if pairs:
        unfolded = df.select(F.inline(F.array(*[
            F.struct(F.lit(i).alias("pair"), F.col(a).cast("double").alias("a"), F.col(b).cast("double").alias("b"))
            for i, (a, b) in enumerate(pairs)
        ]))).where(F.col("a").isNotNull() & F.col("b").isNotNull())
        stats = unfolded.groupBy("pair").agg(
            F.try_divide(F.covar_samp("a", "b"), F.sqrt(F.var_samp("a") * F.var_samp("b"))).alias("corr")
        )
        names = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "pair int, col_a string, col_b string")
        off = F.broadcast(names).join(stats, "pair", "left")
        off_diagonal = off.select("col_a", "col_b", "corr").unionByName(
            off.select(F.col("col_b").alias("col_a"), F.col("col_a").alias("col_b"), "corr")
        )
    else:
        off_diagonal = None
    variances = df.agg(*[F.var_samp(F.col(c).cast("double")).alias(c) for c in cols])
    diagonal = _stack(variances, [
        F.struct(F.lit(c).alias("col_a"), F.lit(c).alias("col_b"),
                 F.when(F.col(f"`{c}`") > 0, F.lit(1.0)).alias("corr"))
        for c in cols
    ])
    return diagonal if off_diagonal is None else diagonal.unionByName(off_diagonal)


def correlated_pairs(df: DataFrame, cols: Sequence[str], threshold: float = 0.9) -> DataFrame:
    """Unordered pairs of different columns (``col_a < col_b``) with ``|corr| >= threshold``."""
    m = correlation_matrix(df, cols)
    return m.where((F.col("col_a") < F.col("col_b")) & (F.abs("corr") >= F.lit(threshold)))


def histogram(df: DataFrame, cols: Sequence[str], bins: int = 50) -> DataFrame:
    """Equal-width histogram ``(column, bin, lower, upper, count)`` of each column.

    Bin ``b = min(bins, 1 + floor(bins * (v - lo) / (hi - lo)))`` so the maximum is in the last bin; a
    constant column puts everything in bin 1.  Only bins with rows are returned.
    """
    rng = df.agg(*[F.min(F.col(c).cast("double")).alias(f"{c}__lo") for c in cols],
                 *[F.max(F.col(c).cast("double")).alias(f"{c}__hi") for c in cols]).collect()[0]
    lo = {c: rng[f"{c}__lo"] for c in cols}
    hi = {c: rng[f"{c}__hi"] for c in cols}
    bin_cols = []
    for c in cols:
        x = F.col(c).cast("double")
        if lo[c] is None:
            b = F.lit(None).cast("int")
        elif hi[c] == lo[c]:
            b = F.when(x.isNotNull(), F.lit(1))
        else:
            # least() skips nulls, so the null guard must come first
            b = F.when(x.isNotNull(), F.least(
                F.lit(bins),
                F.lit(1) + F.floor(F.lit(float(bins)) * (x - F.lit(lo[c])) / F.lit(hi[c] - lo[c])).cast("int"),
            ))
        bin_cols.append(b.cast("int").alias(c))
    counts = (
        df.select(*bin_cols)
        .unpivot([], list(cols), "column", "bin")
        .where(F.col("bin").isNotNull())
        .groupBy("column", "bin")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    present = [c for c in cols if lo[c] is not None]
    if not present:
        return counts.select("column", "bin", F.lit(None).cast("double").alias("lower"),
                             F.lit(None).cast("double").alias("upper"), "count")
    lo_map = F.create_map(*[x for c in present for x in (F.lit(c), F.lit(lo[c]))])
    w_map = F.create_map(*[x for c in present for x in (F.lit(c), F.lit((hi[c] - lo[c]) / bins))])
    lower = lo_map[F.col("column")] + (F.col("bin") - F.lit(1)) * w_map[F.col("column")]
    upper = lo_map[F.col("column")] + F.col("bin") * w_map[F.col("column")]
    return counts.select("column", "bin", lower.alias("lower"), upper.alias("upper"), "count")


def density_curve(df: DataFrame, value: str, by: str, points: int = 200, prebin: int | None = None) -> DataFrame:
    """Gaussian kernel density of ``value`` for each group of ``by`` on a shared grid.

    Grid: ``points`` evenly spaced values from the overall minimum to maximum.  Bandwidth per group
    is ``s * n^(-1/5)`` (Scott's rule, s the sample standard deviation).  Rows are first reduced to
    (group, distinct value, count), so the kernel is evaluated once per distinct value and grid point;
    the partial aggregation then folds the grid contributions before any shuffle.  For a continuous
    column with very many distinct values, ``prebin`` rounds values to the centres of that many
    equal-width bins first, bounding the work at ``prebin * points`` kernel evaluations per group
    (an approximation; the default is exact).  Null groups and those of equal values have no curve.
    """
    v = F.col(value).cast("double")
    lo, hi = df.agg(F.coalesce(F.min(v), F.lit(0.0)), F.coalesce(F.max(v), F.lit(0.0))).first()
    step = (hi - lo) / (points - 1) if points > 1 else 0.0
    groups = (
        df.groupBy(by).agg(F.count(v).alias("_n"), F.stddev_samp(v).alias("_s")).where("_s > 0")
        .select(by, "_n", (F.col("_s") * F.pow("_n", F.lit(-0.2))).alias("_h"))
    )
    if prebin and hi > lo:
        width = (hi - lo) / prebin
        v = F.lit(lo) + (F.least(F.floor((v - F.lit(lo)) / F.lit(width)), F.lit(prebin - 1)) + 0.5) * F.lit(width)
    distinct = df.where(F.col(value).isNotNull()).groupBy(by, v.alias("_v")).agg(F.count(F.lit(1)).alias("_w"))
    x = F.lit(lo) + F.col("point").cast("double") * F.lit(step)
    z = (x - F.col("_v")) / F.col("_h")
    kernel = F.col("_w") * F.exp(-(z * z) / F.lit(2.0)) / F.lit(math.sqrt(2 * math.pi))
    return (
        distinct.join(groups, by).withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
        .groupBy(by, "point", "_n", "_h").agg(F.sum(kernel).alias("_k"))
        .select(by, "point", x.alias("x"), (F.col("_k") / (F.col("_n") * F.col("_h"))).alias("density"))
    )
