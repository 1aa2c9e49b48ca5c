"""Projection, selection and set operators."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns in bulk (names may contain spaces); column order is kept."""
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present)


def prune_columns(df: DataFrame, keep: Sequence[str] | None = None, drop: Iterable[str] = ()) -> DataFrame:
    """Keep only ``keep`` (in that order) and/or drop ``drop``."""
    out = df.select(*keep) if keep is not None else df
    return out.drop(*list(drop))


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Names of numeric columns, in table order."""
    skip = set(exclude)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name not in skip]


def membership_filter(df: DataFrame, col: str, values: Sequence) -> DataFrame:
    """Rows whose ``col`` is one of ``values``."""
    return df.where(F.col(col).isin(list(values)))


def append_rows(a: DataFrame, b: DataFrame) -> DataFrame:
    """Positional UNION ALL, with ``b`` cast to ``a``'s column types first."""
    aligned = b.select(*[F.col(bn).cast(af.dataType).alias(af.name) for bn, af in zip(b.columns, a.schema.fields)])
    return a.union(aligned)


def subtract_rows(a: DataFrame, b: DataFrame) -> DataFrame:
    """EXCEPT DISTINCT: the distinct rows of ``a`` that are not in ``b``."""
    return a.subtract(b)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, made longer as long as ``df`` has a column of that name in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def preview(df: DataFrame, n: int = 5, order: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows, in ``order`` when given (a top-n, not a full sort)."""
    return (df.orderBy(*order) if order else df).limit(n)


def materialize_small(df: DataFrame) -> DataFrame:
    """Compute a small result now (a report of a few dozen rows) so cached inputs can be released."""
    return df.sparkSession.createDataFrame(df.collect(), df.schema)


def sql_over_view(df: DataFrame, name: str, sql: str) -> DataFrame:
    """Expose ``df`` as the session view ``name`` and answer ``sql`` over it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(sql)


def with_row_key(df: DataFrame, cols: Sequence[str], name: str = "row_key") -> DataFrame:
    """A stable row identity from a set of columns that is unique per row.

    Unlike ``monotonically_increasing_id`` it does not depend on partitioning, so separately
    derived tables can be joined on it.  Nulls are encoded with a marker so that a null and an
    empty string give different keys.
    """
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in cols]
    return df.withColumn(name, F.md5(F.concat_ws("\u0001", *parts)))
