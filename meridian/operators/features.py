"""Feature engineering with train-fitted state.

Each ``fit_*`` function computes its state on the rows it is given (normally the train side) in one
aggregate pass and returns a fitted object whose ``transform`` adds columns, so train and test are
scored by the same fitted state and every row keeps its own features and label.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meridian.operators.ordering import number_rows


@dataclass(frozen=True)
class StringIndex:
    """Category -> index, most frequent first (ties by value in code-point order).

    ``labels`` is a table ``(column, value, index)``; ``sizes`` the number of categories of each column.
    """

    labels: DataFrame
    sizes: dict[str, int]

    def transform(self, df: DataFrame, suffix: str = "_index") -> DataFrame:
        """Add each column's index as a double; null and values never seen when fitting get the number of categories."""
        for c, size in self.sizes.items():
            own = self.labels.where(F.col("column") == c).select(F.col("value").alias("_m_value"), F.col("index").alias("_m_index"))
            df = (
                df.join(own, F.col(c).cast("string") == F.col("_m_value"), "left")
                .withColumn(f"{c}{suffix}", F.coalesce("_m_index", F.lit(float(size)))).drop("_m_value", "_m_index")
            )
        return df


def fit_string_index(df: DataFrame, cols: Sequence[str]) -> StringIndex:
    """Count every category of every column in one pass and rank them."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in cols])
    counts = (
        df.select(F.inline(pairs)).where(F.col("value").isNotNull())
        .groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    )
    ranked = number_rows(counts, [F.desc("n"), "value"], ["column"], name="position")
    labels = ranked.select("column", "value", (F.col("position") - 1).cast("double").alias("index"))
    sizes = {r["column"]: r["n"] for r in labels.groupBy("column").agg(F.count(F.lit(1)).alias("n")).collect()}
    return StringIndex(labels, {c: sizes.get(c, 0) for c in cols})


def one_hot(index: Column, categories: int) -> Column:
    """Indicator list of ``categories - 1`` doubles; the last category and unseen values are all zeros."""
    if categories < 2:
        return F.array().cast("array<double>")
    return F.transform(F.sequence(F.lit(0), F.lit(categories - 2)), lambda i: (index == i).cast("double"))


@dataclass(frozen=True)
class MinMaxScale:
    """``(x - min) / (max - min)`` with train min and max; a constant column gives 0.5."""

    bounds: dict[str, tuple]

    def scaled(self, col: str) -> Column:
        lo, hi = self.bounds[col]
        x = F.col(col).cast("double")
        if lo is None:
            return F.lit(None).cast("double")
        if hi == lo:
            return F.when(x.isNotNull(), F.lit(0.5))
        return (x - F.lit(lo)) / F.lit(hi - lo)

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({c: self.scaled(c) for c in self.bounds})


def fit_minmax(df: DataFrame, cols: Sequence[str]) -> MinMaxScale:
    """Train minimum and maximum of each column, in one pass."""
    r = df.agg(*[F.min(F.col(c).cast("double")).alias(f"{c}__lo") for c in cols],
               *[F.max(F.col(c).cast("double")).alias(f"{c}__hi") for c in cols]).collect()[0]
    return MinMaxScale({c: (r[f"{c}__lo"], r[f"{c}__hi"]) for c in cols})


@dataclass(frozen=True)
class StandardScale:
    """``(x - mean) / sd`` with train mean and sample standard deviation; ``sd = 0`` gives 0."""

    moments: dict[str, tuple]

    def scaled(self, col: str) -> Column:
        mean, sd = self.moments[col]
        x = F.col(col).cast("double")
        if mean is None:
            return F.lit(None).cast("double")
        if not sd:
            return F.when(x.isNotNull(), F.lit(0.0))
        return (x - F.lit(mean)) / F.lit(sd)

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({c: self.scaled(c) for c in self.moments})


def fit_standard(df: DataFrame, cols: Sequence[str]) -> StandardScale:
    """Train mean and sample standard deviation of each column, in one pass."""
    r = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"{c}__m") for c in cols],
               *[F.stddev_samp(F.col(c).cast("double")).alias(f"{c}__s") for c in cols]).collect()[0]
    return StandardScale({c: (r[f"{c}__m"], r[f"{c}__s"]) for c in cols})


def assemble_features(cols: Sequence[str]) -> Column:
    """The listed scalar columns, in order, as one ``array<double>``."""
    return F.array(*[F.col(c).cast("double") for c in cols])


def product_feature(cols: Sequence[str]) -> Column:
    """The product of several columns, for example volume = length * width * height."""
    out = F.col(cols[0])
    for c in cols[1:]:
        out = out * F.col(c)
    return out


def binary_label(col: str, positive: str) -> Column:
    """1.0 when the column equals ``positive``, else 0.0 (null too)."""
    return F.when(F.col(col) == F.lit(positive), F.lit(1.0)).otherwise(F.lit(0.0))
