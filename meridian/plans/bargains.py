"""Gems offered far below the price that their weight, cut, color and clarity suggest."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.plans.gems import CATEGORICAL, read_gems


@dataclass(frozen=True)
class CategoryLine:
    """Least squares on one number and the values of some categories: a slope, and an amount for every value."""

    start: float
    slope: float
    number: str
    amounts: dict[str, dict[str | None, float]]

    def predicted(self) -> Column:
        """The fitted value; null for a category value that the fit hasn't seen."""
        out = F.lit(self.start) + F.lit(self.slope) * F.col(self.number)
        for column, amounts in self.amounts.items():
            # a null is a value like any other; keys get a mark, so that it can't be mistaken for a text
            keys = F.create_map(*[x for value, amount in amounts.items() for x in (F.lit("-" if value is None else f"={value}"), F.lit(amount))])
            out = out + F.element_at(keys, F.when(F.col(column).isNull(), "-").otherwise(F.concat(F.lit("="), F.col(column))))
        return out


def fit_category_line(df: DataFrame, target: str, number: str, categories: Sequence[str]) -> CategoryLine | None:
    """Ordinary least squares with intercept of ``target`` on ``number`` and an indicator for each value of ``categories``.

    Rows are added up by combination of categories, so the whole table takes part, and the equations have as many
    terms as there are different values, whatever the number of rows.  Among equally good fits, as indicators of a column
    always sum to one, the one with the smallest terms is taken; fitted values are the same.  None without rows.
    """
    x, y = F.col(number).cast("double"), F.col(target).cast("double")
    rows = df.where(x.isNotNull() & y.isNotNull())
    groups = rows.groupBy(*categories).agg(F.count(F.lit(1)).alias("n"), F.sum(x).alias("x"), F.sum(y).alias("y"), F.sum(x * x).alias("xx"), F.sum(x * y).alias("xy")).collect()
    if not groups:
        return None
    values = [(c, v) for c in categories for v in sorted({g[c] for g in groups}, key=lambda v: (v is not None, v or ""))]
    place = {key: 2 + k for k, key in enumerate(values)}
    left, right = np.zeros((2 + len(values), 2 + len(values))), np.zeros(2 + len(values))
    for g in groups:
        ones = [0, *[place[c, g[c]] for c in categories]]
        left[np.ix_(ones, ones)] += g["n"]
        left[1, ones] += g["x"]
        left[ones, 1] += g["x"]
        left[1, 1] += g["xx"]
        right[ones] += g["y"]
        right[1] += g["xy"]
    terms = np.linalg.lstsq(left, right, rcond=1e-12)[0]
    amounts = {c: {v: float(terms[place[c, v]]) for name, v in values if name == c} for c in categories}
    return CategoryLine(float(terms[0]), float(terms[1]), number, amounts)


def undervalued_gems_of(gems: DataFrame, deviations: float = 2.0) -> DataFrame:
    """Listings whose price is more than ``deviations`` standard errors below the fitted one, and by how much."""
    line = fit_category_line(gems, "price", "carat", CATEGORICAL)
    predicted = line.predicted() if line else F.lit(None).cast("double")
    fitted = gems.select("gem_id", "price", predicted.alias("predicted_price"))
    error = fitted.agg(F.sqrt(F.avg((F.col("price") - F.col("predicted_price")) ** 2))).first()[0]
    discount = F.col("predicted_price") - F.col("price")
    return fitted.where(discount > F.lit(deviations * (error or 0.0))).withColumn("discount", discount)


def undervalued_gems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Underpriced listings of a data folder's price list, or of CSV files (``*.csv``) with a header line."""
    return undervalued_gems_of(read_gems(spark, data_dir))
