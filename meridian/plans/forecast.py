"""Forecasting the daily revenue of every location."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.functions.numeric import money_cents_sum
from meridian.functions.time import parse_sales_time
from meridian.plans.sales import read_sales
from meridian.session import checkpoint_root

HORIZON = 28  # days


def weekday_factors(daily: DataFrame, first: dt.date, last: dt.date) -> list[float]:
    """Revenue of each weekday, Monday first, relative to an average day from ``first`` to ``last``.

    Weekdays differ by chance too.  Their differences are drawn towards zero by the share that chance explains, down to
    none, so that revenue without a weekly pattern gets a flat forecast.
    """
    totals = daily.where(F.col("day") <= last).groupBy("day").agg((F.sum("cents") / 100).alias("revenue"))
    rows = totals.groupBy(F.weekday("day").alias("weekday")).agg(F.sum("revenue").alias("sum"), F.sum(F.col("revenue") ** 2).alias("squares")).collect()
    # days without any purchase count as well
    days = np.array([((last - first).days - (k - first.weekday()) % 7) // 7 + 1 for k in range(7)], float)
    if days.min() < 2:
        return [1.0] * 7
    sums, squares = np.zeros(7), np.zeros(7)
    for row in rows:
        sums[row["weekday"]], squares[row["weekday"]] = row["sum"], row["squares"]
    means, overall = sums / days, sums.sum() / days.sum()
    chance = np.mean((squares / days - means**2) / (days - 1))
    differences = np.sum((means - overall) ** 2) / 6
    if overall <= 0 or differences <= chance:
        return [1.0] * 7
    return [float(x) for x in 1 + (1 - chance / differences) * (means / overall - 1)]


def revenue_forecast_of(sales: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Predicted revenue of every location for ``horizon`` days before and after the last purchase date.

    A location's mean daily revenue is spread over the days by the weekly pattern of all locations.  The days before are a
    test: their means and pattern come from earlier purchases only, and the actual revenue stands beside them.
    Locations without an earlier purchase are left out; purchases without a location are one of their own.
    """
    bought = sales.select("customer_location", F.to_date(parse_sales_time("txn_time")).alias("day"), "total_amount").where("day is not null")
    daily = bought.groupBy("customer_location", "day").agg(F.coalesce(money_cents_sum("total_amount"), F.lit(0)).alias("cents")).checkpoint()
    first, last = daily.agg(F.min("day"), F.max("day")).first()
    if last is None:
        first = last = dt.date(1970, 1, 1)  # no purchase, so no row either
    cut = last - dt.timedelta(days=horizon)
    early = F.col("day") <= F.lit(cut)

    locations = daily.groupBy("customer_location").agg(
        F.count_if(early).alias("early_days"), F.sum(F.when(early, F.col("cents"))).alias("early"), F.sum("cents").alias("all"),
        F.map_from_entries(F.collect_list(F.when(~early, F.struct("day", "cents")))).alias("late")).where("early_days > 0")
    days = F.sequence(F.lit(cut + dt.timedelta(days=1)), F.lit(last + dt.timedelta(days=horizon)))
    rows = locations.withColumn("day", F.explode(days)).withColumn("tested", F.col("day") <= F.lit(last))

    def predicted(total: str, until: dt.date):
        factors = F.array(*[F.lit(x) for x in weekday_factors(daily, first, until)])
        return F.col(total) / 100 / ((until - first).days + 1) * F.get(factors, F.weekday("day"))

    return rows.select(
        "customer_location", "day", F.when(F.col("tested"), "backtest").otherwise("forecast").alias("period"),
        F.when(F.col("tested"), F.coalesce(F.try_element_at("late", F.col("day")), F.lit(0)) / 100).alias("actual_revenue"),
        F.when(F.col("tested"), predicted("early", cut)).otherwise(predicted("all", last)).alias("predicted_revenue"))


def location_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four weeks of daily revenue forecasts per location, beside a test on the last four weeks."""
    checkpoint_root(spark)
    return revenue_forecast_of(read_sales(spark, data_dir))
