"""Customers of the shop: how valuable each one is, and how many come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meridian.functions.numeric import money_cents
from meridian.functions.time import parse_sales_time
from meridian.operators.ordering import running_total
from meridian.plans.sales import read_sales


def purchases_of(sales: DataFrame) -> DataFrame:
    """``transaction_id``, ``customer_id``, ``day`` and ``cents`` of every purchase with a valid time, repeated rows once."""
    rows = sales.select("transaction_id", "customer_id", F.to_date(parse_sales_time("txn_time")).alias("day"), money_cents("total_amount").alias("cents"))
    return rows.where("day is not null").dropDuplicates(["transaction_id"])


def relative_scores(df: DataFrame, columns: dict[str, str], levels: int = 5) -> DataFrame:
    """Add a score from 1 to ``levels`` for each of ``columns`` (value column: score column): the share of rows below.

    Rows with equal values score alike.  Each column's distinct values are counted and ranked in ranges, so the table is
    never sorted in one task.
    """
    total = df.count()
    for value, score in columns.items():
        ranked = running_total(df.groupBy(value).agg(F.count(F.lit(1)).alias("same")), "same", [value], name="upto")
        level = (F.lit(1) + F.floor(F.lit(levels) * (F.col("upto") - F.col("same")) / F.lit(max(total, 1)))).cast("int")
        df = df.join(ranked.select(value, level.alias(score)), value)
    return df


def rfm_scores_of(sales: DataFrame) -> DataFrame:
    """Recency, frequency and money spent of every customer, each with a score from 1 to 5 among all customers."""
    customers = purchases_of(sales).groupBy("customer_id").agg(
        F.max("day").alias("last_purchase"), F.count(F.lit(1)).alias("purchases"), F.coalesce(F.sum("cents"), F.lit(0)).alias("cents"))
    scored = relative_scores(customers.checkpoint(), {"last_purchase": "recency_score", "purchases": "frequency_score", "cents": "monetary_score"})
    return scored.select("customer_id", "last_purchase", "purchases", (F.col("cents") / 100.0).alias("spent"), "recency_score", "frequency_score", "monetary_score")


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of every customer with a purchase, to choose whom to address."""
    return rfm_scores_of(read_sales(spark, data_dir))


def retention_of(sales: DataFrame) -> DataFrame:
    """Per month of first purchase and later month: size of the cohort, how many of it bought, and their share.

    Purchases are reduced to one row per customer and month before anything is compared.
    """
    months = sales.select("customer_id", F.trunc(parse_sales_time("txn_time"), "month").alias("month")).where("month is not null").distinct()
    first = F.min("month").over(Window.partitionBy("customer_id"))
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    active = months.withColumn("cohort_month", first).groupBy("cohort_month", since.cast("int").alias("months_since")).agg(F.count(F.lit(1)).alias("active_customers"))
    # every customer is active in the first month
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return active.select("cohort_month", "months_since", size.alias("cohort_size"), "active_customers", (F.col("active_customers") / size).alias("retention"))


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each month's new customers who buy again in every later month."""
    return retention_of(read_sales(spark, data_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

_VALID_SQL = r"""
  SELECT *, try_strptime(CASE WHEN regexp_full_match(txn_time, '\d{1,2}/\d{1,2}/\d{2} \d{1,2}:\d{2}')
                         THEN regexp_replace(txn_time, '/(\d{2}) ', '/20\1 ') END, '%-m/%-d/%Y %-H:%M') AS ts
  FROM online_transactions"""

CUSTOMER_RFM_SCORES_SQL = f"""
WITH v AS (SELECT DISTINCT ON (transaction_id) * FROM ({_VALID_SQL}) WHERE ts IS NOT NULL),
c AS (SELECT customer_id, CAST(max(ts) AS DATE) AS last_purchase, count(*) AS purchases,
             coalesce(sum(CAST(total_amount AS DECIMAL(18,2))), 0) AS spent FROM v GROUP BY customer_id)
SELECT customer_id, last_purchase, purchases, CAST(spent AS DOUBLE) AS spent,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_purchase) - 1) // count(*) OVER () AS INT) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY purchases) - 1) // count(*) OVER () AS INT) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY spent) - 1) // count(*) OVER () AS INT) AS monetary_score
FROM c"""

CUSTOMER_RETENTION_SQL = f"""
WITH m AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', ts) AS DATE) AS month FROM ({_VALID_SQL}) WHERE ts IS NOT NULL),
f AS (SELECT *, min(month) OVER (PARTITION BY customer_id) AS cohort_month FROM m),
s AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM f GROUP BY 1)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INT) AS months_since, cohort_size, count(*) AS active_customers,
       count(*) / cohort_size AS retention
FROM f JOIN s USING (cohort_month) GROUP BY cohort_month, month, cohort_size"""
