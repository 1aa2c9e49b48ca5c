"""Sales reporting over the shop's transaction export.

Money is summed in whole cents (exact, so totals do not depend on partitioning) and reported as double.  Text times are parsed as described in ``meridian.functions.time``; rows whose time is not
valid keep null date parts and form their own group.  Locations, categories and payment methods are
grouped exactly as stored (case and trailing spaces matter, null is a group).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from meridian.functions.numeric import money_cents_sum, money_sum, unit_draw
from meridian.functions.time import with_sales_time_parts
from meridian.operators.aggregate import grouped_total, top_k
from meridian.operators.profile import table_overview
from meridian.operators.relational import preview, sql_over_view
from meridian.session import table_path, work_folder
from meridian.sources.files import csv_scan, csv_sink

# The export's columns, declared rather than inferred.
SALES_SCHEMA = StructType([
    StructField("transaction_id", LongType()),
    StructField("txn_time", StringType()),
    StructField("customer_id", LongType()),
    StructField("customer_location", StringType()),
    StructField("customer_age", IntegerType()),
    StructField("customer_gender", StringType()),
    StructField("product_category", StringType()),
    StructField("payment_method", StringType()),
    StructField("total_amount", DoubleType()),
])

# Output names of the six category counts, keyed by the category text they count.
CATEGORY_COUNTS = {
    "Beauty & Personal Care": "beauty_care_count",
    "Books": "books_count",
    "Clothing": "clothing_count",
    "Electronics": "electronics_count",
    "Home & Kitchen": "home_kitchen_count",
    "Sports & Outdoors": "sports_outdoors_count",
}

FEATURE_KEY = ["year", "month", "six_hour_batch", "customer_location"]
# Exact type of a money total.
MONEY_TOTAL = "decimal(28,2)"


def read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transaction export with its declared schema, from a data folder or from CSV files (``*.csv``) with a header."""
    if data_dir.endswith(".csv"):
        return csv_scan(spark, data_dir, SALES_SCHEMA, null_value="")
    return spark.read.schema(SALES_SCHEMA).parquet(table_path(data_dir, "online_transactions"))


def parsed_sales(sales: DataFrame) -> DataFrame:
    """The export plus transaction_date, year, month, hour and six_hour_batch."""
    return with_sales_time_parts(sales, "txn_time")


# ---------------------------------------------------------------- generic reports over a sales frame

def revenue_by_location_of(sales: DataFrame) -> DataFrame:
    """Total revenue per customer location of a sales frame."""
    return grouped_total(sales, ["customer_location"], "total_amount", "total_revenue")


def monthly_spending_of(parsed: DataFrame) -> DataFrame:
    """Total spending per (year, month) of a parsed sales frame."""
    return grouped_total(parsed, ["year", "month"], "total_amount", "monthly_spending")


def top_customers_of(sales: DataFrame, k: int = 10, name: str = "total_transaction_value") -> DataFrame:
    """The k customers with the highest total, ties by customer id."""
    totals = grouped_total(sales, ["customer_id"], "total_amount", name)
    return top_k(totals, [F.desc_nulls_last(name), F.asc("customer_id")], k)


def top_locations_of(sales: DataFrame, k: int = 5) -> DataFrame:
    """The k locations with the highest revenue, ties by location text."""
    totals = revenue_by_location_of(sales)
    return top_k(totals, [F.desc_nulls_last("total_revenue"), F.asc_nulls_last("customer_location")], k)


def popular_categories_of(sales: DataFrame, k: int = 5) -> DataFrame:
    """The k categories with the most rows, ties by category text."""
    counts = sales.groupBy("product_category").agg(F.count(F.lit(1)).alias("total_sales"))
    return top_k(counts, [F.desc("total_sales"), F.asc_nulls_last("product_category")], k)


def payment_method_usage_of(sales: DataFrame) -> DataFrame:
    """Rows and revenue per payment method, highest revenue first."""
    usage = sales.groupBy("payment_method").agg(
        F.count(F.lit(1)).alias("total_transactions"), money_sum("total_amount").alias("total_revenue")
    )
    return usage.orderBy(F.desc_nulls_last("total_revenue"), F.asc_nulls_last("payment_method"))


def growth_sql(current: str, previous: str) -> str:
    """Growth in percent between two exact decimals, rounded once, half away from zero, to two decimals.

    Whole numbers keep the quotient exact: a decimal division would round before the result is rounded.
    """
    change = f"(CAST({current} * 100 AS DECIMAL(20,0)) - CAST({previous} * 100 AS DECIMAL(20,0))) * 10000"
    base = f"CAST({previous} * 100 AS DECIMAL(20,0))"
    return (f"CASE WHEN {previous} <> 0 THEN SIGN({change}) * SIGN({base}) "
            f"* ((2 * ABS({change}) + ABS({base})) DIV (2 * ABS({base}))) / 100D END")


def month_over_month_growth_of(parsed: DataFrame) -> DataFrame:
    """Monthly revenue, the previous month present in the data, and growth in percent.

    Months are first reduced to one row each, so the ordered window runs over a few dozen rows.
    The undated group is its own window partition, so it is never the previous month of another
    and has no previous month itself.  Growth is computed on exact decimals and rounded half away
    from zero; a zero or missing previous revenue gives null.
    """
    monthly = parsed.groupBy("year", "month").agg(
        (money_cents_sum("total_amount").cast("decimal(28,0)") / F.lit(100)).cast(MONEY_TOTAL).alias("_rev")
    )
    w = Window.partitionBy(F.col("year").isNull()).orderBy("year", "month")
    prev = F.lag("_rev").over(w)
    growth = F.expr(growth_sql("_rev", "_prev"))
    return (
        monthly.withColumn("_prev", prev)
        .select(
            F.col("year"),
            F.col("month"),
            F.col("_rev").cast("double").alias("monthly_revenue"),
            F.col("_prev").cast("double").alias("previous_month_revenue"),
            growth.cast("double").alias("revenue_growth_percentage"),
        )
        .orderBy(F.asc_nulls_first("year"), F.asc_nulls_first("month"))
    )


def six_hour_features_of(parsed: DataFrame) -> DataFrame:
    """Per (year, month, six_hour_batch, location): mean age, revenue, gender and category counts."""
    gender, category = F.col("customer_gender"), F.col("product_category")
    return parsed.groupBy(*FEATURE_KEY).agg(
        F.avg("customer_age").alias("avg_customer_age"),
        money_sum("total_amount").alias("total_revenue"),
        F.count_if(gender == "Male").alias("male_count"),
        F.count_if(gender == "Female").alias("female_count"),
        *[F.count_if(category == value).alias(name) for value, name in CATEGORY_COUNTS.items()],
    )


# ---------------------------------------------------------------- jobs over a data folder

def revenue_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total revenue per customer location."""
    return revenue_by_location_of(read_sales(spark, data_dir))


def monthly_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total spending per calendar year and month of the purchase time."""
    return monthly_spending_of(parsed_sales(read_sales(spark, data_dir)))


def top_customers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k customers with the highest total transaction value."""
    return top_customers_of(read_sales(spark, data_dir), k)


def top_locations_by_revenue(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k customer locations with the highest total revenue."""
    return top_locations_of(read_sales(spark, data_dir), k)


def month_over_month_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue with the previous month's revenue and the percentage growth."""
    return month_over_month_growth_of(parsed_sales(read_sales(spark, data_dir)))


def popular_categories(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k product categories with the most sales rows."""
    return popular_categories_of(read_sales(spark, data_dir), k)


def payment_method_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions and revenue per payment method, highest revenue first."""
    return payment_method_usage_of(read_sales(spark, data_dir))


def transaction_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first n sales rows in transaction id order."""
    return preview(read_sales(spark, data_dir), n, ["transaction_id"])


def parse_transaction_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase date, year, month, hour and six-hour batch of every sales row."""
    parsed = parsed_sales(read_sales(spark, data_dir).select("transaction_id", "txn_time"))
    return parsed.select("transaction_id", "txn_time", "transaction_date", "year", "month", "hour", "six_hour_batch")


def sales_table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, column count and each column's name and type for the sales export."""
    return table_overview(read_sales(spark, data_dir))


def six_hour_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six-hour, per-location feature rows of the sales export."""
    return six_hour_features_of(parsed_sales(read_sales(spark, data_dir)))


# ---------------------------------------------------------------- multi-output jobs

REPORT_COLUMNS = "report string, customer_location string, year int, month int, customer_id bigint, amount double"


def run_sales_report_export(spark: SparkSession, src: str, out: str) -> DataFrame:
    """Write ``total_revenue_by_location``, ``monthly_spending_trends`` and ``top_10_customers`` as CSV
    folders with headers under ``out`` (failing if any exists) and return their rows, read back.

    The parsed export is cached for the three reports and released afterwards.
    """
    parsed = parsed_sales(read_sales(spark, src)).select(
        "customer_location", "customer_id", "total_amount", "year", "month"
    ).persist()
    try:
        csv_sink(revenue_by_location_of(parsed), f"{out}/total_revenue_by_location")
        csv_sink(monthly_spending_of(parsed), f"{out}/monthly_spending_trends")
        csv_sink(top_customers_of(parsed, 10), f"{out}/top_10_customers")
    finally:
        parsed.unpersist()
    loc = csv_scan(spark, f"{out}/total_revenue_by_location", "customer_location string, total_revenue double")
    mon = csv_scan(spark, f"{out}/monthly_spending_trends", "year int, month int, monthly_spending double")
    top = csv_scan(spark, f"{out}/top_10_customers", "customer_id bigint, total_transaction_value double")
    n = F.lit(None)
    return (
        loc.select(F.lit("revenue_by_location").alias("report"), "customer_location", n.cast("int").alias("year"),
                   n.cast("int").alias("month"), n.cast("bigint").alias("customer_id"),
                   F.col("total_revenue").alias("amount"))
        .unionByName(mon.select(F.lit("monthly_spending").alias("report"), n.cast("string").alias("customer_location"),
                                "year", "month", n.cast("bigint").alias("customer_id"),
                                F.col("monthly_spending").alias("amount")))
        .unionByName(top.select(F.lit("top_10_customers").alias("report"), n.cast("string").alias("customer_location"),
                                n.cast("int").alias("year"), n.cast("int").alias("month"), "customer_id",
                                F.col("total_transaction_value").alias("amount")))
    )


def sales_report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three sales reports, written to a fresh folder of the shared work area and read back."""
    return run_sales_report_export(spark, data_dir, work_folder(spark, "sales-report-export"))


# The five reports of the SQL job, each answered as SQL over the view ``sales_data``.
SALES_SQL_REPORTS = {
    "top_locations_by_revenue": """
        SELECT customer_location AS label, CAST(SUM(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS amount
        FROM sales_data GROUP BY customer_location
        ORDER BY amount DESC NULLS LAST, label ASC NULLS LAST LIMIT 5""",
    "month_over_month_growth": f"""
        WITH m AS (SELECT year, month, SUM(CAST(total_amount AS DECIMAL(18,2))) AS rev
                   FROM sales_data GROUP BY year, month),
             d AS (SELECT year, month, rev, LAG(rev) OVER (PARTITION BY year IS NULL ORDER BY year, month) AS prev
                   FROM m)
        SELECT year, month, CAST(rev AS DOUBLE) AS amount, CAST(prev AS DOUBLE) AS previous_amount,
               CAST({growth_sql('rev', 'prev')} AS DOUBLE) AS growth_pct
        FROM d ORDER BY year ASC NULLS FIRST, month ASC NULLS FIRST""",
    "popular_categories": """
        SELECT product_category AS label, COUNT(*) AS n FROM sales_data GROUP BY product_category
        ORDER BY n DESC, label ASC NULLS LAST LIMIT 5""",
    "top_spenders": """
        SELECT CAST(customer_id AS STRING) AS label,
               CAST(SUM(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS amount, customer_id
        FROM sales_data GROUP BY customer_id
        ORDER BY amount DESC NULLS LAST, customer_id ASC LIMIT 5""",
    "payment_method_usage": """
        SELECT payment_method AS label, COUNT(*) AS n,
               CAST(SUM(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS amount
        FROM sales_data GROUP BY payment_method
        ORDER BY amount DESC NULLS LAST, label ASC NULLS LAST""",
}

SQL_REPORT_COLUMNS = ["report", "label", "year", "month", "n", "amount", "previous_amount", "growth_pct"]
_SQL_REPORT_TYPES = {"label": "string", "year": "int", "month": "int", "n": "bigint", "amount": "double",
                     "previous_amount": "double", "growth_pct": "double"}


def sales_sql_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five SQL reports over the parsed export exposed as the view ``sales_data``, tagged by report."""
    parsed = parsed_sales(read_sales(spark, data_dir))
    out = None
    for name, sql in SALES_SQL_REPORTS.items():
        rep = sql_over_view(parsed, "sales_data", sql)
        cols = [F.lit(name).alias("report")] + [
            (F.col(c) if c in rep.columns else F.lit(None)).cast(t).alias(c) for c, t in _SQL_REPORT_TYPES.items()
        ]
        rep = rep.select(*cols)
        out = rep if out is None else out.unionByName(rep)
    return out


FEATURE_EXPORT_COLUMNS = [*FEATURE_KEY, "avg_customer_age", "total_revenue", "male_count", "female_count",
                          *CATEGORY_COUNTS.values()]


def split_feature_rows(features: DataFrame, train: float = 0.75, seed: int = 42) -> DataFrame:
    """Split whole feature rows (aggregated first, so a group is never divided) about 75/25 by a
    seeded hash of the group key."""
    draw = unit_draw(seed, *FEATURE_KEY)
    return features.withColumn("split", F.when(draw < F.lit(train), F.lit("train")).otherwise(F.lit("test")))


def run_six_hour_feature_export(spark: SparkSession, src: str, out: str, seed: int = 42) -> DataFrame:
    """Aggregate, split and write ``train_data`` and ``test_data`` CSV folders (failing if they exist)."""
    split = split_feature_rows(six_hour_features(spark, src), seed=seed).persist()
    try:
        csv_sink(split.where(F.col("split") == "train").drop("split"), f"{out}/train_data")
        csv_sink(split.where(F.col("split") == "test").drop("split"), f"{out}/test_data")
    finally:
        split.unpersist()
    schema = ("year int, month int, six_hour_batch bigint, customer_location string, avg_customer_age double, "
              "total_revenue double, male_count bigint, female_count bigint, beauty_care_count bigint, "
              "books_count bigint, clothing_count bigint, electronics_count bigint, home_kitchen_count bigint, "
              "sports_outdoors_count bigint")
    train = csv_scan(spark, f"{out}/train_data", schema).withColumn("split", F.lit("train"))
    test = csv_scan(spark, f"{out}/test_data", schema).withColumn("split", F.lit("test"))
    return train.unionByName(test)


def six_hour_feature_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six-hour feature rows split 75/25, written to a fresh work folder and read back."""
    return run_six_hour_feature_export(spark, data_dir, work_folder(spark, "six-hour-feature-export"))


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)
# Each statement states what one job returns over the raw tables; the tests run them in DuckDB and
# compare with the Spark jobs.

# The export with its text time parsed: valid M/d/yy H:mm text gives a zone-less timestamp.
PARSED_SALES_SQL = r"""parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(txn_time, '\d{1,2}/\d{1,2}/\d{2} \d{1,2}:\d{2}')
          AND TRY_CAST(split_part(split_part(txn_time, ' ', 2), ':', 1) AS INT) <= 23
          AND TRY_CAST(split_part(split_part(txn_time, ' ', 2), ':', 2) AS INT) <= 59
    THEN TRY_CAST(printf('%04d-%02d-%02d %02d:%02d:00',
          2000 + TRY_CAST(split_part(split_part(txn_time, ' ', 1), '/', 3) AS INT),
          TRY_CAST(split_part(txn_time, '/', 1) AS INT),
          TRY_CAST(split_part(txn_time, '/', 2) AS INT),
          TRY_CAST(split_part(split_part(txn_time, ' ', 2), ':', 1) AS INT),
          TRY_CAST(split_part(split_part(txn_time, ' ', 2), ':', 2) AS INT)) AS TIMESTAMP) END AS ts
  FROM online_transactions)"""

REVENUE_BY_LOCATION_SQL = """
SELECT customer_location, CAST(SUM(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS total_revenue
FROM online_transactions GROUP BY customer_location"""

MONTHLY_SPENDING_SQL = f"""
WITH {PARSED_SALES_SQL}
SELECT CAST(year(ts) AS INT) AS year, CAST(month(ts) AS INT) AS month,
       CAST(SUM(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS monthly_spending
FROM parsed GROUP BY 1, 2"""

TOP_CUSTOMERS_SQL = """
SELECT customer_id, CAST(SUM(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS total_transaction_value
FROM online_transactions GROUP BY customer_id
ORDER BY total_transaction_value DESC NULLS LAST, customer_id LIMIT 10"""

TOP_LOCATIONS_BY_REVENUE_SQL = """
SELECT customer_location, CAST(SUM(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS total_revenue
FROM online_transactions GROUP BY customer_location
ORDER BY total_revenue DESC NULLS LAST, customer_location ASC NULLS LAST LIMIT 5"""

MONTH_OVER_MONTH_GROWTH_SQL = f"""
WITH {PARSED_SALES_SQL},
m AS (SELECT CAST(year(ts) AS INT) AS year, CAST(month(ts) AS INT) AS month,
             SUM(CAST(total_amount AS DECIMAL(18,2))) AS rev FROM parsed GROUP BY 1, 2),
d AS (SELECT year, month, rev, LAG(rev) OVER (ORDER BY year, month) AS prev FROM m WHERE year IS NOT NULL)
SELECT year, month, CAST(rev AS DOUBLE) AS monthly_revenue, CAST(prev AS DOUBLE) AS previous_month_revenue,
       CAST(CASE WHEN prev <> 0 THEN round((rev - prev) * 100 / prev, 2) END AS DOUBLE) AS revenue_growth_percentage
FROM d
UNION ALL
SELECT year, month, CAST(rev AS DOUBLE), NULL, NULL FROM m WHERE year IS NULL
ORDER BY year NULLS FIRST, month NULLS FIRST"""

POPULAR_CATEGORIES_SQL = """
SELECT product_category, COUNT(*) AS total_sales FROM online_transactions GROUP BY product_category
ORDER BY total_sales DESC, product_category ASC NULLS LAST LIMIT 5"""

PAYMENT_METHOD_USAGE_SQL = """
SELECT payment_method, COUNT(*) AS total_transactions,
       CAST(SUM(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS total_revenue
FROM online_transactions GROUP BY payment_method
ORDER BY total_revenue DESC NULLS LAST, payment_method ASC NULLS LAST"""

TRANSACTION_PREVIEW_SQL = """
SELECT * FROM online_transactions ORDER BY transaction_id LIMIT 5"""

PARSE_TRANSACTION_TIMES_SQL = f"""
WITH {PARSED_SALES_SQL}
SELECT transaction_id, txn_time, CAST(ts AS DATE) AS transaction_date, CAST(year(ts) AS INT) AS year,
       CAST(month(ts) AS INT) AS month, CAST(hour(ts) AS INT) AS hour,
       CAST(floor(hour(ts) / 6) AS BIGINT) AS six_hour_batch
FROM parsed"""

SIX_HOUR_FEATURES_SQL = f"""
WITH {PARSED_SALES_SQL}
SELECT CAST(year(ts) AS INT) AS year, CAST(month(ts) AS INT) AS month,
       CAST(floor(hour(ts) / 6) AS BIGINT) AS six_hour_batch, customer_location,
       avg(customer_age) AS avg_customer_age,
       CAST(SUM(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS total_revenue,
       count(*) FILTER (WHERE customer_gender = 'Male') AS male_count,
       count(*) FILTER (WHERE customer_gender = 'Female') AS female_count,
       count(*) FILTER (WHERE product_category = 'Beauty & Personal Care') AS beauty_care_count,
       count(*) FILTER (WHERE product_category = 'Books') AS books_count,
       count(*) FILTER (WHERE product_category = 'Clothing') AS clothing_count,
       count(*) FILTER (WHERE product_category = 'Electronics') AS electronics_count,
       count(*) FILTER (WHERE product_category = 'Home & Kitchen') AS home_kitchen_count,
       count(*) FILTER (WHERE product_category = 'Sports & Outdoors') AS sports_outdoors_count
FROM parsed GROUP BY 1, 2, 3, 4"""

SALES_REPORT_EXPORT_SQL = f"""
SELECT 'revenue_by_location' AS report, customer_location, CAST(NULL AS INT) AS year, CAST(NULL AS INT) AS month,
       CAST(NULL AS BIGINT) AS customer_id, total_revenue AS amount FROM ({REVENUE_BY_LOCATION_SQL})
UNION ALL
SELECT 'monthly_spending', NULL, year, month, NULL, monthly_spending FROM ({MONTHLY_SPENDING_SQL})
UNION ALL
SELECT 'top_10_customers', NULL, NULL, NULL, customer_id, total_transaction_value FROM ({TOP_CUSTOMERS_SQL})"""

SALES_SQL_REPORTS_SQL = f"""
SELECT 'top_locations_by_revenue' AS report, customer_location AS label, CAST(NULL AS INT) AS year,
       CAST(NULL AS INT) AS month, CAST(NULL AS BIGINT) AS n, total_revenue AS amount,
       CAST(NULL AS DOUBLE) AS previous_amount, CAST(NULL AS DOUBLE) AS growth_pct
FROM ({TOP_LOCATIONS_BY_REVENUE_SQL})
UNION ALL
SELECT 'month_over_month_growth', NULL, year, month, NULL, monthly_revenue, previous_month_revenue,
       revenue_growth_percentage FROM ({MONTH_OVER_MONTH_GROWTH_SQL})
UNION ALL
SELECT 'popular_categories', product_category, NULL, NULL, total_sales, NULL, NULL, NULL
FROM ({POPULAR_CATEGORIES_SQL})
UNION ALL
SELECT 'top_spenders', CAST(customer_id AS VARCHAR), NULL, NULL, NULL, total_transaction_value, NULL, NULL
FROM ({TOP_CUSTOMERS_SQL.replace("LIMIT 10", "LIMIT 5")})
UNION ALL
SELECT 'payment_method_usage', payment_method, NULL, NULL, total_transactions, total_revenue, NULL, NULL
FROM ({PAYMENT_METHOD_USAGE_SQL})"""

SALES_TABLE_OVERVIEW_SQL = """
SELECT CAST(ordinal_position AS INT) AS column_position, column_name,
       CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double' WHEN 'VARCHAR' THEN 'string'
                      WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END AS column_type,
       (SELECT count(*) FROM online_transactions) AS row_count,
       CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'online_transactions') AS INT)
         AS column_count
FROM information_schema.columns WHERE table_name = 'online_transactions'"""
