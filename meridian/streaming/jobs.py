"""Incremental versions of the word-count, sales and access-log jobs and the rating enrichment.

Each ``streaming_*`` job reads a table of the data folder as a file stream, processes everything that
has arrived into a result table under a fresh work folder, and returns the result table.  The
``start_*`` functions take explicit source, result and checkpoint locations for long-running use:
called again with the same checkpoint they resume where the previous run stopped.  Read the totals that
they publish with ``meridian.streaming.runner.latest_totals``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.functions.numeric import money_sum
from meridian.functions.time import with_sales_time_parts
from meridian.operators.aggregate import top_k_per_group
from meridian.operators.joins import dedupe_greatest, salted_join
from meridian.plans import logs, movies, sales, text
from meridian.session import table_path, work_folder
from meridian.sources import records
from meridian.streaming.runner import append_rows, file_stream, latest_totals, publish_totals, run_until_caught_up


def _schema(spark: SparkSession, data_dir: str, name: str):
    return spark.read.parquet(table_path(data_dir, name)).schema


def _table_stream(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    # a pattern, even one with a single match, lets a stream read both a file and a folder of part files
    return file_stream(spark, f"{table_path(data_dir, name)[:-1]}[t]", _schema(spark, data_dir, name),
                       max_files_per_trigger=max_files)


# ---------------------------------------------------------------- streaming plans (stream -> stream)

def word_counts(lines: DataFrame) -> DataFrame:
    """Normalised word counts of a stream of text lines."""
    return text.word_count_normalized_of(lines)


def location_revenue(sales_rows: DataFrame) -> DataFrame:
    """Revenue per customer location of a stream of sales rows."""
    return sales_rows.groupBy("customer_location").agg(money_sum("total_amount").alias("total_revenue"))


def six_hour_features(sales_rows: DataFrame) -> DataFrame:
    """Six-hour, per-location features of a stream of sales rows."""
    return sales.six_hour_features_of(with_sales_time_parts(sales_rows, "txn_time"))


def hourly_window_counts(lines: DataFrame, watermark: str | None = None) -> DataFrame:
    """Hits per (calendar hour, ip).  Without a watermark no line is ever dropped for lateness (the
    state keeps every hour); with one, hours older than the watermark are finalised and dropped."""
    hits = lines.where(F.col("line").rlike(records.ACCESS_LOG_PATTERN)).select(
        F.regexp_extract("line", records.ACCESS_LOG_PATTERN, 1).alias("ip"),
        records.request_time("line").alias("ts"),
    ).where(F.col("ts").isNotNull())
    if watermark:
        hits = hits.withWatermark("ts", watermark)
    return hits.groupBy(F.window("ts", "1 hour").alias("w"), "ip").agg(F.count(F.lit(1)).alias("count")).select(
        F.col("w.start").alias("window_start"), "ip", "count"
    )


def hour_of_day_counts(lines: DataFrame) -> DataFrame:
    """Hits per (hour of day, ip) of a stream of log lines."""
    return logs.hourly_ip_counts_of(records.parse_access_log(lines))


def catalogue_of(movie_lines: DataFrame) -> DataFrame:
    """One catalogue record per movie id, from raw catalogue lines."""
    return dedupe_greatest(records.movie_records(movie_lines), "movie_id", movies.MOVIE_VALUES)


def enriched_ratings(rating_lines: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Stream-static join: each streamed rating record with its movie's catalogue fields.

    Micro-batches are planned without adaptive execution, so only the salt keeps a busy movie's ratings out of one task.
    """
    return salted_join(catalogue, records.rating_records(rating_lines), "movie_id", movies.MOVIE_VALUES, movies.RATING_VALUES)


# ---------------------------------------------------------------- jobs over a data folder

def _run_totals(spark, totals: DataFrame, name: str, publish=None) -> DataFrame:
    base = work_folder(spark, name)
    run_until_caught_up(publish_totals(totals, f"{base}/result", f"{base}/checkpoint", publish))
    return latest_totals(spark, f"{base}/result")


def streaming_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized word counts kept up to date as corpus lines arrive."""
    return _run_totals(spark, word_counts(_table_stream(spark, data_dir, text.CORPUS)), "streaming-word-count")


def streaming_location_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per location kept up to date as sales rows arrive."""
    rows = _table_stream(spark, data_dir, "online_transactions")
    return _run_totals(spark, location_revenue(rows), "streaming-location-revenue")


def streaming_six_hour_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six-hour, per-location features kept up to date; late rows join their own batch."""
    rows = _table_stream(spark, data_dir, "online_transactions")
    return _run_totals(spark, six_hour_features(rows), "streaming-six-hour-features")


def streaming_hourly_ip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits per calendar hour and address as log lines arrive; late lines still count."""
    lines = _table_stream(spark, data_dir, logs.ACCESS_LOG)
    return _run_totals(spark, hourly_window_counts(lines), "streaming-hourly-ip-counts")


def streaming_top_ips_per_hour(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k busiest addresses per hour of day, republished after every micro-batch."""
    lines = _table_stream(spark, data_dir, logs.ACCESS_LOG)
    def top(snapshot: DataFrame) -> DataFrame:
        return top_k_per_group(snapshot, ["hour"], [F.desc("count"), F.asc("ip")], k)

    return _run_totals(spark, hour_of_day_counts(lines), "streaming-top-ips-per-hour", publish=top)


def streaming_movie_rating_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings arriving as a stream, enriched with the fixed movie catalogue."""
    stream = _table_stream(spark, data_dir, "rating_lines")
    # the catalogue is fixed: de-duplicate it once and keep it cached for every micro-batch; counting
    # it materialises the cache, so the planner sees its real size when it picks the join (micro-batches
    # are planned without adaptive execution)
    catalogue = catalogue_of(spark.read.parquet(table_path(data_dir, "movie_lines")).select("line")).persist()
    catalogue.count()
    try:
        base = work_folder(spark, "streaming-movie-rating-join")
        run_until_caught_up(append_rows(enriched_ratings(stream, catalogue), f"{base}/result", f"{base}/checkpoint"))
    finally:
        catalogue.unpersist()
    return spark.read.parquet(f"{base}/result")


# ---------------------------------------------------------------- long-running, restartable jobs
# Each takes the source folder, the result table, the checkpoint folder and the source schema.  Run
# with ``available_now=True`` it processes what has arrived and stops; run again with the same
# checkpoint it continues where it stopped.  With ``available_now=False`` it keeps running.

def _start_totals(totals: DataFrame, result: str, checkpoint: str, available_now: bool, publish=None):
    return publish_totals(totals, result, checkpoint, publish, available_now=available_now)


def start_word_count(spark: SparkSession, source: str, result: str, checkpoint: str, schema,
                     available_now: bool = True, max_files_per_trigger: int | None = None):
    """Normalized word counts over text-line files arriving in ``source``."""
    lines = file_stream(spark, source, schema, max_files_per_trigger=max_files_per_trigger)
    return _start_totals(word_counts(lines), result, checkpoint, available_now)


def start_location_revenue(spark: SparkSession, source: str, result: str, checkpoint: str, schema,
                           available_now: bool = True, max_files_per_trigger: int | None = None):
    """Revenue per customer location over sales files arriving in ``source``."""
    rows = file_stream(spark, source, schema, max_files_per_trigger=max_files_per_trigger)
    return _start_totals(location_revenue(rows), result, checkpoint, available_now)


def start_six_hour_features(spark: SparkSession, source: str, result: str, checkpoint: str, schema,
                            available_now: bool = True, max_files_per_trigger: int | None = None):
    """Six-hour, per-location sales features over sales files arriving in ``source``."""
    rows = file_stream(spark, source, schema, max_files_per_trigger=max_files_per_trigger)
    return _start_totals(six_hour_features(rows), result, checkpoint, available_now)


def start_hourly_ip_counts(spark: SparkSession, source: str, result: str, checkpoint: str, schema,
                           available_now: bool = True, max_files_per_trigger: int | None = None,
                           watermark: str | None = None):
    """Hits per calendar hour and address over log files arriving in ``source``.

    Without ``watermark`` late lines always count, every hour stays in the state and the result
    table is republished with all hours after each micro-batch.  With a watermark such as
    ``"6 hours"`` an hour is finalised once the newest time seen is that far past its end: it is then
    appended to the result exactly once and dropped from the state, which stays bounded; lines later
    than the watermark are not counted.
    """
    lines = file_stream(spark, source, schema, max_files_per_trigger=max_files_per_trigger)
    counts = hourly_window_counts(lines, watermark)
    if watermark:
        return append_rows(counts, result, checkpoint, available_now)
    return _start_totals(counts, result, checkpoint, available_now)


def start_top_ips_per_hour(spark: SparkSession, source: str, result: str, checkpoint: str, schema,
                           k: int = 5, available_now: bool = True, max_files_per_trigger: int | None = None):
    """The k busiest addresses per hour of day over log files arriving in ``source``."""
    lines = file_stream(spark, source, schema, max_files_per_trigger=max_files_per_trigger)

    def top(snapshot: DataFrame) -> DataFrame:
        return top_k_per_group(snapshot, ["hour"], [F.desc("count"), F.asc("ip")], k)

    return _start_totals(hour_of_day_counts(lines), result, checkpoint, available_now, top)


def start_movie_rating_join(spark: SparkSession, source: str, catalogue: DataFrame, result: str,
                            checkpoint: str, schema, available_now: bool = True,
                            max_files_per_trigger: int | None = None):
    """Ratings files arriving in ``source`` enriched with a fixed, de-duplicated ``catalogue``
    (see ``catalogue_of``), each joined rating appended once to ``result``."""
    lines = file_stream(spark, source, schema, max_files_per_trigger=max_files_per_trigger)
    return append_rows(enriched_ratings(lines, catalogue), result, checkpoint, available_now)
