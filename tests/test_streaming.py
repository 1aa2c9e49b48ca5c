"""Streaming jobs: a stopped job resumes from its checkpoint without losing or double counting rows."""

import os

from pyspark.sql import functions as F

from meridian.plans import sales, text
from meridian.streaming import jobs
from meridian.streaming.runner import latest_totals
from tests.oracle import assert_same_rows


class Arrivals:
    """Stage a table as several Parquet files and let them arrive in a source folder in steps."""

    def __init__(self, df, scratch, parts):
        self.staging, self.source = f"{scratch}/staging", f"{scratch}/source"
        for i, chunk in enumerate(df.randomSplit([1.0] * parts, seed=7)):
            chunk.coalesce(1).write.parquet(os.path.join(self.staging, f"batch-{i}"))
        os.makedirs(self.source)
        self.pending = sorted(os.listdir(self.staging))

    def arrive(self, n):
        for name in self.pending[:n]:
            for f in os.listdir(os.path.join(self.staging, name)):
                if f.endswith(".parquet"):
                    os.link(os.path.join(self.staging, name, f), os.path.join(self.source, f"{name}-{f}"))
        self.pending = self.pending[n:]


def test_word_count_resumes_after_stop(spark, sf_small, scratch):
    corpus = spark.read.parquet(f"{sf_small}/corpus_lines.parquet")
    files = Arrivals(corpus, scratch, 4)
    result, checkpoint = f"{scratch}/result", f"{scratch}/checkpoint"
    expected = text.word_count_normalized_of(corpus)

    files.arrive(2)
    jobs.start_word_count(spark, files.source, result, checkpoint, corpus.schema, max_files_per_trigger=1) \
        .awaitTermination()
    first = latest_totals(spark, result).agg(F.sum("count")).collect()[0][0]
    assert first < expected.agg(F.sum("count")).collect()[0][0]

    files.arrive(2)
    jobs.start_word_count(spark, files.source, result, checkpoint, corpus.schema, max_files_per_trigger=1) \
        .awaitTermination()
    assert_same_rows(latest_totals(spark, result).select("word", "count").collect(), expected.collect())

    # a run with nothing new changes nothing
    jobs.start_word_count(spark, files.source, result, checkpoint, corpus.schema).awaitTermination()
    assert_same_rows(latest_totals(spark, result).select("word", "count").collect(), expected.collect())


def test_location_revenue_resumes_after_stop(spark, sf_odd, scratch):
    rows = spark.read.parquet(f"{sf_odd}/online_transactions.parquet")
    files = Arrivals(rows, scratch, 3)
    result, checkpoint = f"{scratch}/result", f"{scratch}/checkpoint"
    for step in (1, 2):
        files.arrive(step)
        jobs.start_location_revenue(spark, files.source, result, checkpoint, rows.schema).awaitTermination()
    assert_same_rows(latest_totals(spark, result).collect(), sales.revenue_by_location_of(rows).collect())


def test_streaming_jobs_match_batch_jobs(spark, sf_odd):
    assert_same_rows(jobs.streaming_location_revenue(spark, sf_odd).collect(),
                     sales.revenue_by_location(spark, sf_odd).collect())
    assert_same_rows(jobs.streaming_six_hour_features(spark, sf_odd).collect(),
                     sales.six_hour_features(spark, sf_odd).collect())
    assert_same_rows(jobs.streaming_word_count(spark, sf_odd).collect(),
                     text.word_count_normalized(spark, sf_odd).collect())


def test_a_busy_movie_is_enriched_by_several_tasks(spark):
    # made-up ratings of a single movie
    ratings = spark.range(4000).selectExpr("concat('u', id, ',7,4.0,2024-01-01,25-34,Phone,Asia') as line")
    catalogue = jobs.catalogue_of(spark.createDataFrame([("7,Title,Drama,en,90",)], "line string")).hint("merge")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # as in micro-batches
    try:
        sizes = [r["count"] for r in jobs.enriched_ratings(ratings, catalogue).groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert sum(sizes) == 4000 and max(sizes) < 2000


def test_top_ips_stream_matches_batch(spark, sf_odd):
    from meridian.plans import logs

    assert_same_rows(jobs.streaming_top_ips_per_hour(spark, sf_odd).collect(),
                     logs.top_ips_per_hour(spark, sf_odd).collect())


def test_hourly_window_stream_matches_reference(spark, sf_odd, sf_small):
    from meridian.plans import logs
    from tests.oracle import compare

    for d in (sf_odd, sf_small):
        compare(jobs.streaming_hourly_ip_counts(spark, d), logs.HOURLY_WINDOW_COUNTS_SQL, d)


def test_hourly_windows_with_a_watermark_append_finalised_hours_once(spark, scratch):
    from pyspark.sql.types import StringType, StructField, StructType

    # made-up log lines for the test: hours 01, 02 and 05 of one day
    schema = StructType([StructField("line", StringType())])
    rows = [f"10.0.0.{i % 3} - - [05/Mar/2024:{h}:{m:02d}:00 +0000] \"GET / HTTP/1.1\" 200 1"
            for i, (h, m) in enumerate([("01", 5), ("01", 9), ("02", 0), ("01", 30), ("05", 1)])]
    source = f"{scratch}/source"
    for i, line in enumerate(rows):
        spark.createDataFrame([(line,)], schema).coalesce(1).write.parquet(f"{source}/part-{i}")
    result, checkpoint = f"{scratch}/result", f"{scratch}/checkpoint"
    jobs.start_hourly_ip_counts(spark, f"{source}/*", result, checkpoint, schema, max_files_per_trigger=1,
                                watermark="1 hour").awaitTermination()
    jobs.start_hourly_ip_counts(spark, f"{source}/*", result, checkpoint, schema, max_files_per_trigger=1,
                                watermark="1 hour").awaitTermination()
    got = sorted((r.window_start.hour, r.ip, r["count"]) for r in spark.read.parquet(result).collect())
    # hours 01 and 02 end more than an hour before 05:01 and are final; hour 05 is still open
    assert got == [(1, "10.0.0.0", 2), (1, "10.0.0.1", 1), (2, "10.0.0.2", 1)]
