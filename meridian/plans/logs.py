"""Access-log jobs: client address and hour of day, hourly counts and the busiest addresses.

Hours of different days are pooled (``03`` covers 03:00-03:59 of every day); addresses and hours are
text compared exactly.  Ties between equally busy addresses go to the smaller address text.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.operators.aggregate import top_k, top_k_per_group
from meridian.sources import records
from meridian.sources.files import keyed_text_sink, text_scan
from meridian.sources.tables import read_lines

ACCESS_LOG = "access_log"
_PERIOD = re.compile(r"(\d+)-(\d+)")


def parse_period(period: str) -> tuple[int, int]:
    """``'a-b'`` -> ``(a, b)``; anything else is rejected before any work starts."""
    m = _PERIOD.fullmatch(period or "")
    if not m:
        raise ValueError(f"period must be two integers joined by '-', got {period!r}")
    return int(m.group(1)), int(m.group(2))


def hour_range_filter(hits: DataFrame, period: str, hour: str = "hour") -> DataFrame:
    """Rows whose hour of day ``h`` satisfies ``a <= h < b`` for the period ``'a-b'`` (never wrapping)."""
    a, b = parse_period(period)
    h = F.col(hour).cast("int")
    return hits.where((h >= F.lit(a)) & (h < F.lit(b)))


def hourly_ip_counts_of(hits: DataFrame) -> DataFrame:
    """Hits per (hour, ip) of parsed log rows."""
    return hits.groupBy("hour", "ip").agg(F.count(F.lit(1)).alias("count"))


def top_ips_per_hour_of(hits: DataFrame, k: int = 5) -> DataFrame:
    """The k busiest addresses per hour of day, ties by address text."""
    counts = hourly_ip_counts_of(hits)
    return top_k_per_group(counts, ["hour"], [F.desc("count"), F.asc("ip")], k)


def top_ips_in_period_of(hits: DataFrame, period: str, k: int = 5) -> DataFrame:
    """The k busiest addresses over hours ``a <= h < b`` (never wrapping), without counts."""
    counts = hour_range_filter(hits, period).groupBy("ip").agg(F.count(F.lit(1)).alias("_n"))
    return top_k(counts, [F.desc("_n"), F.asc("ip")], k).select(F.lit(period).alias("time_period"), "ip")


def parse_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(ip, hour)`` of every matching access-log line."""
    return records.parse_access_log(read_lines(spark, data_dir, ACCESS_LOG))


def hourly_ip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits per hour of day and client address."""
    return hourly_ip_counts_of(parse_access_log(spark, data_dir))


def top_ips_per_hour(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k busiest addresses for each hour of day."""
    return top_ips_per_hour_of(parse_access_log(spark, data_dir), k)


def top_ips_in_period(spark: SparkSession, data_dir: str, period: str = "9-17", k: int = 5) -> DataFrame:
    """The k busiest addresses over a half-open range of hours of day."""
    parse_period(period)
    return top_ips_in_period_of(parse_access_log(spark, data_dir), period, k)


# ---------------------------------------------------------------- jobs over log files

def run_top_ips_per_hour(spark: SparkSession, inputs, out: str, k: int = 5) -> None:
    """Read log files and write ``hour TAB ip TAB count`` lines of the k busiest addresses of each hour."""
    keyed_text_sink(top_ips_per_hour_of(records.parse_access_log(text_scan(spark, inputs)), k), out, "hour", ["ip", "count"])


def run_top_ips_in_period(spark: SparkSession, inputs, out: str, period: str, k: int = 5) -> None:
    """Read log files and write ``period TAB ip`` lines of the k busiest addresses over a range of hours."""
    parse_period(period)
    keyed_text_sink(top_ips_in_period_of(records.parse_access_log(text_scan(spark, inputs)), period, k), out, "time_period", ["ip"])


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

PARSE_ACCESS_LOG_SQL = r"""
SELECT regexp_extract(line, '(?s)(\d+\.\d+\.\d+\.\d+).*?\d{4}:(\d{2}):\d{2}', 1) AS ip,
       regexp_extract(line, '(?s)(\d+\.\d+\.\d+\.\d+).*?\d{4}:(\d{2}):\d{2}', 2) AS hour
FROM access_log WHERE regexp_matches(line, '(?s)(\d+\.\d+\.\d+\.\d+).*?\d{4}:(\d{2}):\d{2}')"""

HOURLY_IP_COUNTS_SQL = f"""
SELECT hour, ip, COUNT(*) AS count FROM ({PARSE_ACCESS_LOG_SQL}) GROUP BY hour, ip"""

TOP_IPS_PER_HOUR_SQL = f"""
SELECT hour, ip, count FROM (
  SELECT *, row_number() OVER (PARTITION BY hour ORDER BY count DESC, ip) AS r FROM ({HOURLY_IP_COUNTS_SQL}))
WHERE r <= 5"""

TOP_IPS_IN_PERIOD_SQL = f"""
SELECT '9-17' AS time_period, ip FROM (
  SELECT ip, COUNT(*) AS n FROM ({PARSE_ACCESS_LOG_SQL})
  WHERE CAST(hour AS INT) >= 9 AND CAST(hour AS INT) < 17 GROUP BY ip ORDER BY n DESC, ip LIMIT 5)"""

# Hits per calendar hour (UTC) and address, for lines that also carry a valid bracketed UTC time.
HOURLY_WINDOW_COUNTS_SQL = r"""
WITH t AS (
  SELECT regexp_extract(line, '(?s)(\d+\.\d+\.\d+\.\d+).*?\d{4}:(\d{2}):\d{2}', 1) AS ip,
         try_strptime(regexp_extract(line, '\[(\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2}) \+0000\]', 1),
                      '%d/%b/%Y:%H:%M:%S') AS ts
  FROM access_log
  WHERE regexp_matches(line, '(?s)(\d+\.\d+\.\d+\.\d+).*?\d{4}:(\d{2}):\d{2}')
    AND regexp_matches(line, '\[(\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2}) \+0000\]'))
SELECT date_trunc('hour', ts) AS window_start, ip, COUNT(*) AS count FROM t WHERE ts IS NOT NULL
GROUP BY 1, 2"""
