"""Visits to the web site: hits of one client address, separated by silence.

An address may make a large share of all hits, so a visit is never built from its hits in one task.  Hits are first
counted by second, then chained within each day, and only the few resulting pieces are chained across midnights: an
address can't have more than 49 of them a day, however busy it is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meridian.sources import records
from meridian.sources.files import keyed_text_sink, text_scan
from meridian.sources.tables import read_lines

ACCESS_LOG = "access_log"
SILENCE = 30 * 60  # seconds after which the next hit starts a new visit


def timed_hits(lines: DataFrame, col: str = "line") -> DataFrame:
    """``(ip, time)`` of every log line with a client address and a real UTC request time; other lines are dropped."""
    hits = lines.where(F.col(col).rlike(records.ACCESS_LOG_PATTERN))
    return hits.select(F.regexp_extract(col, records.ACCESS_LOG_PATTERN, 1).alias("ip"), records.request_time(col).alias("time")).where("time is not null")


def _chain(pieces: DataFrame, keys: Sequence[str], silence: int, *more: Column) -> DataFrame:
    """Join the pieces of each key whose gap is at most ``silence`` seconds; pieces don't overlap.

    ``more`` are further aggregates over the pieces of a chain.
    """
    order = Window.partitionBy(*keys).orderBy("session_start")
    gap = F.unix_seconds("session_start") - F.unix_seconds(F.lag("session_end").over(order))
    marked = pieces.withColumn("starts", F.when(gap <= silence, 0).otherwise(1)).withColumn("number", F.sum("starts").over(order))
    return marked.groupBy(*keys, "number").agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.sum("hits").alias("hits"), *more).drop("number")


def sessions_of(hits: DataFrame, silence: int = SILENCE) -> DataFrame:
    """One row per visit: ``ip``, times of its first and last hit, and its number of hits.

    ``hits`` has ``ip`` and ``time``, in any order; a gap of exactly ``silence`` seconds doesn't end a visit.
    """
    seconds = hits.groupBy("ip", F.date_trunc("second", "time").alias("session_start")).agg(F.count(F.lit(1)).alias("hits"))
    days = seconds.select("ip", F.to_date("session_start").alias("day"), "session_start", F.col("session_start").alias("session_end"), "hits")
    return _chain(_chain(days, ["ip", "day"], silence), ["ip"], silence)


def access_log_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visits of every client address in the access log."""
    return sessions_of(timed_hits(read_lines(spark, data_dir, ACCESS_LOG)))


def run_access_log_sessions(spark: SparkSession, inputs, out: str, silence: int = SILENCE) -> None:
    """Read log files and write ``ip TAB start TAB end TAB hits`` lines."""
    keyed_text_sink(sessions_of(timed_hits(text_scan(spark, inputs)), silence), out, "ip", ["session_start", "session_end", "hits"])


# What follows the request time of a line: method, page and protocol in quotes, status and size.
REQUEST_PATTERN = r'^ "([^ "]+) ([^ "]+) ([^ "]+)" (\d{3}) (\d+|-)( |\z)'


def _request(col: str) -> Column:
    """What follows the request time of a log line."""
    return F.regexp_extract(col, "(?s)" + records.REQUEST_TIME_PATTERN + "(.*)", 2)


def _page(rest: str) -> Column:
    """The page that a request asks for, up to its ``?``."""
    return F.substring_index(F.regexp_extract(rest, REQUEST_PATTERN, 2), "?", 1)


def page_traffic_of(lines: DataFrame, col: str = "line") -> DataFrame:
    """Hits, distinct visitors, share of errors and bytes sent of every page; a page's address ends before its ``?``.

    Hits are first added up by page and address, so a busy page is counted by many tasks.
    """
    counted = lines.where(F.col(col).rlike(records.ACCESS_LOG_PATTERN) & records.request_time(col).isNotNull())
    hits = counted.select(F.regexp_extract(col, records.ACCESS_LOG_PATTERN, 1).alias("ip"), _request(col).alias("rest")).where(F.col("rest").rlike(REQUEST_PATTERN))
    part = lambda k: F.regexp_extract("rest", REQUEST_PATTERN, k)
    pages = hits.select("ip", _page("rest").alias("page"), part(4).cast("int").alias("status"), part(5).try_cast("long").alias("size"))
    by_visitor = pages.groupBy("page", "ip").agg(
        F.count(F.lit(1)).alias("hits"), F.count_if(F.col("status").between(400, 599)).alias("errors"), F.coalesce(F.sum("size"), F.lit(0)).alias("size"))
    return by_visitor.groupBy("page").agg(
        F.sum("hits").alias("hits"), F.count(F.lit(1)).alias("visitors"), (F.sum("errors") * 100.0 / F.sum("hits")).alias("error_pct"), F.sum("size").alias("bytes_sent"))


def page_traffic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic of every page of the web site, all days pooled."""
    return page_traffic_of(read_lines(spark, data_dir, ACCESS_LOG))


def _step_after(step: Column, second: Column) -> Column:
    """How far a visit has come after one more second: 0 nowhere, 1 product, 2 cart, 3 checkout.

    ``second`` tells which of these pages were seen in it; one second can lead through several.
    """
    step = F.when((step == 0) & second["product"], 1).otherwise(step)
    step = F.when((step == 1) & second["cart"], 2).otherwise(step)
    return F.when((step == 2) & second["checkout"], 3).otherwise(step)


def checkout_funnel_of(lines: DataFrame, col: str = "line", silence: int = SILENCE) -> DataFrame:
    """Visits of each day, and how many of them reach a product page, then the cart, then the checkout.

    The steps of a visit depend on the order of its hits, and a busy address may never fall silent.  So every day's piece
    of a visit is first reduced to where it leads from each possible step; a whole visit then only follows one such
    table for each of its days.
    """
    hits = lines.where(F.col(col).rlike(records.ACCESS_LOG_PATTERN)).select(
        F.regexp_extract(col, records.ACCESS_LOG_PATTERN, 1).alias("ip"), records.request_time(col).alias("time"), _request(col).alias("rest")).where("time is not null")
    pages = hits.select("ip", F.date_trunc("second", "time").alias("session_start"), F.when(F.col("rest").rlike(REQUEST_PATTERN), _page("rest")).alias("page"))
    seen = lambda test, name: F.coalesce(F.bool_or(test), F.lit(False)).alias(name)
    seconds = pages.groupBy("ip", "session_start").agg(
        F.count(F.lit(1)).alias("hits"), seen(F.col("page").startswith("/products/"), "product"), seen(F.col("page") == "/cart", "cart"), seen(F.col("page") == "/checkout", "checkout"))
    day = F.date_from_unix_date(F.floor(F.unix_seconds("session_start") / 86400).cast("int"))
    pieces = seconds.withColumn("day", day).withColumn("session_end", F.col("session_start"))

    told = F.when(F.col("product") | F.col("cart") | F.col("checkout"), F.struct("session_start", "product", "cart", "checkout"))
    ordered = F.array_sort(F.collect_list(told))  # at most one entry for every second of a day
    leads = F.array(*[F.aggregate(ordered, F.lit(step), _step_after) for step in range(4)])
    days = _chain(pieces, ["ip", "day"], silence, leads.alias("leads"))
    route = F.array_sort(F.collect_list(F.struct("session_start", "leads")))  # one entry for every day of the visit
    reached = F.aggregate(route, F.lit(0), lambda step, piece: F.get(piece["leads"], step))
    visits = _chain(days, ["ip"], silence, reached.alias("reached"))

    count = lambda step, name: F.count_if(F.col("reached") >= step).alias(name)
    return visits.withColumn("day", day).groupBy("day").agg(count(0, "visits"), count(1, "product_visits"), count(2, "cart_visits"), count(3, "checkout_visits"))


def checkout_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the visits of each day get on their way to the checkout."""
    return checkout_funnel_of(read_lines(spark, data_dir, ACCESS_LOG))


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

_HITS_SQL = r"""
  SELECT regexp_extract(line, '(?s)(\d+\.\d+\.\d+\.\d+).*?\d{4}:(\d{2}):\d{2}', 1) AS ip, line,
         try_strptime(regexp_extract(line, '\[(\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2}) \+0000\]', 1), '%d/%b/%Y:%H:%M:%S') AS ts
  FROM access_log WHERE regexp_matches(line, '(?s)(\d+\.\d+\.\d+\.\d+).*?\d{4}:(\d{2}):\d{2}')
    AND regexp_matches(line, '\[(\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2}) \+0000\]')"""

ACCESS_LOG_SESSIONS_SQL = f"""
WITH h AS ({_HITS_SQL}),
g AS (SELECT ip, ts, CASE WHEN ts - lag(ts) OVER (PARTITION BY ip ORDER BY ts) <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts
      FROM h WHERE ts IS NOT NULL),
n AS (SELECT ip, ts, sum(starts) OVER (PARTITION BY ip ORDER BY ts ROWS UNBOUNDED PRECEDING) AS number FROM g)
SELECT ip, min(ts) AS session_start, max(ts) AS session_end, count(*) AS hits FROM n GROUP BY ip, number"""

_REQUEST_SQL = r"""'(?s)\[\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2} \+0000\] "[^ "]+ ([^ "]+) [^ "]+" (\d{3}) (\d+|-)( |\z)'"""

PAGE_TRAFFIC_REPORT_SQL = f"""
WITH h AS ({_HITS_SQL}),
p AS (SELECT ip, string_split(regexp_extract(line, {_REQUEST_SQL}, 1), '?')[1] AS page, CAST(regexp_extract(line, {_REQUEST_SQL}, 2) AS INT) AS status,
             TRY_CAST(regexp_extract(line, {_REQUEST_SQL}, 3) AS BIGINT) AS size
      FROM h WHERE ts IS NOT NULL AND regexp_matches(line, {_REQUEST_SQL}))
SELECT page, count(*) AS hits, count(DISTINCT ip) AS visitors, 100.0 * count(*) FILTER (status BETWEEN 400 AND 599) / count(*) AS error_pct,
       CAST(coalesce(sum(size), 0) AS BIGINT) AS bytes_sent FROM p GROUP BY page"""

CHECKOUT_FUNNEL_SQL = f"""
WITH h AS ({_HITS_SQL}),
g AS (SELECT ip, ts, string_split(regexp_extract(line, {_REQUEST_SQL}, 1), '?')[1] AS page,
             CASE WHEN ts - lag(ts) OVER (PARTITION BY ip ORDER BY ts) <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts FROM h WHERE ts IS NOT NULL),
n AS (SELECT ip, ts, page, sum(starts) OVER (PARTITION BY ip ORDER BY ts ROWS UNBOUNDED PRECEDING) AS number FROM g),
p AS (SELECT ip, number, min(ts) AS started, min(ts) FILTER (page LIKE '/products/%') AS product FROM n GROUP BY ip, number),
c AS (SELECT p.ip, p.number, any_value(started) AS started, any_value(product) AS product, min(ts) FILTER (page = '/cart' AND ts >= product) AS cart
      FROM p JOIN n ON p.ip = n.ip AND p.number = n.number GROUP BY p.ip, p.number),
o AS (SELECT c.ip, c.number, any_value(started) AS started, any_value(product) AS product, any_value(cart) AS cart,
             min(ts) FILTER (page = '/checkout' AND ts >= cart) AS checkout
      FROM c JOIN n ON c.ip = n.ip AND c.number = n.number GROUP BY c.ip, c.number)
SELECT CAST(started AS DATE) AS day, count(*) AS visits, count(product) AS product_visits, count(cart) AS cart_visits, count(checkout) AS checkout_visits
FROM o GROUP BY ALL"""
