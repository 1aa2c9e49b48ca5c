"""Schema-on-read parsers for raw text lines: mixed movie/rating CSV lines and web access logs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.functions.text import split_fields, strip_text

# Header lines of the catalogue and ratings files contain one of these field names.
HEADER_MARKERS = ("movieId", "userId")

# Field layouts of the two record kinds, recognised by their field count.
MOVIE_FIELDS = ("movie_id", "title", "genres", "language", "runtime")
RATING_FIELDS = ("user_id", "movie_id", "rating", "timestamp", "age_group", "device", "region")

# A dotted quad followed, anywhere later, by the first yyyy:HH:mm time; group 1 is the address
# and group 2 the hour.
ACCESS_LOG_PATTERN = r"(?s)(\d+\.\d+\.\d+\.\d+).*?\d{4}:(\d{2}):\d{2}"


def drop_header_lines(lines: DataFrame, markers: Sequence[str] = HEADER_MARKERS, col: str = "line") -> DataFrame:
    """Drop every line containing one of the markers, wherever it occurs."""
    keep = F.lit(True)
    for m in markers:
        keep = keep & ~F.col(col).contains(m)
    return lines.where(keep)


def route_records(lines: DataFrame, col: str = "line") -> DataFrame:
    """Route mixed CSV lines by field count: ``(kind, key, fields)``.

    Header lines are dropped.  Other lines are stripped and split at every comma (no quoting, empty
    fields kept): 5 fields is a movie keyed by field 1, 7 fields a rating keyed by field 2, anything
    else is 'rejected' with a null key.
    """
    fields = split_fields(strip_text(F.col(col)), ",")
    n = F.size(F.col("fields"))
    return (
        drop_header_lines(lines, col=col)
        .select(fields.alias("fields"))
        .select(
            F.when(n == 5, F.lit("movie")).when(n == 7, F.lit("rating")).otherwise(F.lit("rejected")).alias("kind"),
            F.when(n == 5, F.col("fields")[0]).when(n == 7, F.col("fields")[1]).alias("key"),
            F.col("fields"),
        )
    )


def records_of_width(lines: DataFrame, layout: Sequence[str], col: str = "line") -> DataFrame:
    """The non-header lines with exactly ``len(layout)`` fields, as text columns named by ``layout``.

    Filtering on the field count directly (rather than on a routed kind) lets the scan stage split
    each line only once for the filter and once for the projection.
    """
    fields = split_fields(strip_text(F.col(col)), ",")
    return (
        drop_header_lines(lines, col=col)
        .select(fields.alias("_fields"))
        .where(F.size("_fields") == len(layout))
        .select(*[F.col("_fields")[i].alias(name) for i, name in enumerate(layout)])
    )


def movie_records(lines: DataFrame, col: str = "line") -> DataFrame:
    """Movie records (5 fields, all text) from raw catalogue lines."""
    return records_of_width(lines, MOVIE_FIELDS, col)


def rating_records(lines: DataFrame, col: str = "line") -> DataFrame:
    """Rating records (7 fields, all text) from raw rating lines."""
    return records_of_width(lines, RATING_FIELDS, col)


def parse_access_log(lines: DataFrame, col: str = "line") -> DataFrame:
    """``(ip, hour)`` of every matching log line; lines without a match are dropped.

    The hour stays two-digit text (``03``); date, minutes and zone are ignored.
    """
    return lines.where(F.col(col).rlike(ACCESS_LOG_PATTERN)).select(
        F.regexp_extract(col, ACCESS_LOG_PATTERN, 1).alias("ip"),
        F.regexp_extract(col, ACCESS_LOG_PATTERN, 2).alias("hour"),
    )


# The bracketed request time of a log line in UTC: [dd/Mon/yyyy:HH:mm:ss +0000].
REQUEST_TIME_PATTERN = r"\[(\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2}) \+0000\]"


def request_time(col: str = "line"):
    """The bracketed UTC request time as a timestamp, or null when absent or not a real date."""
    text = F.regexp_extract(col, REQUEST_TIME_PATTERN, 1)
    return F.when(
        F.col(col).rlike(REQUEST_TIME_PATTERN),
        F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit("dd/MMM/yyyy:HH:mm:ss Z")),
    )
