"""File readers and writers: text lines, CSV with a header, and keyed text output.

Every path is a Hadoop filesystem URI handed to Spark, so the same code reads and writes local
folders, HDFS or object stores.  Writers fail rather than overwrite by default.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def text_scan(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """One row per line of one or more text files: ``line string``."""
    return spark.read.text(paths if isinstance(paths, str) else list(paths)).withColumnRenamed("value", "line")


# Marker written for null values, so that a null and an empty string stay different in CSV files.
CSV_NULL = "\\N"


def csv_scan(spark: SparkSession, path: str, schema: StructType | str | None = None,
             null_value: str = CSV_NULL) -> DataFrame:
    """CSV with a header line; an explicit schema avoids the extra inference pass over the data."""
    reader = spark.read.option("header", True).option("nullValue", null_value)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def _csv_writer(df: DataFrame, mode: str, null_value: str):
    return (df.write.mode(mode).option("header", True).option("nullValue", null_value)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))


def csv_sink(df: DataFrame, path: str, mode: str = "errorifexists", null_value: str = CSV_NULL) -> None:
    """Write a CSV folder with a header line; by default an existing folder is an error.

    Leading and trailing spaces of values are kept (Spark trims them on write by default), and nulls
    are written as ``\\N`` so they read back as null while empty strings read back as empty.
    """
    _csv_writer(df, mode, null_value).csv(path)


def text_sink(df: DataFrame, path: str, col: str = "line", mode: str = "errorifexists") -> None:
    """Write one text line per row from a string column."""
    df.select(F.col(col).alias("value")).write.mode(mode).text(path)


def keyed_lines(df: DataFrame, key: str, values: Sequence[str], as_json: bool = False) -> DataFrame:
    """``key TAB value...`` lines; with ``as_json`` the key is a JSON string and the values a JSON array."""
    if as_json:
        # JSON text of the key alone: the one-element array's JSON without its brackets
        k = F.regexp_replace(F.to_json(F.array(F.col(key))), r"^\[|\]$", "")
        line = F.concat(k, F.lit("\t"), F.to_json(F.array(*[F.col(v) for v in values])))
    else:
        line = F.concat_ws("\t", F.col(key).cast("string"), *[F.col(v).cast("string") for v in values])
    return df.select(line.alias("line"))


def keyed_text_sink(df: DataFrame, path: str, key: str, values: Sequence[str], as_json: bool = False,
                    mode: str = "errorifexists") -> None:
    """Write ``key TAB value`` result lines (see ``keyed_lines``)."""
    text_sink(keyed_lines(df, key, values, as_json), path, mode=mode)


def partitioned_sink(df: DataFrame, path: str, by: str, n: int = 5, order: Sequence[str] = (),
                     fmt: str = "csv", mode: str = "errorifexists", files_per_key: int | None = None,
                     folders: bool = False) -> None:
    """Write rows grouped by the key ``by``.

    By default: ``n`` output partitions hashed on ``by``, so each key's rows stay in one partition,
    sorted inside each partition by ``by`` then ``order``.  Each partition is one file, which one task
    sorts and writes.  With ``folders``, each is a folder ``part=k`` of several files, which are sorted
    as a whole when read in the order of their names; a key holding a large share of the rows is then
    shared by several tasks, and only rows that are equal in every column always stay in one.

    With ``files_per_key``, every key gets a folder of its own (``by=value``) holding up to that many
    files, spread by a hash of the row, so that a large key is written by several tasks too.
    """
    if files_per_key:
        salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(files_per_key))
        # an explicit partition count keeps adaptive execution from merging the salted partitions
        parts = max(files_per_key, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
        out = (df.withColumn("_m_salt", salt).repartition(parts, F.col(by), F.col("_m_salt"))
               .sortWithinPartitions(by, *order).drop("_m_salt"))
        if fmt == "csv":
            _csv_writer(out, mode, CSV_NULL).partitionBy(by).csv(path)
        else:
            out.write.mode(mode).format(fmt).partitionBy(by).save(path)
        return
    if folders:
        # the other columns come last, so that rows with equal ``order`` can be shared out too
        keys = list(dict.fromkeys(["part", by, *order, *df.columns]))
        parts = max(n, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
        out = (df.select("*", F.pmod(F.hash(by), F.lit(n)).alias("part")).repartitionByRange(parts, *keys)
               .sortWithinPartitions(*keys))
        if fmt == "csv":
            _csv_writer(out, mode, CSV_NULL).partitionBy("part").csv(path)
        else:
            out.write.mode(mode).format(fmt).partitionBy("part").save(path)
        return
    out = df.repartition(n, F.col(by)).sortWithinPartitions(by, *order)
    if fmt == "csv":
        _csv_writer(out, mode, CSV_NULL).csv(path)
    else:
        out.write.mode(mode).format(fmt).save(path)
