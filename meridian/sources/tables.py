"""Reading the shop's Parquet tables by name from a data folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from meridian.session import table_path


def read_table(spark: SparkSession, data_dir: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """The Parquet table ``name`` of ``data_dir``; selecting ``columns`` prunes the scan."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def read_lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of text lines stored one line per row, exactly as read from disk: ``line string``."""
    return read_table(spark, data_dir, name, ["line"])
