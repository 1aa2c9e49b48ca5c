"""Running a streaming job to a result table with restartable progress.

Sources are file streams: new files appearing in the source folder are the appended rows.  Progress
(source offsets) and aggregation state live in the checkpoint folder, so a stopped or failed job
resumes exactly where it stopped: no row is lost or counted twice.

Aggregates are published in ``complete`` mode through ``foreachBatch``: every micro-batch writes the
current totals to a new folder and then announces it, so ``latest_totals`` never sees a half-written
table.  A batch that is replayed after a failure announces the same totals again.  Old snapshots stay
until the owner of the result folder removes them.  Row-by-row enrichments are appended by the Parquet file sink, whose commit log makes every
output file visible exactly once.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def file_stream(spark: SparkSession, folder: str, schema, glob: str | None = None,
                max_files_per_trigger: int | None = None, fmt: str = "parquet") -> DataFrame:
    """A stream of the rows of files arriving in ``folder`` (optionally only names matching ``glob``)."""
    reader = spark.readStream.format(fmt).schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)


def publish_totals(totals: DataFrame, result: str, checkpoint: str,
                   publish: Callable[[DataFrame], DataFrame] | None = None,
                   available_now: bool = True, name: str | None = None) -> StreamingQuery:
    """Keep ``latest_totals`` of ``result`` equal to the current totals of a streaming aggregation.

    ``publish`` may reshape each snapshot before it is written (for example a top-k per group).
    """

    def write(snapshot: DataFrame, batch_id: int) -> None:
        out = publish(snapshot) if publish else snapshot
        folder = f"snapshot-{batch_id}-{uuid.uuid4().hex[:12]}"
        out.write.parquet(f"{result}/{folder}")
        entry = snapshot.sparkSession.range(0, 1, 1, 1).select(F.lit(batch_id).cast("long").alias("batch"), F.lit(folder).alias("folder"))
        entry.write.mode("append").parquet(f"{result}/published")

    writer = totals.writeStream.outputMode("complete").foreachBatch(write).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def latest_totals(spark: SparkSession, result: str) -> DataFrame:
    """The totals that ``publish_totals`` last announced in ``result``."""
    newest = spark.read.parquet(f"{result}/published").orderBy(F.desc("batch")).first()
    return spark.read.parquet(f"{result}/{newest.folder}")


def append_rows(rows: DataFrame, result: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append every output row once to the Parquet table ``result``."""
    writer = rows.writeStream.outputMode("append").format("parquet").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(result)


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an available-now query to process everything present at its start."""
    query.awaitTermination()
    if query.exception():
        raise RuntimeError(str(query.exception()))
