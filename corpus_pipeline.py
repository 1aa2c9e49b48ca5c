"""From raw documents to a weighted training corpus, in five stages.

Each stage takes the documents that the one before it kept.  Between stages they are written as Parquet to the shared
checkpoint folder, so a lost executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm import leaks, mixing, neardup, quality, repeats
from meridian.operators.relational import unused_name
from meridian.session import checkpoint_root, work_folder
from meridian.sources.tables import read_table


#: Passages from this many bytes on are cut if they repeat: about fifty short words.
PASSAGE = 240


def _numbered(spark: SparkSession, docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a key of its own for every row, as ids may be missing or repeated, and the name of that column.

    The rows are written to the shared checkpoint folder, so that a later reading or a repeated task cannot number them
    anew; Spark removes them once the stage is over.
    """
    checkpoint_root(spark)
    row = unused_name(docs, "row")
    return docs.withColumn(row, F.monotonically_increasing_id()).checkpoint(), row


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with a quality score of at least 0.7; a null text is scored as an empty one."""
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    score = unused_name(docs, "score")
    return quality.with_quality(docs, quality.fit_quality(docs, labels), output=score).where(F.col(score) >= 0.7).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near duplicates; one without an id only if none has one.

    Documents without words are no duplicates of each other and stay.
    """
    rows, row = _numbered(spark, docs)
    ranked = rows.select(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col(row).alias("row")).alias("place"), "text")
    others = neardup.near_duplicates(ranked, key="place").where("not kept").select(F.col("place.row").alias(row))
    return rows.join(others, row, "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of ``PASSAGE`` bytes that stand elsewhere too; one that has no other text goes.

    Documents that nothing is cut from stay as they are, those without a text included.
    """
    rest = unused_name(docs, "rest")
    text = F.replace(F.make_valid_utf8(F.col(f"{rest}.kept").cast("string")), F.lit("�"), F.lit(""))  # characters cut in two
    touched = F.col(f"{rest}.n_removed") > 0
    cut = repeats.without_repeats(docs, output=rest, length=PASSAGE).withColumn("text", F.when(touched, text).otherwise(F.col("text")))
    left = cut.where(~touched | (F.trim("text") != ""))
    return left.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_leaked_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item; those without a text stay."""
    rows, row = _numbered(spark, docs)
    found = leaks.find_leaks(rows, read_table(spark, data_dir, "benchmark"), key=row)
    return rows.join(found.select(row).distinct(), row, "left_anti").select(docs.columns)


def weigh_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with the ``rate`` at which the target mix of languages uses them and whole ``copies`` for an epoch.

    Every rate is at least 1: languages short of their share repeat, and none loses documents.  Columns of these names
    that ``docs`` already has are replaced.
    """
    docs = docs.drop("rate", "copies")
    mix = mixing.fit_mix(docs, mixing.reviewed_languages(spark, data_dir, docs), mixing.TARGETS, least=1.0, grow=True)
    chance = F.coalesce(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)), F.lit(0)) / F.lit(float(1 << 20))
    found = unused_name(docs, "mix")
    rate = F.col(f"{found}.rate")
    return mixing.with_rates(docs, mix, output=found).select(*docs.columns, rate.alias("rate"), F.floor(rate + chance).cast("int").alias("copies"))


STAGES = [
    ("quality", keep_good_documents),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_leaked_benchmarks),
    ("mix", weigh_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        folder = work_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
