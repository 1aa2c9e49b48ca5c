"""Order MinHash fingerprints: a short string per text that shows how far two texts agree in wording and order.

Each of 64 samples takes the two smallest of a text's occurrence-numbered word triples, in hash order from the sample's
own starting point on, puts them back into text order and hashes the pair.  Moving, inserting or replacing words changes
the pairs, so the share of equal samples falls with the edit distance.  All steps are array functions of Spark SQL.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meridian.operators.relational import unused_name
from meridian.sources.tables import read_table

SAMPLES = 64
#: A word triple is one 64-bit number: its hash above, its place in the text below.
_LOW, _HIGH = (1 << 32) - 1, -(1 << 32)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for all its uses in ``body``."""
    return F.transform(F.array(value), body)[0]


def _numbered(triples: Column) -> Column:
    """Give repeated triples of a sorted array hashes of their own: first, second, third occurrence and so on."""
    same = lambda x, k: F.coalesce(x.bitwiseAND(F.lit(_HIGH)) == F.get(triples, k).bitwiseAND(F.lit(_HIGH)), F.lit(False))
    first = F.filter(triples, lambda x, k: ~same(x, k - 1))
    # a run of equal triples starts and ends where exactly one neighbour is equal
    edges = F.filter(F.sequence(F.lit(0), F.size(triples) - 1), lambda k: same(triples[k], k - 1) != same(triples[k], k + 1))

    def rest(edges: Column) -> Column:
        def run(start: Column, k: Column) -> Column:
            later = F.sequence(start + 1, F.coalesce(F.get(edges, k + 1), start + 1))
            hashed = lambda j: F.xxhash64(triples[j].bitwiseAND(F.lit(_HIGH)), j - start)
            number = lambda j: F.coalesce(hashed(j).bitwiseAND(F.lit(_HIGH)).bitwiseOR(triples[j].bitwiseAND(F.lit(_LOW))), F.lit(0).cast("long"))
            return F.when(k % 2 == 0, F.transform(later, number)).otherwise(F.array().cast("array<bigint>"))

        return F.flatten(F.transform(edges, run))

    return F.sort_array(F.concat(first, _let(edges, rest)))


def _samples(triples: Column) -> Column:
    """Hashes of the two triples that follow each of the starting points, which are spread evenly over all hashes."""
    marks = F.array(*[F.lit(-(1 << 63) + k * ((1 << 64) // SAMPLES) | _LOW) for k in range(SAMPLES)])
    count = F.size(triples)

    def pair(place: Column, k: Column) -> Column:
        one, two = triples[(place - k) % count], triples[(place - k + 1) % count]
        ordered = one.bitwiseAND(F.lit(_LOW)) <= two.bitwiseAND(F.lit(_LOW))
        high = lambda x: x.bitwiseAND(F.lit(_HIGH))
        hashed = F.when(ordered, F.xxhash64(high(one), high(two))).otherwise(F.xxhash64(high(two), high(one)))
        return F.lpad(F.lower(F.hex(hashed.bitwiseAND(F.lit(0xFFFF)))), 4, "0")

    places = lambda both: F.filter(F.sequence(F.lit(0), F.size(both) - 1), lambda k: both[k].bitwiseAND(F.lit(_LOW)) == _LOW)
    return F.array_join(F.transform(_let(F.sort_array(F.concat(triples, marks)), places), pair), "")


def fingerprint(text: Column) -> Column:
    """Fingerprint of a text, four hexadecimal digits for each sample.  A null text counts as an empty one."""
    words = F.transform(F.split(F.coalesce(text, F.lit("")), r"\s+"), lambda w: F.xxhash64(w))
    triple = lambda words: lambda w, k: F.xxhash64(w, F.get(words, k + 1), F.get(words, k + 2)).bitwiseAND(F.lit(_HIGH)).bitwiseOR(k.cast("long"))
    return _let(words, lambda w: _let(F.sort_array(F.transform(w, triple(w))), lambda t: _let(_numbered(t), _samples)))


def likeness(one: Column, other: Column) -> Column:
    """Share of equal samples of two fingerprints, from 0 to 1."""
    sample = lambda of, k: F.substring(of, k * 4 + 1, F.lit(4))
    return F.size(F.filter(F.sequence(F.lit(0), F.lit(SAMPLES - 1)), lambda k: sample(one, k) == sample(other, k))) / F.lit(float(SAMPLES))


def with_next(df: DataFrame, key: str, columns: list[str], prefix: str = "next_") -> DataFrame:
    """Add the values that ``columns`` have in the next row by descending ``key``; after the last row comes the first.

    The keys' quantiles cut the table into ranges that are sorted separately.  The largest row of a range is also sent to
    the range above it, where it comes last.  Rows without a key follow the others; equal keys come in any order.
    Columns with the names of the new ones are replaced; others may have any name.
    """
    df = df.drop(*[prefix + c for c in columns])
    names, range_of, place = df.columns, unused_name(df, "range"), unused_name(df, "place")
    parts = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = F.array(*[F.lit((k + 1) / parts) for k in range(parts)])
    found = df.agg(F.percentile_approx(key, shares, 10 * parts).alias("cuts"), F.max(key).alias("top")).first()
    cuts = sorted({*(found["cuts"] or []), *([found["top"]] if found["top"] is not None else [])})
    tops = F.lit(cuts) if cuts else F.array().cast("array<bigint>")
    # binary search for the first range whose largest key is not below this one
    halve = lambda x, _: F.when(
        F.get(tops, ((x["low"] + x["high"]) / 2).cast("int")) < F.col(key),
        F.struct((((x["low"] + x["high"]) / 2).cast("int") + 1).alias("low"), x["high"].alias("high")),
    ).otherwise(F.struct(x["low"].alias("low"), ((x["low"] + x["high"]) / 2).cast("int").alias("high")))
    start = F.struct(F.lit(0).alias("low"), F.lit(max(len(cuts) - 1, 0)).alias("high"))
    part = F.aggregate(F.sequence(F.lit(0), F.lit(len(cuts).bit_length())), start, halve)["low"]
    own = F.struct(F.col(range_of).alias("part"), F.lit(False).alias("guest"))
    above = F.struct(((F.col(range_of) + 1) % max(len(cuts), 1)).alias("part"), F.lit(True).alias("guest"))
    is_top = F.coalesce(F.get(tops, F.col(range_of)) == F.col(key), F.lit(False))
    placed = df.withColumn(range_of, part).withColumn(place, F.explode(F.when(is_top, F.array(own, above)).otherwise(F.array(own))))
    order = Window.partitionBy(f"{place}.part").orderBy(f"{place}.guest", F.col(key).desc_nulls_last())
    following = placed.select("*", *[F.lead(c).over(order).alias(prefix + c) for c in columns])
    return following.where(~F.col(f"{place}.guest")).select(*names, *[prefix + c for c in columns])


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, whose second half comes from the next document.

    The likeness to the copy and to the next document shows how the fingerprint reacts to half a text and to another one.
    """
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"]).withColumn("text", F.coalesce("text", F.lit("")))
    marked = with_next(docs.withColumn("fingerprint", fingerprint(F.col("text"))), "doc_id", ["text", "fingerprint"])
    size = F.char_length("text")
    half = F.floor(size / 2).cast("int")
    edited = marked.select(
        "doc_id", size.cast("long").alias("n_chars"), F.concat(F.left("text", size - half), F.left("next_text", half)).alias("edited"),
        "fingerprint", "next_fingerprint",
    )
    return edited.withColumn("edited_fingerprint", fingerprint(F.col("edited"))).select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )
