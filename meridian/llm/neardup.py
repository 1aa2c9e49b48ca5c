"""Near-duplicate documents by MinHash bands and odd sketches, confirmed on whole shingle sets.

1. Documents with equal shingle sets form one class, so exact copies cost nothing further.
2. MinHash bands put classes that may be similar into one family: two sets with a Jaccard similarity of 0.75 meet
   in one of 40 bands of 5 samples with a probability above 0.9999.
3. Inside a family, odd sketches - bitmaps in which every MinHash sample flips a bit - estimate the similarity of two
   classes from the bits in which they differ.  Pairs that come near the threshold are compared on their whole sets.
   A large family is cut into blocks, and every pair of blocks is a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm.graph import components
from meridian.llm.words import mix, slices, split_words
from meridian.session import checkpoint_root
from meridian.sources.tables import read_table

WORDS, BANDS, ROWS = 5, 40, 5
_SAMPLES = BANDS * ROWS
_SKETCH_BITS = 1024
_RANDOM = np.random.default_rng(5)
_FACTORS = _RANDOM.integers(0, 1 << 32, _SAMPLES, np.uint32) | np.uint32(1)
_TERMS = _RANDOM.integers(0, 1 << 32, _SAMPLES, np.uint32)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """For every text, the sorted 64-bit hashes of its distinct five-word shingles; shorter texts are one shingle."""
    words = split_words(texts)
    hashes, sets = words.hashes(), []
    for at, end in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        own, width = hashes[at:end], min(WORDS, end - at)
        shingles = np.full(end - at - width + 1 if width else 0, width, np.uint64)
        for k in range(width):
            shingles = mix(shingles ^ own[k : k + len(shingles)])
        sets.append(np.unique(shingles))
    return sets


def minhash(sets: list[np.ndarray]) -> np.ndarray:
    """A row of 200 MinHash samples for each set; no set may be empty."""
    out = np.empty((len(sets), _SAMPLES), np.uint32)
    at = 0
    while at < len(sets):  # a few sets at a time, so that the arrays stay in the processor's cache
        end, size = at, 0
        while end < len(sets) and (end == at or size + len(sets[end]) <= 1 << 15):
            size += len(sets[end])
            end += 1
        values = (np.concatenate(sets[at:end]) >> np.uint64(32)).astype(np.uint32)
        starts = np.cumsum([0, *map(len, sets[at : end - 1])])
        for k in range(_SAMPLES):
            out[at:end, k] = np.minimum.reduceat(values * _FACTORS[k] + _TERMS[k], starts)
        at = end
    return out


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """A bitmap for each row of samples, as 64-bit words: a bit is set if an odd number of samples hits it."""
    spots = mix(samples + (np.arange(_SAMPLES, dtype=np.uint64) << np.uint64(32))) % np.uint64(_SKETCH_BITS)
    counts = np.zeros((len(samples), _SKETCH_BITS), np.uint8)
    np.add.at(counts, (np.arange(len(samples))[:, None], spots.astype(np.int64)), 1)
    return np.packbits(counts & 1, axis=1).view(np.uint64)


def estimated_similarity(sketch: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Jaccard similarity of one set to others, from the bits in which their odd sketches differ."""
    differ = np.bitwise_count(sketch ^ others).sum(axis=1)
    return 1 + _SKETCH_BITS / (4 * _SAMPLES) * np.log(np.maximum(1 - 2 * differ / _SKETCH_BITS, 1e-9))


def linked(sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """For every set but the first of its component, its number and that of the component's first set.

    Sets are linked if 100 * intersection >= percent * union.  Each set reached is compared only with sets not yet reached.
    """
    sketches = odd_sketches(minhash(sets))
    names, places = np.unique(np.concatenate(sets), return_inverse=True)
    places = np.split(places, np.cumsum([len(s) for s in sets])[:-1])
    marked, left = np.zeros(len(names), bool), np.arange(len(sets))
    while len(left):
        root, left = left[0], left[1:]
        reached = [root]
        while reached and len(left):
            one = reached.pop()
            marked[places[one]] = True
            # 0.25 is over five standard errors of the estimate
            close = np.flatnonzero(estimated_similarity(sketches[one], sketches[left]) >= percent / 100 - 0.25)
            common = np.array([np.count_nonzero(marked[places[k]]) for k in left[close]], np.int64)
            union = len(places[one]) + np.array([len(places[k]) for k in left[close]], np.int64) - common
            found = close[100 * common >= percent * union]
            marked[places[one]] = False
            for k in left[found].tolist():
                yield k, root
                reached.append(k)
            left = np.delete(left, found)


def near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 75, block: int = 2000) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of ``percent`` hundredths or more of their word shingles.

    Returns for every row of ``df``: ``key``, ``n_shingles``, ``component_id`` (the smallest key of its group) and
    ``kept`` (whether it has that key).  Texts without words, and null texts, are linked with nothing.  A row
    without a key is linked like any other; it is kept if no row of its group has a key.
    """
    checkpoint_root(df.sparkSession)

    @F.arrow_udf("struct<n long, same long, bands array<long>>")
    def signature(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = [pa.array([], pa.struct([("n", pa.int64()), ("same", pa.int64()), ("bands", pa.list_(pa.int64()))]))]
            for texts in slices(batch):
                sets = shingle_sets(texts)
                filled = np.array([len(s) > 0 for s in sets])
                sizes = np.array([len(s) for s in sets])
                same, bands = np.zeros(len(sets), np.int64), np.zeros((int(filled.sum()), BANDS), np.uint64)
                if filled.any():
                    same[filled] = mix(np.array([mix(s).sum() for s in sets if len(s)], np.uint64) + sizes[filled].astype(np.uint64)).view(np.int64)
                    samples = minhash([s for s in sets if len(s)]).reshape(-1, BANDS, ROWS).astype(np.uint64)
                    bands += np.arange(BANDS, dtype=np.uint64)
                    for k in range(ROWS):
                        bands = mix(bands ^ samples[:, :, k])
                ends = np.concatenate([[0], np.cumsum(filled * BANDS)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(ends, pa.array(bands.ravel().view(np.int64)))
                parts.append(pa.StructArray.from_arrays([pa.array(sizes), pa.array(same, mask=~filled), lists], ["n", "same", "bands"]))
            yield pa.concat_arrays(parts)

    texts = df.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    signed = texts.select("key", F.xxhash64("text").alias("text_hash"), signature("text").alias("s")).select("key", "text_hash", "s.*").checkpoint()
    classes = signed.where("n > 0").groupBy("same").agg(F.min("key").alias("first"), F.min("text_hash").alias("text_hash"), F.first("bands").alias("bands"))
    classes = classes.checkpoint()

    # classes that share a band with another one make up families
    banded = classes.select("same", F.explode("bands").alias("band"))
    pivots = banded.groupBy("band").agg(F.min("same").alias("b"), F.max("same").alias("top")).where("b < top")
    met = banded.join(pivots, "band").where("same > b").groupBy("same").agg(F.array_sort(F.collect_set("b")).alias("met"))
    # a class is linked to the lowest class that it met, and that one to the others: members of a large family share these links
    links = met.select(F.explode(F.transform("met", lambda b, k: F.struct(F.when(k == 0, F.col("same")).otherwise(b).alias("a"), F.col("met")[0].alias("b")))).alias("link"))
    families = components(links.select("link.*").distinct())
    sizes = families.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    members = (
        families.join(sizes, "component").join(classes.select(F.col("same").alias("node"), "text_hash"), "node")
        .select("text_hash", F.col("node").alias("same"), F.col("component").alias("family"), F.ceil(F.col("size") / block).alias("blocks"))
        .checkpoint()
    )
    bins = members.count() // block + 1
    own = F.pmod(F.xxhash64("same"), F.col("blocks"))
    other = F.explode(F.expr("sequence(0L, blocks - 1)")).alias("other")
    tasks = (
        texts.groupBy(F.xxhash64("text").alias("text_hash")).agg(F.first("text").alias("text")).join(members, "text_hash")
        .select("same", "text", "family", "blocks", own.alias("own"), other)
        .where("own <> other or blocks = 1")
        .withColumn("pair", F.xxhash64("family", F.least("own", "other"), F.greatest("own", "other")))
        # small families share a task, a pair of blocks has its own
        .withColumn("task", F.when(F.col("blocks") == 1, F.pmod("pair", F.lit(bins))).otherwise(F.col("pair")))
    )

    def confirm(table: pa.Table) -> pa.Table:
        table = table.sort_by([("pair", "ascending"), ("same", "ascending")]).combine_chunks()
        pair, same = table["pair"].to_numpy(), table["same"].to_numpy()
        sets = [s for column in table["text"].chunks for part in slices(column) for s in shingle_sets(part)]
        edges = [0, *(np.flatnonzero(pair[1:] != pair[:-1]) + 1).tolist(), len(pair)]
        links = [(same[at + k], same[at + root]) for at, end in zip(edges, edges[1:], strict=False) for k, root in linked(sets[at:end], percent)]
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"a": a, "b": b})

    links = tasks.select("task", "pair", "same", "text").groupBy("task").applyInArrow(confirm, "a long, b long")
    groups = components(links)
    grouped = classes.select("same", "first").join(groups, F.col("same") == F.col("node"), "left").select("same", "first", F.coalesce("component", "same").alias("group"))
    lowest = grouped.groupBy("group").agg(F.min("first").alias("component_id"))
    named = grouped.join(lowest, "group").select("same", "component_id")
    return signed.select("key", "n", "same").join(named, "same", "left").select(
        F.col("key").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component_id", "key").alias("component_id"),
        F.col("key").eqNullSafe(F.coalesce("component_id", "key")).alias("kept"),
    )


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document, and which document stands for the group."""
    return near_duplicates(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
