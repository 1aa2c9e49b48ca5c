"""Removing long byte strings that occur more than once in a corpus.

A string of a given length, 400 bytes by default, counts as repeated if it starts at another place too, in any text.  Comparing all suffixes of
the corpus would move it many times over, so each window of that length is represented by its anchor:

1. The anchor of a window is the place of its smallest 32-byte hash.  Equal windows have equal anchors at equal
   offsets, and neighbouring windows mostly share one, so 400-byte windows have about one anchor for 185 bytes.
2. The context of an anchor, up to 368 bytes before and 400 bytes after it, holds all its windows.  A context that
   occurs twice is repeated as a whole; an anchor hash that occurs once has no repeated window.
3. Only different contexts with equal anchor hashes are sorted: their right sides forwards and their left sides
   backwards.  Two windows are equal if both of their sides fall into the same run of common prefixes.
4. An anchor hash with too many different contexts for one task has the hashes of their windows counted instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm.membership import may_be_among
from meridian.llm.suffixes import deep_shallow_order
from meridian.llm.words import hash_spans, mix, slices, text_bytes
from meridian.session import checkpoint_root
from meridian.sources.tables import read_table

LENGTH, GRAM = 400, 32


def anchors(texts: pa.Array, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Anchors of all windows of ``texts``: text number, place in the batch, hash, bytes before and after it, context hash."""
    raw, starts = text_bytes(texts)
    count, reach = len(raw) - length + 1, length - GRAM
    whole = [(a, b - length + 1) for a, b in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True) if b - a >= length]
    if not whole:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.uint64, np.int64, np.int64, np.uint64))
    data = np.concatenate([raw, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(raw), "<u8", data, strides=(1,))
    grams = np.full(len(raw) - GRAM + 1, GRAM, np.uint64)
    for k in range(0, GRAM, 8):
        grams = mix(grams ^ eight[k : k + len(grams)])
    bits = np.uint64(len(raw).bit_length())
    lowest = (grams >> bits << bits) | np.arange(len(grams), dtype=np.uint64)
    width = 1
    while 2 * width <= reach + 1:
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    lowest = np.minimum(lowest[:count], lowest[reach + 1 - width :][:count])
    inside = np.concatenate([np.arange(a, b) for a, b in whole])
    place = (lowest[inside] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    place = place[np.concatenate([[True], place[1:] != place[:-1]])]
    owner = np.searchsorted(starts, place, "right") - 1
    before, after = np.minimum(place - starts[owner], reach), np.minimum(starts[owner + 1] - place, length)
    context = mix(hash_spans(data, place - before, place + after) ^ before.astype(np.uint64))
    return owner, place, grams[place], before, after, context


def repeated_windows(left: list[bytes], right: list[bytes], many: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """For each context, which of its windows are repeated: column i is the window that starts i bytes before the anchor.

    ``left`` holds the bytes before the anchors, backwards; ``many`` marks contexts that occur more than once.
    """
    out = np.zeros((len(left), length - GRAM + 1), bool)
    sides = []
    for strings in (left, right):
        order, shared = deep_shallow_order(strings)
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        sides.append((rank, shared))
    (left_rank, left_shared), (right_rank, right_shared) = sides
    sizes = np.array([[len(a), len(b)] for a, b in zip(left, right, strict=True)]).reshape(-1, 2)
    # a few bytes to the left are below the shallow depth; there, and only there, they are compared directly
    heads = np.frombuffer(b"".join(s[:24].ljust(24, b"\0") for s in left), np.uint8).reshape(len(left), 24)
    same = np.zeros(len(left), np.int64)
    for i in range(length - GRAM + 1):
        fits = (sizes[:, 0] >= i) & (sizes[:, 1] >= length - i)
        if 0 < i <= 24:
            same = np.unique(same * 256 + heads[:, i - 1], return_inverse=True)[1]
        elif i > 24:
            same = np.cumsum(left_shared < i)[left_rank]
        run = np.cumsum(right_shared < length - i)[right_rank]
        rows = np.flatnonzero(fits)
        codes = same[rows] * (len(left) + 1) + run[rows]
        _, number, times = np.unique(codes, return_inverse=True, return_counts=True)
        out[rows, i] = (times[number] > 1) | many[rows]
    return out


def window_hashes(left: list[bytes], right: list[bytes], length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of the contexts: number of the context, bytes before the anchor, and a hash of both these bytes and the window."""
    data = np.frombuffer(b"".join(a[::-1] + b for a, b in zip(left, right, strict=True)) + bytes(8), np.uint8)
    sizes = np.array([[len(a), len(b)] for a, b in zip(left, right, strict=True)], np.int64).reshape(-1, 2)
    anchor, lowest = np.cumsum(sizes.sum(axis=1)) - sizes[:, 1], np.maximum(length - sizes[:, 1], 0)
    count = np.maximum(sizes[:, 0] - lowest + 1, 0)
    owner = np.repeat(np.arange(len(left)), count)
    before = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count - lowest, count)
    start = anchor[owner] - before
    return owner, before, mix(hash_spans(data, start, start + length) ^ before.astype(np.uint64))


def covers(windows: np.ndarray, length: int = LENGTH) -> list[list[int]]:
    """For each context, the bytes that its repeated windows cover: start and end, relative to the anchor, one after another."""
    padded = np.pad(windows, ((0, 0), (1, 1))).astype(np.int8)
    row, first = np.nonzero(np.diff(padded, axis=1) == 1)
    last = np.nonzero(np.diff(padded, axis=1) == -1)[1] - 1
    out: list[list[int]] = [[] for _ in range(len(windows))]
    for k, a, b in zip(row.tolist(), first.tolist(), last.tolist(), strict=True):
        out[k] += [-b, length - a]
    return out


def _covers_by_counts(pieces: DataFrame, length: int) -> DataFrame:
    """``context`` and ``covers`` of contexts with a repeated window, whatever the number of contexts with one anchor hash.

    All windows of a context hold its anchor, so together they cover one span: from the first repeated one to the last.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for at in range(0, len(rows), 500):
                part = rows.slice(at, 500)
                owner, before, window = window_hashes(part["left"].to_pylist(), part["right"].to_pylist(), length)
                columns = [part["context"].take(pa.array(owner)), part["many"].take(pa.array(owner)), pa.array(before, pa.int32()), pa.array(window.view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, ["context", "many", "before", "window"])

    windows = pieces.mapInArrow(cut, "context long, many boolean, before int, window long")
    several = windows.groupBy("window").agg(F.sum(F.when(F.col("many"), 2).otherwise(1)).alias("n")).where("n > 1").select("window").checkpoint()
    ends = [F.min("before").alias("low"), F.max("before").alias("high")]
    # the outermost windows that may be repeated, each context's own task finds them; nearly always they are
    at = F.struct("before", "window")
    likely = windows.where(may_be_among(several, "window")("window"))
    outer = likely.groupBy("context").agg(F.min(at).alias("first"), F.max(at).alias("last")).checkpoint()
    sure = (
        outer.join(several, F.col("first.window") == F.col("window"), "left_semi").join(several, F.col("last.window") == F.col("window"), "left_semi")
        .select("context", F.col("first.before").alias("low"), F.col("last.before").alias("high")).checkpoint()
    )
    unsure = outer.select("context").join(sure, "context", "left_anti").checkpoint()
    if not unsure.isEmpty():
        rest = likely.where(may_be_among(unsure, "context")("context")).join(unsure, "context", "left_semi")
        sure = sure.union(rest.join(several, "window").groupBy("context").agg(*ends))
    return sure.select("context", F.array(-F.col("high"), F.lit(length) - F.col("low")).alias("covers"))


def without_repeats(df: DataFrame, text: str = "text", output: str = "repeats", length: int = LENGTH, batch: int = 20_000) -> DataFrame:
    """Add ``output``, a struct with what is left of ``text`` when all repeated strings of ``length`` bytes are removed.

    Fields: ``n_bytes`` of the text; ``n_removed``, bytes covered by a repeated string; ``n_spans``, maximal runs of
    these; ``kept``, the other bytes (a removed run may start or end within a character).  Copies remove each other,
    so a passage is gone from all its places.  A null text counts as an empty one.  Every row is kept, an existing
    column named ``output`` is replaced, and other columns may have any name.  Texts are read whole, however long;
    ``length`` must be at least 56.
    """
    if length < GRAM + 24:
        raise ValueError(f"length must be at least {GRAM + 24}, got {length}")
    checkpoint_root(df.sparkSession)
    df = df.drop(output)
    pair = pa.struct([("gram", pa.int64()), ("context", pa.int64())])

    @F.arrow_udf("array<struct<gram long, context long>>")
    def anchored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            parts = [pa.array([], pa.list_(pair))]
            for texts in slices(column):
                owner, _, gram, _, _, context = anchors(texts, length)
                ends = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(texts)))]).astype(np.int32)
                values = pa.StructArray.from_arrays([pa.array(gram.view(np.int64)), pa.array(context.view(np.int64))], ["gram", "context"])
                parts.append(pa.ListArray.from_arrays(ends, values))
            yield pa.concat_arrays([p.cast(pa.list_(pair)) for p in parts])

    texts = df.select(F.coalesce(F.col(text), F.lit("")).alias("text")).where(F.octet_length("text") >= length).select("text", F.xxhash64("text").alias("text_hash"))
    found = texts.select("text_hash", anchored("text").alias("anchors")).checkpoint()
    places = found.select("text_hash", F.inline("anchors"))
    contexts = places.groupBy("gram", "context").agg(F.count(F.lit(1)).alias("n"), F.min("text_hash").alias("text_hash"))
    grams = contexts.groupBy("gram").agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("different")).where("total > 1")
    repeated = contexts.join(grams, "gram").checkpoint()

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            at = 0
            for part in slices(rows["text"]):
                wanted = rows["wanted"].slice(at, len(part))
                at += len(part)
                owner, place, gram, before, after, context = anchors(part, length)
                data, starts = text_bytes(part)
                chosen = {(k, c): n for k, row in enumerate(wanted.to_pylist()) for c, n in ((x["context"], x["n"]) for x in row)}
                out = []
                for k, p, g, b, a, c in zip(owner.tolist(), place.tolist(), gram.view(np.int64).tolist(), before.tolist(), after.tolist(), context.view(np.int64).tolist(), strict=True):
                    if n := chosen.pop((k, c), 0):
                        out.append((g, c, n > 1, data[p - b : p][::-1].tobytes(), data[p : p + a].tobytes()))
                columns = list(zip(*out, strict=True)) or [[]] * 5
                kinds = [pa.int64(), pa.int64(), pa.bool_(), pa.binary(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], ["gram", "context", "many", "left", "right"])

    def pieces(chosen: DataFrame) -> DataFrame:
        wanted = chosen.groupBy("text_hash").agg(F.collect_list(F.struct("context", "n")).alias("wanted"))
        # few texts stand for the contexts of all others, so most need not be moved
        standing = texts.where(may_be_among(chosen, "text_hash")("text_hash"))
        return (
            standing.groupBy("text_hash").agg(F.first("text").alias("text")).join(wanted, "text_hash").select("text", "wanted")
            .mapInArrow(cut_out, "gram long, context long, many boolean, left binary, right binary")
        )

    sorted_out = repeated.where(F.col("different").between(2, batch))
    bins = sorted_out.count() // batch + 1

    def compare(table: pa.Table) -> pa.Table:
        windows = repeated_windows(table["left"].to_pylist(), table["right"].to_pylist(), table["many"].to_numpy(), length)
        return pa.table({"context": table["context"], "covers": pa.array(covers(windows, length), pa.list_(pa.int32()))})

    covered = (
        pieces(sorted_out).withColumn("bin", F.pmod(F.xxhash64("gram"), F.lit(bins))).groupBy("bin")
        .applyInArrow(compare, "context long, covers array<int>").where(F.size("covers") > 0)
    )
    counted = repeated.where(F.col("different") > max(batch, 1))
    if not counted.isEmpty():
        covered = covered.union(_covers_by_counts(pieces(counted).checkpoint(), length))
    # without another context to compare with, a repeated one is repeated as a whole: null stands for all its bytes
    covered = covered.union(repeated.where("different = 1").select("context", F.lit(None).cast("array<int>")))
    by_text = (
        places.select("text_hash", "context").distinct().join(covered, "context")
        .groupBy("text_hash").agg(F.collect_list(F.struct("context", "covers")).alias("covered")).checkpoint()
    )

    @F.arrow_udf("struct<n_bytes long, n_removed long, n_spans long, kept binary>")
    def remove(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for column, covered in columns:
            n_bytes, n_removed, n_spans, kept, at = [], [], [], [], 0
            for part in slices(column):
                data, starts = text_bytes(part)
                known = {(k, x["context"]): x["covers"] for k, row in enumerate(covered.slice(at, len(part)).to_pylist()) for x in row or ()}
                at += len(part)
                steps = np.zeros(len(data) + 1, np.int32)
                if known:
                    owner, place, _, before, after, context = anchors(part, length)
                    for k, p, b, a, c in zip(owner.tolist(), place.tolist(), before.tolist(), after.tolist(), context.view(np.int64).tolist(), strict=True):
                        spans = known.get((k, c), ())
                        for x, y in [(-b, a)] if spans is None else zip(*[iter(spans)] * 2, strict=True):
                            steps[p + x] += 1
                            steps[p + y] -= 1
                gone = np.cumsum(steps[:-1]) > 0
                for a, b in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
                    own = gone[a:b]
                    n_bytes.append(b - a)
                    n_removed.append(int(np.count_nonzero(own)))
                    n_spans.append(int(np.count_nonzero(own[1:] & ~own[:-1]) + own[:1].sum()))
                    kept.append(data[a:b][~own].tobytes() if n_removed[-1] else data[a:b].tobytes())
            arrays = [pa.array(n_bytes, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(n_spans, pa.int64()), pa.array(kept, pa.binary())]
            yield pa.StructArray.from_arrays(arrays, ["n_bytes", "n_removed", "n_spans", "kept"])

    plain = df.toDF(*[f"c{k}" for k in range(len(df.columns))])
    own = F.coalesce(F.col(f"c{df.columns.index(text)}"), F.lit(""))
    may_have = may_be_among(by_text, "text_hash")(F.xxhash64(own))
    whole = (
        plain.where(~may_have)
        .withColumn("repeats", F.struct(F.octet_length(own).cast("long").alias("n_bytes"), F.lit(0).cast("long").alias("n_removed"), F.lit(0).cast("long").alias("n_spans"), own.cast("binary").alias("kept")))
    )
    cut = plain.where(may_have).withColumn("text_hash", F.xxhash64(own)).join(by_text, "text_hash", "left").withColumn("repeats", remove(own, "covered")).drop("text_hash", "covered")
    return whole.union(cut).toDF(*df.columns, output)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document consists of strings of 400 bytes that stand elsewhere too, and a digest of the rest."""
    rest = without_repeats(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
    return rest.select("doc_id", "repeats.n_bytes", "repeats.n_removed", "repeats.n_spans", F.sha2("repeats.kept", 256).alias("kept_sha256"))
