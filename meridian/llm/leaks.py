"""Finding benchmark items that leaked into documents, reworded ones too.

Passages of 32 words are compared with benchmark items in a latent space: the leading singular vectors of all
passages' TF-IDF matrix, found by a randomised range finder whose products partitions sum up.  Passages that lie in
an item's direction are then read word by word: a leak keeps most of the item's words in their order (their longest
common subsequence) and most of its uncommon words, which stand for its answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm.learning import summed
from meridian.llm.words import PUNCTUATION, slices, split_words
from meridian.session import checkpoint_root
from meridian.sources.tables import read_table

#: Passages overlap by half: each consists of two neighbouring steps of 16 words.
STEP = 16
#: Bytes of word numbers handled at once.
_PART = 1 << 18


@dataclass
class Items:
    """A block of benchmark items over a vocabulary of their own words; word 0 stands for all others."""

    ids: list
    words: list[np.ndarray]
    vocabulary: np.ndarray
    weight: np.ndarray | None = None  # of each word: its inverse passage frequency, 0 for common words
    basis: np.ndarray | None = None  # of the latent space, a row for each word

    @property
    def kind(self) -> type:
        """Smallest type for word numbers."""
        return np.uint16 if len(self.vocabulary) < 1 << 16 else np.uint32

    def number(self, hashes: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at + 1, 0).astype(self.kind)


def read_items(rows: list) -> Items:
    words = split_words(pa.array([r[1] for r in rows], pa.string()), PUNCTUATION)
    hashes = words.hashes()
    items = Items([r[0] for r in rows], [], np.unique(hashes))
    items.words = [items.number(hashes[a:b]) for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
    return items


def passage_words(column: pa.Array, kind: type) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All word numbers of a batch, where each document starts, and for each word the number of its step.

    Steps of different documents are at least two apart, so that neighbouring steps belong to one document.
    """
    texts = [np.frombuffer(x, kind).astype(np.int64) for x in column.to_pylist()]
    sizes = np.array([len(t) for t in texts], np.int64)
    first = np.concatenate([[0], np.cumsum(sizes)])
    step = np.concatenate([[0], np.cumsum(sizes // STEP + 2)])
    inside = np.arange(first[-1]) - np.repeat(first[:-1], sizes)
    return np.concatenate([np.zeros(0, np.int64), *texts]), first, np.repeat(step[:-1], sizes) + inside // STEP


def _passages(values: np.ndarray, step: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums of ``values`` over each step that has rows and the one after it; ``step`` ascends."""
    starts = np.flatnonzero(np.diff(step, prepend=-1))
    steps, sums = step[starts], np.add.reduceat(values, starts, axis=0)
    out = sums.copy()
    next_to = np.flatnonzero(np.diff(steps) == 1)
    out[next_to] += sums[next_to + 1]
    return steps, out


def longest_common_subsequence(item: np.ndarray, text: np.ndarray) -> int:
    """Its length, with one bit of an integer for each word of ``item``."""
    places: dict[int, int] = {}
    for k, word in enumerate(item.tolist()):
        places[word] = places.get(word, 0) | 1 << k
    row = full = (1 << len(item)) - 1
    for word in text.tolist():
        if hits := row & places.get(word, 0):
            row = ((row + hits) | (row - hits)) & full
    return len(item) - row.bit_count()


def _fit(items: Items, numbered: DataFrame, rank: int, common: float) -> None:
    """Set the weights and the latent basis of ``items`` from all passages."""
    size = len(items.vocabulary) + 1

    def frequencies(batch: pa.RecordBatch) -> np.ndarray:
        out = np.zeros(size)
        for part in slices(batch["words"], _PART):
            words, _, step = passage_words(part, items.kind)
            seen = np.unique(step[words > 0] * size + words[words > 0]) % size
            out += np.bincount(seen, minlength=size)
            out[0] += len(np.unique(step))
        return out

    counts = summed(numbered, frequencies, (size,))
    steps = max(counts[0], 1)
    weight = np.log(1 + steps / np.maximum(counts, 1))
    keep = counts <= common * steps
    for words in items.words:
        # an item of common words is known by its least common ones: four, and those hardly more common, as all words
        # of an item are that stands in many documents
        own = np.unique(words)
        fourth = np.sort(counts[own])[:4][-1:]
        if (fourth > common * steps).any():
            keep[own[counts[own] <= 2 * fourth]] = True
    items.weight = np.where(keep, weight, 0)
    items.weight[0] = 0
    random = np.random.default_rng(11).normal(size=(size, rank))

    def products(batch: pa.RecordBatch) -> np.ndarray:
        out = np.zeros((size, rank))
        for part in slices(batch["words"], _PART):
            words, _, step = passage_words(part, items.kind)
            used = np.flatnonzero(items.weight[words])
            if not len(used):
                continue
            words, step = words[used], step[used]
            values = items.weight[words][:, None]
            steps, projected = _passages(values * random[words], step)
            rows = values * projected[np.searchsorted(steps, step)]
            order = np.argsort(words, kind="stable")
            starts = np.flatnonzero(np.diff(words[order], prepend=-1))
            out[words[order][starts]] += np.add.reduceat(rows[order], starts, axis=0)
        return out

    # an orthonormal basis of the passages' leading directions, and of the items', which may be rare in the corpus
    leading, strength, _ = np.linalg.svd(summed(numbered, products, (size, rank)), full_matrices=False)
    own = np.zeros((size, len(items.words)))
    for k, words in enumerate(items.words):
        np.add.at(own[:, k], words, items.weight[words])
    basis, sizes, _ = np.linalg.svd(np.hstack([leading[:, strength > 1e-9], own / np.maximum(np.linalg.norm(own, axis=0), 1e-9)]), full_matrices=False)
    items.basis = basis[:, sizes > 1e-6]


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", block: int = 256,
    rank: int = 32, common: float = 0.002, cosine: float = 0.25, order: float = 0.6, answer: float = 0.6,
) -> DataFrame:
    """Documents that hold a benchmark item, with ``key``, ``item``, ``cosine``, ``order_share`` and ``answer_share``.

    A leak reaches the three limits: cosine in the latent space, of a passage or of a span as long as the item; share of
    the item's words found in order; and share of its uncommon words found.  The benchmark is read in blocks of ``block`` items, each with a pass over the
    documents, so no step depends on its whole size.  Null or empty texts and items match nothing; rows that are equal
    in ``key`` are reported once for each item.
    """
    checkpoint_root(docs.sparkSession)
    kind = f"{key} {docs.schema[key].dataType.simpleString()}, {item} {benchmark.schema[item].dataType.simpleString()}"
    found = docs.sparkSession.createDataFrame([], f"{kind}, cosine double, order_share double, answer_share double")
    docs = docs.select(key, F.lower(text).alias(text))
    rows = benchmark.select(item, F.lower(text).alias(text)).where(F.col(text).isNotNull()).toLocalIterator()
    while part := list(islice(rows, block)):
        items = read_items(part)
        if len(items.vocabulary):
            found = found.union(_search(docs, items, kind, rank, common, (cosine, order, answer)))
    return found.groupBy(key, item).agg(*[F.max(c).alias(c) for c in ("cosine", "order_share", "answer_share")])


def _search(docs: DataFrame, items: Items, kind: str, rank: int, common: float, limits: tuple[float, float, float]) -> DataFrame:
    key, text = docs.columns

    @F.arrow_udf("binary")
    def numbers(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            out = []
            for texts in slices(column):
                words = split_words(texts, PUNCTUATION)
                known = items.number(words.hashes())
                out += [known[a:b].tobytes() for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
            yield pa.array(out, pa.binary())

    numbered = docs.where(F.col(text).isNotNull()).select(key, numbers(text).alias("words")).checkpoint()
    _fit(items, numbered, rank, common)
    queries = np.array([(items.weight[w][:, None] * items.basis[w]).sum(axis=0) for w in items.words])
    norms = np.linalg.norm(queries, axis=1)
    queries /= np.maximum(norms, 1e-9)[:, None]
    queries, items.basis = queries.astype(np.float32), items.basis.astype(np.float32)
    usual = items.weight[items.weight > 0].mean()
    least_cosine, least_order, least_answer = limits
    # a copy lies in so many passages side by side, and one of them holds at least that part of the item's vector
    pieces = np.array([-(-(len(w) + STEP - 1) // (2 * STEP)) for w in items.words])
    least_part = np.where(norms > 0, least_answer * norms / np.maximum(pieces, 1), np.inf).astype(np.float32)

    def span_cosine(near: np.ndarray, q: int) -> float:
        """Highest cosine of an item with a span of its own length: other words around a short item do not count."""
        width = min(len(items.words[q]), len(near))
        values = np.hstack([items.weight[near][:, None] * items.basis[near], (near == 0)[:, None]])
        sums = np.cumsum(np.vstack([np.zeros_like(values[:1]), values]), axis=0)
        spans = sums[width:] - sums[:-width]
        length = np.sqrt((spans[:, :-1] ** 2).sum(axis=1) + usual**2 * spans[:, -1])
        return float((spans[:, :-1] @ queries[q] / np.maximum(length, 1e-9)).max())

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in slices(batch["words"], _PART):
                yield batch.slice(at, len(part))
                at += len(part)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            words, first, step = passage_words(batch["words"], items.kind)
            used = np.flatnonzero(items.weight[words])
            hits = []
            if len(used):
                steps, several = _passages(np.ones((len(used), 1)), step[used])
                full = np.zeros(int(step[-1]) + 2, bool)
                full[steps[several[:, 0] > 1]] = True  # one word alone is no leak
                full[1:] |= full[:-1].copy()
                used = used[full[step[used]]]
            if len(used):
                places = step[used]
                steps, latent = _passages(items.weight[words[used]].astype(np.float32)[:, None] * items.basis[words[used]], places)
                # words that no item has are uncommon ones as a rule; they lengthen the passage's vector
                others = np.bincount(step[words == 0], minlength=int(step[-1]) + 2)
                length = np.sqrt((latent**2).sum(axis=1) + usual**2 * (others[steps] + others[steps + 1]))
                along = latent @ queries.T
                alike = along / np.maximum(length, 1e-9)[:, None]
                for k, q in zip(*np.nonzero((alike >= least_cosine) | (along >= least_part)), strict=True):
                    at = np.searchsorted(step, steps[k])
                    doc = np.searchsorted(first, at, "right") - 1
                    item = items.words[q]
                    near = words[max(first[doc], at - len(item)) : min(first[doc + 1], at + 2 * STEP + len(item))]
                    weight = items.weight[np.unique(item)]
                    answer = weight[np.isin(np.unique(item), near)].sum() / max(weight.sum(), 1e-9)
                    if answer >= least_answer and (share := longest_common_subsequence(item, near) / len(item)) >= least_order:
                        near_cosine = float(alike[k, q]) if alike[k, q] >= least_cosine else span_cosine(near, q)
                        if near_cosine >= least_cosine:
                            hits.append((int(doc), int(q), near_cosine, share, float(answer)))
            doc, q, *shares = zip(*hits, strict=True) if hits else [[]] * 5
            ids = pa.array([items.ids[k] for k in q], item_type)
            yield pa.RecordBatch.from_arrays(
                [batch[key].take(pa.array(doc, pa.int64())), ids, *[pa.array(s, pa.float64()) for s in shares]],
                [key, "item", "cosine", "order_share", "answer_share"],
            )

    item_type = pa.array(items.ids).type
    names = kind.split(", ")[1].split(" ")
    return numbered.mapInArrow(search, f"{kind.split(', ')[0]}, item {names[1]}, cosine double, order_share double, answer_share double")


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds an item of the benchmark, with the item."""
    return find_leaks(read_table(spark, data_dir, "documents", ["doc_id", "text"]), read_table(spark, data_dir, "benchmark"))
