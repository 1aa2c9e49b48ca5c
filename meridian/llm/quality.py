"""Document quality from the statistics of a text, by approximate kernel ridge regression.

Random Fourier features turn a Gaussian kernel over document statistics into a plain feature vector, so the
kernel machine is fitted by normal equations that partitions sum up.  Isotonic calibration maps its output to
the share of good documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm.learning import float_lists, isotonic, labelled_texts, rows_of, summed
from meridian.llm.words import slices, split_words
from meridian.sources.tables import read_table

_IS = {
    "lower": [chr(b).islower() and b < 128 for b in range(256)],
    "upper": [chr(b).isupper() and b < 128 for b in range(256)],
    "digit": [48 <= b < 58 for b in range(256)],
    "space": [b in (9, 32) for b in range(256)],
    "line end": [b == 10 for b in range(256)],
    "sentence sign": [b in b".,;:?'\"-()" for b in range(256)],
    "exclamation": [b == 33 for b in range(256)],
    "other sign": [33 < b < 127 and not chr(b).isalnum() and b not in b".,;:?'\"-()" for b in range(256)],
}
_CLASSES = np.array(list(_IS.values()), np.uint8)
_BINS = 1000


def statistics(texts: pa.Array) -> np.ndarray:
    """Twelve numbers from 0 to 1 for each text: its length, shares of character classes, and word habits."""
    words = split_words(texts, lower=False)
    size = np.diff(words.text_start)
    filled = size > 0
    at = words.text_start[:-1][filled]
    out = np.zeros((len(size), len(_CLASSES) + 5))
    out[:, 0] = np.log1p(size) / 16
    raw = words.data[:-8]
    for k, table in enumerate(_CLASSES, 1):
        if len(at):
            # square roots spread out small shares
            out[filled, k] = np.sqrt(np.add.reduceat(table[raw], at, dtype=np.int64) / size[filled])
    count, owner, hashes = np.diff(words.first), words.owner(), words.hashes()
    share = lambda marked: np.bincount(owner[marked], minlength=len(size)) / np.maximum(count, 1)
    same = np.zeros(len(hashes), bool)
    same[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    order = np.argsort((hashes >> np.uint64(24)) | (owner.astype(np.uint64) << np.uint64(40)))
    repeated = np.zeros(len(hashes), bool)
    repeated[1:] = (hashes[order][1:] == hashes[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    out[:, -4] = share(same)
    out[:, -3] = np.bincount(owner[order][repeated], minlength=len(size)) / np.maximum(count, 1)
    out[:, -2] = np.minimum(np.bincount(owner, words.end - words.start, len(size)) / np.maximum(count, 1) / 32, 1)
    out[:, -1] = share(_CLASSES[1][words.data[words.start]] > 0)
    return out


@dataclass
class QualityModel:
    """``frequencies`` and ``phases`` of the random features, ridge ``weights``, and the calibration's points."""

    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray | None
    at: np.ndarray
    share: np.ndarray

    def features(self, stats: np.ndarray) -> np.ndarray:
        waves = np.cos(stats @ self.frequencies + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([waves, np.ones((len(stats), 1))])

    def score(self, texts: pa.Array) -> np.ndarray:
        """From 0 to 1: the share of good documents among those that look alike."""
        if self.weights is None:
            return np.full(len(texts), self.share[0])
        return np.interp(self.features(statistics(texts)) @ self.weights, self.at, self.share)


def fit_quality(docs: DataFrame, labels: DataFrame, most: int = 30_000, waves: int = 256, width: float = 0.35, ridge: float = 1e-2) -> QualityModel:
    """Fit on documents with a ``label`` of 0 or 1 in ``labels`` (``doc_id``, ``label``).

    At most ``most`` labelled documents are used.  With labels of one class only, every score is that class; without
    labels, every score is 1.
    """

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in slices(batch["text"]):
                yield pa.RecordBatch.from_arrays([batch["label"].slice(at, len(texts)), float_lists(statistics(texts))], ["label", "stats"])
                at += len(texts)

    rows = labelled_texts(docs, labels, most).mapInArrow(measured, "label double, stats array<float>").checkpoint()
    random = np.random.default_rng(7)
    model = QualityModel(random.normal(0, 1 / width, (len(_CLASSES) + 5, waves)), random.uniform(0, 2 * np.pi, waves), None, np.zeros(1), np.ones(1))

    def products(batch: pa.RecordBatch) -> np.ndarray:
        z = np.hstack([model.features(rows_of(batch["stats"])), batch["label"].to_numpy()[:, None]])
        return z.T @ z

    gram = summed(rows, products, (waves + 2, waves + 2))
    n, positive = gram[-2, -2], gram[-2, -1]
    if not 0 < positive < n:
        model.share = np.array([positive / n if n else 1.0])
        return model
    weights = np.linalg.solve(gram[:-1, :-1] + ridge * np.eye(waves + 1), gram[:-1, -1])

    def histogram(batch: pa.RecordBatch) -> np.ndarray:
        raw = model.features(rows_of(batch["stats"])) @ weights
        bins = np.clip((raw + 0.5) / 2 * _BINS, 0, _BINS - 1).astype(int)
        return np.array([np.bincount(bins, weigh, _BINS) for weigh in (raw, batch["label"].to_numpy(), np.ones(len(raw)))])

    raw, positive, total = summed(rows, histogram, (3, _BINS))
    model.at, model.share = isotonic(raw / np.maximum(total, 1), positive, total)
    model.weights = weights
    return model


def with_quality(df: DataFrame, model: QualityModel, text: str = "text", output: str = "quality_score") -> DataFrame:
    """Add ``output``, the model's score of ``text`` from 0 to 1; a null text counts as an empty one.

    Every row is kept, and an existing column named ``output`` is replaced.
    """

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(np.concatenate([np.zeros(0), *map(model.score, slices(texts))]))

    return df.withColumn(output, score(F.coalesce(F.col(text), F.lit(""))))


def bucket(key: str, parts: int):
    """Which of ``parts`` parts a row belongs to, by the CRC-32 of its key as text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % parts


def document_quality(spark: SparkSession, data_dir: str, threshold: float = 0.7) -> DataFrame:
    """Quality score of every document; a quarter of the labels is held out to measure it."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = fit_quality(docs, labels.where(bucket("doc_id", 4) != 2))
    return with_quality(docs, model, output="score").select(
        "doc_id", F.coalesce(bucket("doc_id", 4) == 2, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )
