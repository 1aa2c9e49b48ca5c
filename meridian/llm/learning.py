"""Fitting small models on large tables: bounded labelled samples and sums over partitions.

Only matrices whose size follows from the number of features travel to the driver, never rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.session import checkpoint_root


def labelled_texts(docs: DataFrame, labels: DataFrame, most: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``label`` (double) and ``text`` of labelled documents: at most ``most`` of ``labels`` (``key``, ``label``).

    Beyond the bound, the rows with the smallest key hashes are taken, so every run takes the same ones.  The
    bounded label table is broadcast, so no text is shuffled.  Null keys, labels and texts are left out.
    """
    checkpoint_root(docs.sparkSession)
    sample = (
        labels.select(F.col(key).alias("_key"), F.col("label").cast("double").alias("label")).dropna()
        .groupBy("_key").agg(F.max("label").alias("label")).orderBy(F.xxhash64("_key"), "_key").limit(most)
    )
    texts = docs.select(F.col(key).alias("_id"), F.col(text).alias("text")).where(F.col("text").isNotNull())
    return texts.join(F.broadcast(sample), F.col("_id") == F.col("_key")).select("label", "text").checkpoint()


def summed(df: DataFrame, matrix: Callable[[pa.RecordBatch], np.ndarray], shape: tuple[int, ...]) -> np.ndarray:
    """Sum of ``matrix(batch)`` over all rows of ``df``; each partition adds up its own share first."""

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            if batch.num_rows:
                total += matrix(batch)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total.ravel()[used])], ["cell", "value"])

    total = np.zeros(shape)
    sums = df.mapInArrow(cells, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    total.ravel()[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    return total


def rows_of(column: pa.Array) -> np.ndarray:
    """A column of equally long float arrays as a matrix."""
    return np.asarray(column.flatten(), dtype=np.float64).reshape(len(column), -1)


def float_lists(matrix: np.ndarray) -> pa.Array:
    """A matrix as an Arrow column of float arrays, one for each row."""
    values = pa.array(np.ascontiguousarray(matrix, np.float32).ravel())
    return pa.ListArray.from_arrays(np.arange(0, matrix.size + 1, max(1, matrix.shape[1]), dtype=np.int32)[: len(matrix) + 1], values)


def isotonic(score: np.ndarray, positive: np.ndarray, total: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nondecreasing share of positives over ascending scores: the pooled blocks' mean scores and shares."""
    blocks: list[list[float]] = []
    for s, p, n in zip(score, positive, total, strict=True):
        if n:
            blocks.append([s * n, p, n])
            while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
                last = blocks.pop()
                blocks[-1] = [a + b for a, b in zip(blocks[-1], last, strict=True)]
    s, p, n = np.array(blocks).T
    return s / n, p / n
