"""Language of a text, by hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1.  A letter and its two neighbours are bound into one vector: the
three are permuted by their place and multiplied.  The bundle of a text is the sum of these vectors, and that of a
language the sum over its texts.  Random vectors are nearly orthogonal, so the cosine of two bundles shows how much
their letter sequences have in common, for any script and without a table of known sequences.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm.learning import summed
from meridian.llm.quality import bucket
from meridian.llm.words import mix, slices, text_bytes
from meridian.session import checkpoint_root
from meridian.sources.tables import read_table

SIZE = 1024
UNKNOWN = "und"
_SPACE = 32
_LETTERS, _TEXTS = 1 << 18, 256  # bundled in one go


@cache
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(code).isalpha() for code in range(0x110000)), bool, 0x110000)


def letter_vectors(codes: np.ndarray) -> np.ndarray:
    """A row of ``SIZE`` signs for each code point, always the same."""
    seeds = (codes.astype(np.uint64)[:, None] << np.uint64(16)) + np.arange(1, SIZE // 64 + 1, dtype=np.uint64)
    return np.unpackbits(mix(mix(seeds)).view(np.uint8), axis=1).view(np.int8) * 2 - 1


def _numbered(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in ascending order, and the place of every value among them."""
    most = int(values.max())
    if most >= 1 << 23:  # many different letters, as in Chinese
        return np.unique(values, return_inverse=True)
    distinct = np.flatnonzero(np.bincount(values, minlength=most + 1))
    place = np.zeros(most + 1, np.int64)
    place[distinct] = np.arange(len(distinct))
    return distinct, place[values]


def bundles(texts: pa.Array) -> np.ndarray:
    """The bundle of each text, a row of ``SIZE`` numbers; zeros for one without letters."""
    texts = pc.utf8_lower(texts)
    out = np.zeros((len(texts), SIZE), np.float32)
    codes = np.frombuffer(text_bytes(texts)[0].tobytes().decode().encode("utf-32-le"), np.uint32)
    ends = np.cumsum(pc.utf8_length(texts).to_numpy())
    letter = _is_letter()[codes]
    codes = np.where(letter, codes, _SPACE)
    before, after = np.full(len(codes), _SPACE, np.uint32), np.full(len(codes), _SPACE, np.uint32)
    before[1:], after[:-1] = codes[:-1], codes[1:]
    starts = np.concatenate([[0], ends[:-1]])[np.diff(ends, prepend=0) > 0]
    before[starts] = after[starts[1:] - 1] = _SPACE
    place = np.flatnonzero(letter)
    owner = np.searchsorted(ends, place, "right")
    at = 0
    while at < len(place):
        end = min(at + _LETTERS, int(np.searchsorted(owner, owner[at] + _TEXTS)))
        here, own = place[at:end], owner[at:end] - owner[at]
        alphabet, number = _numbered(np.concatenate([before[here], codes[here], after[here]]))
        first, second, third = number.reshape(3, -1)
        size = len(alphabet)
        grams, gram = _numbered((first * size + second) * size + third)
        signs = letter_vectors(alphabet)
        bound = np.roll(signs, 2, axis=1)[grams // size**2] * np.roll(signs, 1, axis=1)[grams // size % size] * signs[grams % size]
        times = np.bincount(own * len(grams) + gram, minlength=(own[-1] + 1) * len(grams)).reshape(-1, len(grams))
        out[owner[at] : owner[end - 1] + 1] += times.astype(np.float32) @ bound.astype(np.float32)
        at = end
    return out


def directions(vectors: np.ndarray) -> np.ndarray:
    """Rows of length one; rows of zeros stay."""
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


@dataclass
class Profiles:
    """The languages known, and the direction of each one's bundle."""

    languages: list[str]
    prototypes: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Closest language of every text, and the cosine from 0 to 1; ``UNKNOWN`` and 0 for a text without letters."""
        found = bundles(texts)
        if not self.languages:
            return [UNKNOWN] * len(found), np.zeros(len(found))
        cosines = directions(found) @ self.prototypes.T
        lettered = found.any(axis=1)
        names = [self.languages[k] if known else UNKNOWN for k, known in zip(cosines.argmax(axis=1).tolist(), lettered.tolist(), strict=True)]
        return names, np.where(lettered, np.clip(cosines.max(axis=1), 0, 1), 0).astype(np.float64)


def fit_languages(docs: DataFrame, text: str = "text", language: str = "lang", key: str = "doc_id", most: int = 5000) -> Profiles:
    """Profiles of all languages in ``docs``, each from about ``most`` texts (from all, if it has fewer).

    Which texts are taken depends on hashes of ``key`` and text alone, so every run takes the same ones.  All texts count alike,
    however long they are.  Rows without a text or a language are left out; without any others, no language is known.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select(F.col(language).alias("language"), F.make_valid_utf8(F.col(text)).alias("text"), F.xxhash64(key, text).alias("hash")).dropna()
    counts = {row["language"]: row["count"] for row in rows.groupBy("language").count().collect()}
    names = sorted(counts)
    if not names:
        return Profiles([], np.zeros((0, SIZE)))
    shares = F.create_map(*[x for name in names for x in (F.lit(name), F.lit(min(1.0, most / counts[name])))])
    number = F.array_position(F.array(*map(F.lit, names)), F.col("language")) - 1
    chance = F.pmod("hash", F.lit(1 << 30)) / float(1 << 30)
    sample = rows.where(chance < shares[F.col("language")]).select(number.cast("int").alias("language"), "text")

    def add(batch: pa.RecordBatch) -> np.ndarray:
        out, at = np.zeros((len(names), SIZE)), 0
        for texts in slices(batch["text"]):
            np.add.at(out, batch["language"].slice(at, len(texts)).to_numpy(), directions(bundles(texts)))
            at += len(texts)
        return out

    prototypes = summed(sample, add, (len(names), SIZE))
    known = prototypes.any(axis=1)
    return Profiles([name for name, some in zip(names, known, strict=True) if some], directions(prototypes[known]))


def with_language(df: DataFrame, profiles: Profiles, text: str = "text", output: str = "language") -> DataFrame:
    """Add ``output``, a struct of the likeliest language ``name`` and its ``score``, the cosine from 0 to 1.

    A text that is null or has no letters gets ``und`` and 0, and so does every text if no language is known.  Of equally
    close languages the first by name is taken.  Texts are read whole, a few at a time.  Every row is kept, and an
    existing column named ``output`` is replaced.
    """

    @F.arrow_udf("struct<name string, score double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            parts = [profiles.predict(texts) for texts in slices(column)]
            names, scores = [name for part, _ in parts for name in part], np.concatenate([np.zeros(0), *[part for _, part in parts]])
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], ["name", "score"])

    return df.withColumn(output, predict(F.make_valid_utf8(F.coalesce(F.col(text), F.lit("")))))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a third of the stated languages is held out to measure it."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text", "lang"])
    held_out = F.coalesce(bucket("doc_id", 3) == 1, F.lit(False))
    profiles = fit_languages(docs.where(~held_out))
    return with_language(docs, profiles).select("doc_id", held_out.alias("held_out"), F.col("language.name").alias("lang_pred"), "language.score")
