"""Sampling rates for documents, so that a training mix has wanted shares of words from each domain.

Few documents state their domain reliably, and some belong to several.  A classifier fitted on a labelled table
gives every document a probability for each domain.  Projected gradient descent then finds nonnegative rates whose
expected words per domain meet the targets, as close to equal rates as possible.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm.learning import float_lists, labelled_texts, rows_of, summed
from meridian.llm.words import PUNCTUATION, slices, split_words
from meridian.session import checkpoint_root
from meridian.sources.tables import read_table

#: Wanted shares of words for each language of the corpus.
TARGETS = {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}
_SLOTS = 1 << 13


@dataclass
class Mix:
    """``chances`` are log probabilities of hashed words by domain; ``steps`` the gradients of all iterations so far."""

    domains: list[str]
    chances: np.ndarray
    prior: np.ndarray
    least: float = 0.0
    pull: float = 0.02
    steps: list[np.ndarray] = field(default_factory=list)
    reached: dict[str, float] = field(default_factory=dict)  # share of words that each domain has in the mix

    def memberships(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Words of each text, and its probability for each domain; long texts count as 50 words of evidence."""
        words = split_words(texts, PUNCTUATION)
        slot, owner, count = (words.hashes() >> np.uint64(51)).astype(np.int64), words.owner(), np.diff(words.first)
        logs = np.array([np.bincount(owner, row[slot], len(count)) for row in self.chances]).T
        logs = self.prior + logs * (np.minimum(count, 50) / np.maximum(count, 1))[:, None]
        chance = np.exp(logs - logs.max(axis=1, keepdims=True))
        return count, chance / chance.sum(axis=1, keepdims=True)

    def rates(self, memberships: np.ndarray) -> np.ndarray:
        """A document's rate follows from its memberships and the gradients alone, so no rates need to be stored."""
        rate = np.ones(len(memberships))
        for step in self.steps:
            rate = np.maximum(self.least, rate - (memberships @ step + self.pull * (rate - 1)))
        return rate


def fit_mix(
    docs: DataFrame, labelled: DataFrame, targets: dict[str, float], most: int = 20_000, least: float = 0.0, grow: bool = False, iterations: int = 12, most_iterations: int = 100,
) -> Mix:
    """Fit rates for ``docs`` (``text``) to the shares of ``targets``, with ``labelled`` (``doc_id``, ``domain``).

    At most ``most`` labelled documents train the classifier; other domains than those of ``targets`` are ignored.  The
    mix has as many words as the corpus or, with ``grow``, as many as it takes to use every domain in full.  No rate falls
    below ``least``.  After ``iterations`` more follow, up to ``most_iterations``, until the words of every domain are
    within 2 % of the larger of its target and its share of the corpus; ``reached`` has the shares of the mix.  A domain
    with less than one expected word in the corpus cannot be sampled and is left out.  Without labelled documents all domains are equally likely, and an empty corpus keeps rates of 1.
    """
    checkpoint_root(docs.sparkSession)
    domains = list(targets)
    number = F.array_position(F.array(*map(F.lit, domains)), F.col("domain")) - 1
    sample = labelled_texts(docs, labelled.where(F.col("domain").isin(domains)).select("doc_id", number.alias("label")), most)

    def count_words(batch: pa.RecordBatch) -> np.ndarray:
        out, at = np.zeros((len(domains), _SLOTS + 1)), 0
        for texts in slices(batch["text"]):
            label = batch["label"].slice(at, len(texts)).to_numpy().astype(np.int64)
            at += len(texts)
            words = split_words(texts, PUNCTUATION)
            cell = label[words.owner()] * _SLOTS + (words.hashes() >> np.uint64(51)).astype(np.int64)
            out[:, :-1] += np.bincount(cell, minlength=len(domains) * _SLOTS).reshape(len(domains), _SLOTS)
            out[:, -1] += np.bincount(label, minlength=len(domains))
        return out

    counts = summed(sample, count_words, (len(domains), _SLOTS + 1))
    chances = np.log((counts[:, :-1] + 0.1) / (counts[:, :-1].sum(axis=1, keepdims=True) + 0.1 * _SLOTS))
    mix = Mix(domains, chances, np.log((counts[:, -1] + 1) / (counts[:, -1].sum() + len(domains))), least)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch["text"]):
                words, chance = mix.memberships(texts)
                yield pa.RecordBatch.from_arrays([pa.array(words.astype(np.float64)), float_lists(chance)], ["words", "chance"])

    rows = docs.where("text is not null").select("text").mapInArrow(measured, "words double, chance array<float>").checkpoint()

    def expected(batch: pa.RecordBatch) -> np.ndarray:
        chance = rows_of(batch["chance"])
        return (batch["words"].to_numpy() * mix.rates(chance)) @ chance

    totals = summed(rows, expected, (len(domains),))
    if not totals.sum():
        return mix
    share = totals / totals.sum()
    wanted = np.array(list(targets.values())) / sum(targets.values())
    if grow:
        wanted = wanted * np.max(share / np.maximum(wanted, 1e-9))
    now = share
    present = totals >= 1
    while len(mix.steps) < iterations or (len(mix.steps) < most_iterations and (np.abs(now - wanted) > 0.02 * np.maximum(wanted, share))[present].any()):
        # dividing by the shares makes small domains converge as fast as large ones
        mix.steps.append(np.where(present, (now - wanted) / np.where(present, share, 1), 0))
        now = summed(rows, expected, (len(domains),)) / totals.sum()
    mix.reached = dict(zip(domains, (now / now.sum()).tolist(), strict=True))
    return mix


def with_rates(df: DataFrame, mix: Mix, text: str = "text", output: str = "mix") -> DataFrame:
    """Add ``output``, a struct of ``n_words``, ``domains`` (a probability for each target domain, in order) and ``rate``.

    A null text counts as an empty one.  Every row is kept, and an existing column named ``output`` is replaced.
    """

    @F.arrow_udf("struct<n_words long, domains array<float>, rate double>")
    def rate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            parts = [mix.memberships(texts) for texts in slices(column)]
            words = np.concatenate([np.zeros(0, np.int64), *[w for w, _ in parts]])
            chance = np.concatenate([np.zeros((0, len(mix.domains))), *[c for _, c in parts]])
            yield pa.StructArray.from_arrays([pa.array(words), float_lists(chance), pa.array(mix.rates(chance))], ["n_words", "domains", "rate"])

    return df.withColumn(output, rate(F.coalesce(F.col(text), F.lit(""))))


def reviewed_languages(spark: SparkSession, data_dir: str, docs: DataFrame) -> DataFrame:
    """``doc_id`` and language (``domain``) of the documents that people have labelled."""
    return docs.select("doc_id", F.col("lang").alias("domain")).join(read_table(spark, data_dir, "labels", ["doc_id"]), "doc_id", "left_semi")


def document_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampling rate of every document in a mix with the target shares of languages."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text", "lang"])
    mix = fit_mix(docs, reviewed_languages(spark, data_dir, docs), TARGETS)
    chance = [F.col("mix.domains")[k].alias(f"{domain}_share") for k, domain in enumerate(mix.domains)]
    return with_rates(docs, mix).select("doc_id", "mix.n_words", *chance, "mix.rate")
