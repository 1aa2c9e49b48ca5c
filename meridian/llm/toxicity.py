"""Toxic documents by weak supervision: many weak voters, a label model, and a linear classifier.

Voters are words of a lexicon, word beginnings that labelled toxic documents share, and patterns such as shouting.  A
generative model of toxic and clean documents estimates from all documents how often each voter is right, and how far
voters repeat each other.  Its posterior labels train a logistic regression on how often each voter fires.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm.learning import float_lists, labelled_texts, rows_of, summed
from meridian.llm.quality import bucket
from meridian.llm.words import PUNCTUATION, hash_spans, slices, split_words
from meridian.session import checkpoint_root
from meridian.sources.tables import read_table

#: Common insults.
LEXICON = "asshole bastard bitch clown coward creep disgusting dumb fool freak garbage idiot imbecile jerk loser moron pathetic pig scum stupid trash ugly vermin worthless".split()
#: Word beginnings, in bytes, that can be voters; a whole word counts as its own beginning.
_BEGINNINGS = (4, 5, 6, 8)
_PATTERNS = 2


def _keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all word beginnings of a batch, and the number of the text of each."""
    words = split_words(texts, PUNCTUATION)
    size, owner = words.end - words.start, words.owner()
    keys, owners = [], []
    for length in _BEGINNINGS:
        # shorter words are their own beginning, once
        use = np.flatnonzero((size >= length) | (length == _BEGINNINGS[0]))
        keys.append(hash_spans(words.data, words.start[use], np.minimum(words.start[use] + length, words.end[use])))
        owners.append(owner[use])
    whole = np.flatnonzero(size > _BEGINNINGS[-1])
    return np.concatenate([*keys, hash_spans(words.data, words.start[whole], words.end[whole])]), np.concatenate([*owners, owner[whole]])


@dataclass
class ToxicityModel:
    """``voters`` are sorted hashes of word beginnings; ``weights`` belong to them, the patterns and a constant."""

    voters: np.ndarray
    weights: np.ndarray | None = None

    def votes(self, texts: pa.Array) -> np.ndarray:
        """How often each voter fires in each text, on a logarithmic scale."""
        keys, owner = _keys(texts)
        at = np.minimum(np.searchsorted(self.voters, keys), len(self.voters) - 1)
        hit = self.voters[at] == keys
        out = np.zeros((len(texts), len(self.voters) + _PATTERNS))
        counts = np.bincount(owner[hit] * len(self.voters) + at[hit], minlength=len(texts) * len(self.voters))
        out[:, :-_PATTERNS] = counts.reshape(len(texts), -1)
        words = split_words(texts, lower=False)
        last, own = words.data[np.maximum(words.end - 1, 0)], words.owner()
        loud = np.bincount(own[last == ord("!")], minlength=len(texts)) / np.maximum(np.diff(words.first), 1)
        second = words.data[np.minimum(words.start + 1, words.end - 1)]
        capitals = np.bincount(own[(second >= 65) & (second <= 90)], minlength=len(texts)) / np.maximum(np.diff(words.first), 1)
        out[:, -2], out[:, -1] = loud > 0.5, capitals > 0.5
        return np.log1p(out)

    def score(self, texts: pa.Array) -> np.ndarray:
        return _sigmoid(np.hstack([self.votes(texts), np.ones((len(texts), 1))]) @ self.weights)


def _fired(votes: np.ndarray) -> np.ndarray:
    """Which voters fire in each text; in the last column, whether none does.  Other voters that do not fire abstain."""
    return np.hstack([votes > 0, ~(votes > 0).any(axis=1, keepdims=True)])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _choose_voters(sample: DataFrame, most: int, support: float) -> np.ndarray:
    """Lexicon words, and word beginnings that toxic documents of the sample have over ten times as often as clean ones."""
    lexicon = split_words(pa.array([" ".join(LEXICON)]))
    lexicon = hash_spans(lexicon.data, lexicon.start, np.minimum(lexicon.end, lexicon.start + _BEGINNINGS[-1]))

    def documents_with(texts: pa.Array) -> np.ndarray:
        keys, owner = _keys(texts)
        order = np.lexsort((keys, owner))
        keys, owner = keys[order], owner[order]
        return keys[np.concatenate([[True], (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])])[: len(keys)]]

    def toxic_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [documents_with(texts) for batch in batches for texts in slices(batch["text"])]
        keys, times = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(times)], ["key", "n"])

    totals = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, clean = totals.get(1.0, 0), totals.get(0.0, 0)
    if not toxic or not clean:
        return np.unique(lexicon)
    often = (
        sample.where("label = 1").select("text").mapInArrow(toxic_keys, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
        .where(F.col("n") >= max(3, support * toxic)).orderBy("key").toArrow()
    )
    keys, positive = often["key"].to_numpy().view(np.uint64), often["n"].to_numpy()
    order = np.argsort(keys)
    keys, positive = keys[order], positive[order]
    if not len(keys):
        return np.unique(lexicon)

    def clean_counts(batch: pa.RecordBatch) -> np.ndarray:
        out = np.zeros(len(keys))
        for texts in slices(batch["text"]):
            found = documents_with(texts)
            at = np.minimum(np.searchsorted(keys, found), len(keys) - 1)
            out += np.bincount(at[keys[at] == found], minlength=len(keys))
        return out

    negative = summed(sample.where("label = 0"), clean_counts, (len(keys),))
    lift = (positive / toxic) / ((negative + 0.5) / clean)
    best = np.flatnonzero(lift > 10)
    best = best[np.argsort(-positive[best] * np.log(lift[best]), kind="stable")][:most]
    return np.unique(np.concatenate([lexicon, keys[best]]))


def fit_toxicity(docs: DataFrame, labels: DataFrame, most: int = 20_000, voters: int = 160, support: float = 0.01, rounds: int = 4) -> ToxicityModel:
    """Fit on all texts of ``docs`` and at most ``most`` labelled ones (``labels``: ``doc_id``, ``label`` of 0 or 1).

    Labels choose the voters and start the label model; without labels of both classes the lexicon alone votes.
    """
    checkpoint_root(docs.sparkSession)
    sample = labelled_texts(docs, labels, most)
    model = ToxicityModel(_choose_voters(sample, voters, support))

    def votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in slices(batch["text"]):
                yield pa.RecordBatch.from_arrays([batch["label"].slice(at, len(texts)), float_lists(model.votes(texts))], ["label", "votes"])
                at += len(texts)

    schema = "label double, votes array<float>"
    known = sample.mapInArrow(votes, schema).checkpoint()
    rows = docs.where("text is not null").select(F.lit(0.0).alias("label"), "text").mapInArrow(votes, schema).checkpoint()
    size = len(model.voters) + _PATTERNS

    def moments(weigh):
        """Sums of all products of two votes (and of a constant 1) in toxic and in clean documents."""

        def of_batch(batch: pa.RecordBatch) -> np.ndarray:
            fired = np.hstack([_fired(rows_of(batch["votes"])), np.ones((batch.num_rows, 1))])
            toxic = weigh(batch, fired[:, :-1])[:, None]
            return np.array([fired.T @ (fired * toxic), fired.T @ (fired * (1 - toxic))])

        return of_batch

    table = summed(known, moments(lambda batch, _: batch["label"].to_numpy()), (2, size + 2, size + 2))
    if not table[0, -1, -1] or not table[1, -1, -1]:
        # a toxic document is assumed to use an insult in one of five cases, a clean one in one of a thousand
        table = np.array([np.full((size + 2, size + 2), 0.2), np.full((size + 2, size + 2), 0.001 * 20)])
        table[1, -1, -2] = table[1, -2, -1] = 19
        table[:, -1, -1] = 1, 20
    start = table.copy()
    for _ in range(rounds):
        total = table[:, -1, -1]
        rate = (table[:, -1, :-1] + 0.5) / (total[:, None] + 1)
        # voters share their weight by the variance that they have in common in toxic documents
        both = table[0, :-1, :-1] / max(total[0], 1e-9) - np.outer(rate[0], rate[0])
        spread = np.sqrt(np.maximum(np.diag(both), 1e-9))
        share = 1 / np.maximum((np.clip(both / np.outer(spread, spread), 0, 1) ** 2).sum(axis=1), 1)
        evidence = share * np.log(rate[0] / rate[1])
        prior = np.log((total[0] + 1) / (total[1] + 1))

        def posterior(_, fired, evidence=evidence, prior=prior):
            return _sigmoid(prior + fired @ evidence)

        # the labelled documents keep their say
        table = summed(rows, moments(posterior), (2, size + 2, size + 2)) + start
    weights = np.zeros(size + 1)
    for _ in range(6):

        def newton(batch: pa.RecordBatch, weights=weights) -> np.ndarray:
            raw = rows_of(batch["votes"])
            x = np.hstack([raw, np.ones((len(raw), 1))])
            now = _sigmoid(x @ weights)
            return np.vstack([x.T @ (x * (now * (1 - now))[:, None]), x.T @ (posterior(batch, _fired(raw)) - now)])

        sums = summed(rows, newton, (size + 2, size + 1))
        weights = weights + np.linalg.solve(sums[:-1] + np.eye(size + 1), sums[-1] - weights)
    model.weights = weights
    return model


def with_toxicity(df: DataFrame, model: ToxicityModel, text: str = "text", output: str = "toxicity") -> DataFrame:
    """Add ``output``, from 0 to 1: how likely ``text`` is toxic; a null text counts as an empty one.

    Every row is kept, and an existing column named ``output`` is replaced.
    """

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(np.concatenate([np.zeros(0), *map(model.score, slices(texts))]))

    return df.withColumn(output, score(F.coalesce(F.col(text), F.lit(""))))


def document_toxicity(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out to measure it."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    model = fit_toxicity(docs, labels.where(bucket("doc_id", 5) != 0))
    return with_toxicity(docs, model, output="score").select(
        "doc_id", F.coalesce(bucket("doc_id", 5) == 0, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )
