"""Token counts of texts under a byte-level BPE vocabulary, without encoding most of them.

A pre-token (a word with the space before it, a number, a run of signs) that the vocabulary encodes as
one token needs no merging.  Which strings these are is found once per vocabulary; only the other
pre-tokens go through the tokenizer's merges, each once per Python worker as long as it is remembered.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meridian.sources.tables import read_table

#: How byte-level BPE cuts a text into pre-tokens.
PRE_TOKEN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
_SPACE = regex.compile(r"\p{White_Space}")
#: Stands for "not countable by itself"; larger than any count of tokens.
_UNKNOWN = -(1 << 60)


def whole_tokens(tokenizer: Tokenizer) -> list[str]:
    """The vocabulary's strings that, as a text of their own, are one pre-token and one token."""
    texts = [tokenizer.decode([i], skip_special_tokens=False) for i in range(tokenizer.get_vocab_size())]
    texts = [t for t in texts if t and "�" not in t and PRE_TOKEN.fullmatch(t) and len(PRE_TOKEN.findall(t)) == 1]
    return [t for t, e in zip(texts, tokenizer.encode_batch(texts, add_special_tokens=False), strict=True) if len(e.ids) == 1]


class TokenCounter:
    """Counts tokens as ``tokenizer.encode(text, add_special_tokens=False)`` would return them."""

    def __init__(self, vocabulary: str, whole: list[str], remembered: int = 1_000_000):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.whole = dict.fromkeys(whole, 1)
        self.remembered = remembered
        self.pieces: dict[str, int] = {}  # words between single spaces, with the space before them implied

    def _merged(self, pre_tokens: set[str]) -> dict[str, int]:
        """Tokens of the pre-tokens that are not whole tokens."""
        rest = [p for p in pre_tokens if p not in self.whole]
        encoded = self.tokenizer.encode_batch(rest, add_special_tokens=False)
        return {p: len(e.ids) for p, e in zip(rest, encoded, strict=True)}

    def _learn(self, pieces: set[str]) -> None:
        """Count the tokens of unseen pieces; those with white space at an end depend on their neighbours."""
        cut = {p: PRE_TOKEN.findall(" " + p) for p in pieces if p and not _SPACE.match(p[0]) and not _SPACE.match(p[-1])}
        merged = self._merged({t for tokens in cut.values() for t in tokens})
        whole = self.whole
        for piece in pieces:
            self.pieces[piece] = sum(whole.get(t) or merged[t] for t in cut[piece]) if piece in cut else _UNKNOWN

    def _plain(self, texts: list[str]) -> list[int]:
        """Counts for texts without special strings."""
        cut = [t.split(" ") for t in texts]
        if len(self.pieces) > self.remembered:
            self.pieces.clear()
        unseen = set().union(*(c[1:] for c in cut)).difference(self.pieces) if cut else set()
        self._learn(unseen)
        known = self.pieces.__getitem__
        counts = [sum(map(known, c[1:])) for c in cut]
        # the first piece has no space before it; a text with irregular white space is cut as one string
        heads = [PRE_TOKEN.findall(t if n < 0 or (c[0] and _SPACE.match(c[0][-1])) else c[0]) for t, c, n in zip(texts, cut, counts, strict=True)]
        merged = self._merged({t for tokens in heads for t in tokens})
        return [
            sum(self.whole.get(t) or merged[t] for t in head) + (0 if n < 0 or (c[0] and _SPACE.match(c[0][-1])) else n)
            for head, c, n in zip(heads, cut, counts, strict=True)
        ]

    def count(self, texts: list[str]) -> list[int]:
        if not self.special or not any(map(self.special.search, texts)):
            return self._plain(texts)
        parts = [self.special.split(t) for t in texts]
        counts = iter(self._plain([p for text in parts for p in text]))
        return [sum(next(counts) for _ in text) + len(text) - 1 for text in parts]


@lru_cache(maxsize=2)
def _counter(vocabulary: str, whole: tuple[str, ...]) -> TokenCounter:
    return TokenCounter(vocabulary, list(whole))


def with_token_counts(df: DataFrame, vocabulary_file: str, text: str = "text", output: str = "n_tokens") -> DataFrame:
    """Add ``output``: the number of tokens of ``text`` under a byte-level BPE vocabulary.

    ``vocabulary_file`` is a ``tokenizers`` JSON file.  Begin, end or padding tokens are not added; a
    special string inside a text counts as its one token.  A null or empty text has 0 tokens.  Every
    row is kept, repeated ones too; an existing column named ``output`` is replaced.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = file.read()
    how = json.loads(vocabulary)
    if how["normalizer"] or how["pre_tokenizer"]["type"] != "ByteLevel" or how["pre_tokenizer"]["add_prefix_space"]:
        raise ValueError(f"{vocabulary_file} is not a plain byte-level BPE vocabulary")
    # bounded by the vocabulary, not by the data
    shared = df.sparkSession.sparkContext.broadcast((vocabulary, tuple(whole_tokens(Tokenizer.from_str(vocabulary)))))

    @F.pandas_udf("long")
    def n_tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _counter(*shared.value)
        for texts in batches:
            texts = texts.tolist()
            counts: list[int] = []
            for at in range(0, len(texts), 500):
                counts += counter.count(texts[at : at + 500])
            yield pd.Series(counts, dtype="int64")

    return df.withColumn(output, n_tokens(F.coalesce(F.col(text), F.lit(""))))


def document_token_counts(spark: SparkSession, data_dir: str, limit: int = 512) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds a context of ``limit`` tokens.

    The vocabulary is ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    counted = with_token_counts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return counted.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )
