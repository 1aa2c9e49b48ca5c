"""Finding licence notices in texts by matching marked-up templates word by word.

A template is the wording of a notice in which ``[[ ... ]]`` encloses words that may be missing and
``{{n}}`` stands for up to n replaceable words, such as a name or a year.  It is compiled to an automaton over words
whose states are the bits of an integer.  A text is accepted where all mandatory words stand in their order with
nothing else between them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm.words import PUNCTUATION
from meridian.sources.tables import read_table

#: Phrases that name a licence, and its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Label and marked-up wording of common notices.
TEMPLATES = {
    "apache-2.0": "licensed under the apache license version 2 0 [[ the license ]]",
    "gpl-3.0": "licensed under the gnu general public license version 3 [[ or any later version ]]",
    "gpl-notice": "is free software you can redistribute it and or modify it under the terms of the gnu general public "
    "license as published by the free software foundation either version {{1}} of the license or at your option any "
    "later version",
    "cc-by-4.0": "licensed under [[ a ]] [[ creative commons attribution ]] cc by 4 0 [[ international ]]",
    "cc-by-nc-4.0": "licensed under [[ a ]] cc by nc 4 0 [[ international ]]",
    "mit-notice": "released under the [[ terms of the ]] mit license",
    "mit-text": "permission is hereby granted free of charge to any person obtaining a copy of this software and "
    "associated documentation files the software to deal in the software without restriction including without "
    "limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software "
    "and to permit persons to whom the software is furnished to do so subject to the following conditions the above "
    "copyright notice and this permission notice [[ including the next paragraph ]] shall be included in all copies or "
    "substantial portions of the software",
    "isc-text": "permission to use copy modify and or distribute this software for any purpose with or without fee is "
    "hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "bsd-text": "redistribution and use in source and binary forms with or without modification are permitted provided "
    "that the following conditions are met [[ 1 ]] redistributions of source code must retain the above copyright "
    "notice this list of conditions and the following disclaimer [[ 2 ]] redistributions in binary form must reproduce "
    "the above copyright notice this list of conditions and the following disclaimer in the documentation and or other "
    "materials provided with the distribution [[ 3 neither the name of {{8}} nor the names of its contributors may be "
    "used to endorse or promote products derived from this software without specific prior written permission ]]",
}

#: ASCII letters in lower case, everything in ASCII but letters and digits as a space.
_TABLE = bytes(np.where(PUNCTUATION, 32, [b + 32 if 65 <= b <= 90 else b for b in range(256)]).astype(np.uint8))


@dataclass
class Template:
    """Automaton over words: state i means that the first i items of the template are matched."""

    label: str
    wording: str
    takes: dict[bytes, int] = field(default_factory=dict)
    takes_any: int = 0
    skips: list[tuple[int, int]] = field(default_factory=list)
    mandatory: int = 0
    size: int = 0
    head: bytes = b""

    def __post_init__(self) -> None:
        opened: list[int] = []
        head: list[str] | None = []
        for item in self.wording.split():
            if item == "[[":
                opened.append(self.size)
            elif item == "]]":
                self.skips.append((opened.pop(), self.size))
            elif many := re.fullmatch(r"\{\{(\d+)\}\}", item):
                for _ in range(int(many[1])):
                    self.takes_any |= 1 << self.size
                    self.skips.append((self.size, self.size + 1))
                    self.size += 1
            else:
                self.takes[item.encode()] = self.takes.get(item.encode(), 0) | 1 << self.size
                if not opened:
                    self.mandatory |= 1 << self.size
                    if head is not None:
                        head.append(item)
                self.size += 1
            if head is not None and (opened or "{" in item):
                self.head, head = " ".join(head).encode(), None
        if head is not None:
            self.head = " ".join(head).encode()
        if not self.head:
            raise ValueError(f"template {self.label} must begin with mandatory words")
        self.skips.sort()

    def run(self, words: list[bytes], at: int) -> float:
        """Share of the mandatory words matched from word ``at`` on; 1.0 if the template accepts."""
        states, furthest, accept = 1, 0, 1 << self.size
        while True:
            for start, end in self.skips:
                if states >> start & 1:
                    states |= 1 << end
            if states & accept:
                return 1.0
            furthest = max(furthest, states.bit_length() - 1)
            if not states or at == len(words):
                done = self.mandatory & ((1 << furthest) - 1)
                return done.bit_count() / self.mandatory.bit_count()
            states = (states & (self.takes.get(words[at], 0) | self.takes_any)) << 1
            at += 1


def places(normal: bytes, phrase: bytes) -> list[int]:
    """Word positions of ``phrase`` in words joined and enclosed by single spaces."""
    found, place, counted, at = [], 0, 0, normal.find(b" " + phrase + b" ")
    while at >= 0:
        place += normal.count(b" ", counted, at)
        found.append(place)
        counted, at = at, normal.find(b" " + phrase + b" ", at + 1)
    return found


def with_licenses(df: DataFrame, text: str = "text", output: str = "licenses", templates: dict[str, str] | None = None) -> DataFrame:
    """Add ``output``, a struct that says which licence notices ``text`` holds.

    Words are runs of ASCII letters (in lower case), digits and non-ASCII characters.  Fields:
    ``n_words``; ``n_phrases``, all places of a licence name; ``first_word`` and ``last_word``, where the first
    and last of them start (null without any); ``phrase_labels`` and ``template_labels``, sorted; ``score``: 1 if a
    template accepts, else the largest matched share of one, at least 0.5 where a licence is named.
    A null or empty text has no words and a score of 0.  Every row is kept; an existing ``output`` is replaced.
    """
    templates = TEMPLATES if templates is None else templates
    names = {phrase.encode(): label for phrase, label in PHRASES.items()}

    @F.pandas_udf("n_words long, n_phrases long, first_word long, last_word long, phrase_labels array<string>, template_labels array<string>, score double")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        automata = [Template(*item) for item in templates.items()]
        for texts in batches:
            rows = []
            for value in texts:
                words = value.encode().translate(_TABLE).split()
                normal = b" " + b" ".join(words) + b" "
                named = {p: at for p in names if (at := places(normal, p))}
                starts = [x for at in named.values() for x in at]
                shares = {a.label: max(a.run(words, at) for at in found) for a in automata if (found := places(normal, a.head))}
                accepted = sorted(label for label, share in shares.items() if share == 1)
                score = max([0.5 * bool(named), *shares.values()])
                rows.append((len(words), len(starts), min(starts, default=None), max(starts, default=None), sorted({names[p] for p in named}), accepted, score))
            out = pd.DataFrame(rows, columns=["n_words", "n_phrases", "first_word", "last_word", "phrase_labels", "template_labels", "score"])
            yield out.astype({"first_word": "Int64", "last_word": "Int64"})

    return df.withColumn(output, scan(F.coalesce(F.col(text), F.lit(""))))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence names and notices in every document, to keep texts out that may not be used for training."""
    found = with_licenses(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
    join = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id", "licenses.n_words", F.col("licenses.n_phrases").alias("n_base"), "licenses.first_word", "licenses.last_word",
        join(F.col("licenses.phrase_labels")).alias("base_labels"),
        join(F.concat("licenses.phrase_labels", "licenses.template_labels")).alias("labels"), "licenses.score",
    )
