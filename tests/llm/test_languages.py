"""Language profiles on made-up texts, with a plain version of the bundles and held-out accuracy."""

import random

import numpy as np
import pyarrow as pa
import pytest

from meridian.llm import languages

SYLLABLES = {"one": "ka lo mi tu re sa no".split(), "two": "sch ung ein ver heit öst über".split(), "три": "ов ать ение ского при на".split()}


def prose(language, seed, words):
    r = random.Random(f"{language} {seed}")
    return " ".join("".join(r.choices(SYLLABLES[language], k=r.randint(1, 4))).capitalize() + r.choice(["", ",", "."]) for _ in range(words))


def test_bundles_equal_a_plain_sum():
    texts = ["", "a", "Ab c1d", "…", "привет мир", "学而时习之 不亦说乎", prose("two", 1, 300), "x" * 5000]
    got = languages.bundles(pa.array(texts))
    vector = lambda letter: languages.letter_vectors(np.array([ord(letter)]))[0].astype(int)
    for row, text in zip(got, texts, strict=True):
        letters = [" ", *[c if c.isalpha() else " " for c in text.lower()], " "]
        wanted = np.zeros(languages.SIZE)
        for a, b, c in zip(letters, letters[1:], letters[2:], strict=False):
            if b != " ":
                wanted += np.roll(vector(a), 2) * np.roll(vector(b), 1) * vector(c)
        assert np.array_equal(row, wanted)


def test_texts_longer_than_one_pass(monkeypatch):
    texts = pa.array([prose("one", k, 50) for k in range(20)] + ["", prose("two", 1, 900)])
    whole = languages.bundles(texts)
    monkeypatch.setattr(languages, "_LETTERS", 100)
    monkeypatch.setattr(languages, "_TEXTS", 3)
    assert np.array_equal(languages.bundles(texts), whole)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, prose(name, k, 3 + k % 40), name, "old") for k in range(300) for name in SYLLABLES]
    rows += [(None, None, "one", None), (1, "12 ?! …", "two", None), (2, None, None, None), (3, "", None, None), (4, prose("one", 0, 90_000), None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, name string").repartition(5)


def test_held_out_languages_are_found(docs):
    profiles = languages.fit_languages(docs.where("doc_id < 200"), most=50)
    assert profiles.languages == sorted(SYLLABLES)
    rows = languages.with_language(docs, profiles, output="name").collect()
    assert len(rows) == docs.count()
    for row in rows:
        if not any(c.isalpha() for c in row.text or ""):
            assert tuple(row.name) == ("und", 0.0)
        else:
            assert 0 < row.name.score <= 1
    held_out = [row for row in rows if row.lang and (row.doc_id or 0) >= 200]
    assert np.mean([row.name.name == row.lang for row in held_out]) > 0.98
    assert next(row for row in rows if row.text and len(row.text) > 200_000).name.name == "one"


def test_nothing_to_learn_from(docs):
    profiles = languages.fit_languages(docs.where("false"))
    assert {tuple(row.language) for row in languages.with_language(docs, profiles).collect()} == {("und", 0.0)}
    assert languages.with_language(docs.where("false"), profiles).count() == 0
