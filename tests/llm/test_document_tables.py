"""The tables that the corpus jobs return for a data folder, against plain versions.  All texts are made up."""

import hashlib
import random
import re
import zlib

import numpy as np
import pytest

from meridian.llm import fingerprints, licenses, mixing, quality, toxicity

PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}


def sentence(r, n):
    return " ".join("".join(r.choices("abcdefghijklmno", k=r.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    """Documents with odd texts and licence names, every fourth of low quality and every fifth toxic; half are labelled."""
    folder, r = str(tmp_path_factory.mktemp("shop")), random.Random(11)
    rows = []
    for k in range(600):
        words = sentence(r, r.randint(20, 90)).split()
        if k % 3 == 0:
            words.insert(r.randint(0, 9), r.choice(["MIT-License,", "Apache license", "CC BY BY", "gnu general  public license", "mit licenses", "cc_by cc by"]))
        if k % 5 == 0:
            words[3:3] = [r.choice(["idiot", "scum"])] * 2
        rows.append((k * 7 - 300, " ".join(w + "$$%" if k % 4 == 0 else w for w in words), "de" if k % 4 == 1 else "en"))
    rows += [(k + 9000, t, "en") for k, t in enumerate([None, "", "é", "ü mit license", "cc by " * 5000, rows[0][1], rows[0][1], "\U0001f600 a b", " \n"])]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(5).write.parquet(f"{folder}/documents.parquet")
    labels = [(k * 7 - 300, int(k % 4 != 0), int(k % 5 == 0)) for k in range(600)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, {k: t or "" for k, t, _ in rows}, {k: marks for k, *marks in labels}


def test_license_table_equals_a_plain_count(spark, shop):
    folder, texts, _ = shop
    got = {row.doc_id: row for row in licenses.document_licenses(spark, folder).collect()}
    assert got.keys() == texts.keys()
    for k, text in texts.items():
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        found = [(at, label) for phrase, label in PHRASES.items() for at in range(len(words)) if words[at : at + len(phrase.split())] == phrase.split()]
        first, last = (min(found)[0], max(found)[0]) if found else (None, None)
        row = got[k]
        assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == (len(words), len(found), first, last, ",".join(sorted({label for _, label in found})))
        assert set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(",")) and 0 <= row.score <= 1


def test_fingerprint_table_pairs_each_text_with_the_next(spark, shop):
    folder, texts, _ = shop
    got = {row.doc_id: row for row in fingerprints.document_fingerprints(spark, folder).collect()}
    order = sorted(texts, reverse=True)
    assert got.keys() == texts.keys()
    prints, expected, likeness = {}, [], []
    for k, following in zip(order, [*order[1:], order[0]], strict=True):
        text, row = texts[k], got[k]
        half = len(text) // 2
        edited = text[: len(text) - half] + texts[following][:half]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert prints.setdefault(text, row.fingerprint) == row.fingerprint and prints.setdefault(edited, row.edited_fingerprint) == row.edited_fingerprint
        assert 0 <= row.near_edited <= 1 and 0 <= row.near_next <= 1 and (texts[following] != text or row.near_next == 1)
        if len(text) > 300:
            triples = [set(zip(words, words[1:], words[2:])) for words in (text.split(), edited.split())]
            expected.append((len(triples[0] & triples[1]) / len(triples[0] | triples[1])) ** 2)
            likeness.append(row.near_edited)
    # a sample is equal if both of its word triples are shared
    assert len(likeness) > 100 and abs(np.mean(likeness) - np.mean(expected)) < 0.02


@pytest.mark.parametrize("job, place, parts, kept, threshold", [(quality.document_quality, 0, 4, 2, 0.7), (toxicity.document_toxicity, 1, 5, 0, 0.5)])
def test_score_tables_predict_held_out_labels(spark, shop, job, place, parts, kept, threshold):
    folder, texts, labels = shop
    got = {row.doc_id: row for row in job(spark, folder).collect()}
    assert got.keys() == texts.keys()
    for k, row in got.items():
        assert row.held_out == (zlib.crc32(str(k).encode()) % parts == kept) and 0 <= row.score <= 1 and row.predicted == int(row.score >= threshold)
    assert np.mean([row.predicted == labels[k][place] for k, row in got.items() if row.held_out and k in labels]) > 0.95


def test_rate_table_covers_every_document(spark, shop):
    folder, texts, _ = shop
    got = mixing.document_rates(spark, folder).toPandas()
    assert sorted(got.doc_id) == sorted(texts) and (got.rate >= 0).all() and np.isfinite(got.rate).all()
    shares = got[[c for c in got if c.endswith("_share")]].sum(axis=1)
    assert np.allclose(shares, 1, atol=1e-5)
