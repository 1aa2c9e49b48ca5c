"""Stages of the corpus pipeline and odd pages, on made-up rows."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from meridian.llm import fingerprints, membership, pages, repeats



def words(seed, n):
    r = random.Random(str(seed))
    return " ".join("".join(r.choices("abcdefghij", k=r.randint(2, 9))) for _ in range(n))


def shop(spark, folder, items=()):
    """A data folder whose documents are labelled by the rule that good ones have no '$'."""
    rows = [(k, 0 if k % 4 == 0 else 1, 0) for k in range(80)]
    spark.createDataFrame(rows, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(list(items) or [(0, words("item", 30))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_passages_of_fifty_words_are_cut(spark):
    passages = [words(("passage", n), n) for n in (51, 55, 60, 80)]
    rows = [(2 * k + j, f"{words((k, j), 60)} {p} {words((k, j, "end"), 60)}") for k, p in enumerate(passages) for j in range(2)]
    rows += [(100 + k, f"{words(("start", k), 80)} {words("phrase", 12)} {words(("end", k), 80)}") for k in range(4)] + [(200, None), (201, "")]
    docs = spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], "doc_id long, text string, n_chars long")
    got = {r.doc_id: r.text for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert got.keys() == dict(rows).keys()
    for k, text in rows:
        if k < 100:
            assert passages[k // 2][2:-2] not in got[k] and len(text) - len(got[k]) <= len(passages[k // 2]) + 4
        else:
            assert got[k] == text


def test_shorter_lengths_equal_brute_force(spark):
    r = random.Random(7)
    parts = [words(("part", k), 12) for k in range(9)]
    texts = ["".join(r.choice(parts) if r.random() < 0.5 else words((k, j), 9) for j in range(8)) for k in range(60)]
    places = {}
    for k, t in enumerate(texts):
        for at in range(len(t) - 59):
            places.setdefault(t[at : at + 60], []).append((k, at))
    gone = [bytearray(len(t)) for t in texts]
    for found in places.values():
        for k, at in found if len(found) > 1 else ():
            gone[k][at : at + 60] = b"\1" * 60
    docs = spark.createDataFrame(list(enumerate(texts)), "covered int, text string")
    for row in repeats.without_repeats(docs, length=60).collect():
        assert bytes(row.repeats.kept).decode() == "".join(c for c, cut in zip(row.text, gone[row.covered], strict=True) if not cut)


def test_columns_named_like_those_of_the_stages(spark, scratch):
    shop(spark, scratch)
    names = ["row", "score", "rest", "mix", "rate", "copies", "_covered", "text_hash", "_part", "place", "range", "next_text"]
    rows = [(k, words(k, 60) + " $$% $$%" * (10 if k % 4 == 0 else 0), "en", k) for k in range(80)] + [(None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_chars long").select("*", *[F.col("doc_id").alias(c) for c in names])
    for _, stage in corpus_pipeline.STAGES:
        before, docs = docs, stage(spark, docs, scratch).checkpoint()
        assert set(before.columns) <= set(docs.columns) and docs.count() > 50
    assert docs.where("row <> doc_id or place <> doc_id or rate < 1").count() == 0
    following = fingerprints.with_next(before.where("doc_id is not null"), "doc_id", ["text"])
    assert following.columns == before.columns and following.count() == before.where("doc_id is not null").count()


def test_stages_of_an_empty_table(spark, scratch):
    shop(spark, scratch)
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, n_chars long")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, scratch).count() == 0


def test_membership_misses_no_key(spark):
    rows = spark.range(5000).select(F.xxhash64("id").alias("hash"), (F.col("id") % 10 == 0).alias("member"))
    passed = rows.where(membership.may_be_among(rows.where("member"), "hash", bits=1 << 13)("hash"))
    assert passed.where("member").count() == 500 and passed.count() < 1000
    assert rows.where(membership.may_be_among(rows.where("false"), "hash")("hash")).count() == 0


@pytest.mark.parametrize("depth", [10, 199, 200, 201, 30_000])
def test_hidden_elements_hide_at_every_depth(depth):
    deep = "<div>" * depth
    assert pages.page_text(f"{deep}<p hidden>secret<b>more</b></p>seen") == "seen"
    assert pages.page_text(f"{deep}<div hidden><div>a</div>b</div><p>c</p>d{'</div>' * depth}<p hidden>e</p>f").split() == ["c", "d", "f"]
    assert pages.page_text(f"{'<div hidden>' * depth}a{'</div>' * depth}b") == "b"


def test_odd_pages(spark):
    rows = [(1, None, "x"), (1, "<p>Hi", "x"), (1, "<p>Hi", "x"), (None, "", None), (2, "<b>" * 100_000 + "deep", "y")]
    table = spark.createDataFrame(rows, "page_id long, html string, page_text string")
    got = pages.with_page_text(table, output="page_text")
    assert sorted(str(r.page_text) for r in got.collect()) == ["", "Hi", "Hi", "None", "deep"] and got.columns == table.columns
    assert pages.with_page_text(table.where("false"), output="page_text").count() == 0
