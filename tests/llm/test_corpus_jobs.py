"""Corpus operators against brute force on small rows that the tests build.  All texts are made up."""

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from meridian.llm import fingerprints, leaks, licenses, mixing, neardup, pages, quality, repeats, suffixes, tokens, toxicity

SYLLABLES = "ka lo mi tu re sa no vi el or an du pe gi ho ba".split()


def prose(seed, n):
    r = random.Random(seed)
    return " ".join("".join(r.choices(SYLLABLES, k=r.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls in every column, empty and long texts, copies, near copies, and columns named like results."""
    base = prose(1, 200)
    near = base.split()
    near[100] = "changed"
    texts = [None, "", "  \n ", "one", base, base, " ".join(near), prose(2, 40000), base[:700] + " " + prose(3, 50), "é" * 500, "x " * 600, prose(4, 30)]
    rows = [(None if k == 11 else k, t, None if k % 2 else "en", k, k) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n long, kept long").repartition(3)


@pytest.fixture(scope="module")
def nothing(odd):
    return odd.where("false")


def texts_of(df):
    return {r.doc_id: r.text or "" for r in df.collect()}


def test_blind_tries_sort_like_plain_comparison():
    r = random.Random(5)
    for _ in range(200):
        strings = [bytes(r.choices(b"ab", k=r.randint(0, 9))) for _ in range(r.randint(1, 30))]
        order, shared = suffixes.blind_trie_order(strings)
        assert [strings[k] for k in order] == sorted(strings)
        assert all(shared[k] == len(os.path.commonprefix([strings[order[k - 1]], strings[order[k]]])) for k in range(1, len(order)))


def test_token_counts_equal_the_tokenizer(odd, nothing):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    extra = odd.sparkSession.createDataFrame([(100 + k, t) for k, t in enumerate(
        ["  a", "a  b", "a \n b", "\n\na\tb ", "<|endoftext|>x <|endoftext|>", "don't 's x", " a　 b", "\x1c y\x1f", "²½ ab12", "'re 're"])], "doc_id long, text string")
    rows = odd.select("doc_id", "text").union(extra)
    got = {r.doc_id: r.n_tokens for r in tokens.with_token_counts(rows, path).collect()}
    assert got == {k: len(plain.encode(t, add_special_tokens=False).ids) for k, t in texts_of(rows).items()}
    assert tokens.with_token_counts(nothing, path).count() == 0


def test_license_templates_take_optional_and_replaceable_words(odd, nothing):
    template = licenses.Template("t", "free to [[ all ]] use by {{2}} today")
    run = lambda text: template.run(text.encode().split(), 0)
    assert run("free to use by today") == run("free to all use by our team today") == 1
    assert run("free to use by our big team today") < 1 and run("free to not use by today") < 1
    text = "Licensed under the Apache-License, Version 2.0. The MIT license, the mit licenses"
    row = licenses.with_licenses(odd.sparkSession.createDataFrame([(text,)], "text string")).first().licenses
    assert (row.n_words, row.n_phrases, row.first_word, row.last_word) == (14, 2, 3, 9)
    assert row.phrase_labels == ["apache", "mit"] and row.template_labels == ["apache-2.0"] and row.score == 1
    assert licenses.with_licenses(odd).where("licenses.score > 0").count() == 0
    assert licenses.with_licenses(nothing).count() == 0


def check_repeats(rows):
    texts = [(r.text or "").encode() for r in rows]
    seen = {}
    for t in texts:
        for k in range(len(t) - 399):
            seen[t[k : k + 400]] = seen.get(t[k : k + 400], 0) + 1
    for t, r in zip(texts, rows, strict=True):
        gone = np.zeros(len(t), bool)
        for k in range(len(t) - 399):
            if seen[t[k : k + 400]] > 1:
                gone[k : k + 400] = True
        runs = int(np.count_nonzero(np.diff(np.concatenate([[0], gone.astype(int)])) == 1))
        assert (r.repeats.n_bytes, r.repeats.n_removed, r.repeats.n_spans) == (len(t), gone.sum(), runs)
        assert bytes(r.repeats.kept) == np.frombuffer(t, np.uint8)[~gone].tobytes()


def test_repeated_strings_equal_brute_force(odd, nothing):
    check_repeats(repeats.without_repeats(odd).collect())
    assert repeats.without_repeats(nothing).count() == 0


def test_a_passage_in_many_surroundings_is_not_compared_in_one_task(spark, odd, monkeypatch):
    compare = repeats.repeated_windows

    def bounded(left, right, many, length):
        assert len(left) <= 20
        return compare(left, right, many, length)

    monkeypatch.setattr(repeats, "repeated_windows", bounded)
    passage = prose(30, 200)[:600]
    texts = [prose(200 + k, 40 + k) + passage[k % 3 * 40 : 600 - k % 5 * 30] + prose(300 + k % 50, 90) for k in range(60)]
    docs = spark.createDataFrame([(t,) for t in [*texts, texts[0], passage]], "text string")
    check_repeats(repeats.without_repeats(docs, batch=20).collect())
    monkeypatch.undo()
    check_repeats(repeats.without_repeats(odd, batch=1).collect())


def test_near_duplicates_equal_brute_force(spark, odd, nothing):
    r = random.Random(8)
    rows = []
    for family in range(12):
        words = prose(100 + family, r.randint(4, 150)).split()
        for copy in range(6):
            changed = [w if r.random() > 0.03 * copy else "new" for w in words]
            rows.append((family * 10 + copy, " ".join(changed)))
    rows += [(r.doc_id, r.text) for r in odd.where("doc_id is not null").select(F.col("doc_id") + 1000, "text").toDF("doc_id", "text").collect()]

    def shingles(text):
        words = (text or "").split()
        return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()

    sets = {k: shingles(t) for k, t in rows}
    group = {k: k for k in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    for block in (2000, 3):  # a small block splits families over several tasks
        got = neardup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), block=block).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {k: (len(sets[k]), group[k], group[k] == k) for k in sets}
    assert neardup.near_duplicates(odd).count() == 12 and neardup.near_duplicates(nothing).count() == 0


def test_leaks_are_found_when_reworded(spark, odd, nothing):
    items = [(k, prose(500 + k, 30)) for k in range(5)] + [(90, None), (91, "")]
    reworded = items[1][1].split()
    reworded[5], reworded[15] = "other", "words here"
    rows = [(k, prose(700 + k, 300)) for k in range(40)]
    rows += [(100, prose(8, 90) + " " + items[0][1].upper() + " " + prose(9, 60)), (101, " ".join(reworded)), (102, None)]
    docs, benchmark = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in leaks.find_leaks(docs, benchmark, block=3).collect()} == {(100, 0), (101, 1)}
    assert leaks.find_leaks(nothing, benchmark).count() == leaks.find_leaks(odd, benchmark.where("false")).count() == 0
    assert leaks.longest_common_subsequence(np.array([1, 2, 3, 2]), np.array([2, 9, 3, 1, 2])) == 3


def test_leaks_are_found_in_a_third_of_all_documents(spark):
    short, long = prose(41, 12), prose(42, 24)
    around = lambda k, n: " ".join(f"w{k}x{i}" for i in range(n))
    rows = [(k, around(k, 40 + k % 16) + (f" {(short, long)[k % 2]} " if k % 3 == 0 else " ") + around(-k, 40)) for k in range(600)]
    benchmark = spark.createDataFrame([(0, short), (1, long), *[(k, prose(60 + k, 20)) for k in range(2, 9)]], "item_id long, text string")
    found = leaks.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(k, k % 2) for k in range(0, 600, 3)}


def test_stages_keep_rows_apart_without_ids(spark, scratch):
    item = prose(50, 30)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    copied, leaked = prose(51, 90), f"{prose(52, 60)} {item}"
    rows = [(7, copied), (7, copied), (None, copied), (None, prose(53, 90)), (None, prose(53, 90)), (7, prose(54, 90)), (None, leaked), (8, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    order = lambda df: sorted(map(tuple, df.collect()), key=str)
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, scratch)
    assert order(kept) == sorted([rows[0], rows[3], *rows[5:]], key=str)
    assert order(corpus_pipeline.drop_leaked_benchmarks(spark, docs, scratch)) == sorted([*rows[:6], rows[7]], key=str)


def test_fingerprints_follow_edits_and_order(odd, nothing):
    text = prose(20, 300).split()
    texts = [" ".join(text), " ".join(text[:290] + ["new"]), " ".join(text[150:] + text[:150]), prose(21, 300), None, "a a a a a a", "a a a"]
    prints = [r.f for r in odd.sparkSession.createDataFrame(list(enumerate(texts)), "k int, text string").orderBy("k").select(fingerprints.fingerprint(F.col("text")).alias("f")).collect()]
    like = lambda a, b: sum(prints[a][k : k + 4] == prints[b][k : k + 4] for k in range(0, 256, 4)) / 64
    assert like(0, 1) > 0.8 > like(0, 2) > like(0, 3) == 0 and prints[5] != prints[6]
    got = {r.doc_id: r.next_text for r in fingerprints.with_next(odd.where("doc_id is not null").select("doc_id", "text"), "doc_id", ["text"]).collect()}
    plain = {r.doc_id: r.text for r in odd.collect()}
    assert got == {k: plain[k - 1 if k else 10] for k in range(11)}
    assert fingerprints.with_next(nothing.select("doc_id", "text"), "doc_id", ["text"]).count() == 0
    assert fingerprints.with_next(odd.select("doc_id", "text"), "doc_id", ["text"]).count() == 12


def test_pages_are_laid_out():
    page = ("<head><title>t</title></head><h1>T &amp; x</h1><p>one<p>two <b>bold</b><br>next<ul><li>a<li>b</ul><div hidden>no</div>"
            "<table><tr><td>ab<td>c<tr><td>d<td>efg</table><script>if (a < b) {}</script><!-- no --><pre>x\n  y</pre><i style='display:none'>no</i>end")
    assert pages.page_text(page).split("\n") == ["T & x", "", "one", "", "two bold", "next", "", "- a", "- b", "", "ab | c", "d  | efg", "", "x", "  y", "", "end"]
    assert pages.page_text("") == "" and pages.page_text("<div>" * 5000 + "deep") == "deep" and pages.page_text("a < b") == "a < b"


def test_pages_keep_all_text_of_tables():
    lines = lambda html: pages.page_text(html).split("\n")
    assert lines("<table><thead><th>A<th>B</thead><tr><td>1<td>2</table>") == ["A | B", "1 | 2"]
    assert lines("<table><tr><form><td>a<td>b</form><tr><td>c</table>") == ["a | b", "c"]
    assert lines("<table><tr><td>a</tr><td>b<td>c</table>") == ["a", "b | c"]
    assert lines("<table><caption>C</caption><tr>x<td>a</td><b>y</b><td>b</td></tr><div>z</div></table>end") == ["C", "x y", "z", "a | b", "", "end"]
    assert lines("<table><tr><td>a<table><tr><td>in</table><td>b</table><table>only</table>") == ["a in | b", "", "only"]


def test_pages_hide_by_attributes_not_by_their_values():
    shown = ['aria-label="Our hidden places"', "title='a hidden cost'", 'title="style=display:none"', "data-hidden", "class=hidden", 'alt="" style="color:red"']
    gone = ["hidden", "HIDDEN=''", 'id=a hidden="until-found"', "style='color:red; display : none'", "style=visibility:hidden", 'title="x"hidden']
    assert [pages.page_text(f"<section {a}>text</section>") for a in shown + gone] == ["text"] * 6 + [""] * 6


def test_pages_close_one_element_for_an_end_tag():
    assert pages.page_text("<div hidden><div>a</div>b</div>c") == "c"
    assert pages.page_text("<ol><li>a<p>b</ol><div><div hidden><div><div>a</div></div>b</div>c</div>").split("\n")[-1] == "c"


def test_classifiers_separate_held_out_rows(spark, odd, nothing):
    r = random.Random(4)
    rows = []
    for k in range(400):
        words = prose(3000 + k, r.randint(20, 80)).split()
        bad, toxic = k % 4 == 0, k % 5 == 0
        if toxic:
            words[3], words[9] = r.choice(["idiot", "scum"]), "zorgu" + r.choice(SYLLABLES)
        rows.append((k, " ".join(w + "$$%" if bad else w for w in words), int(not bad), int(toxic), "en" if k % 3 else "de"))
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int, lang string")
    for name, fit, score in (("quality", quality.fit_quality, quality.with_quality), ("toxic", toxicity.fit_toxicity, toxicity.with_toxicity)):
        labels = table.select("doc_id", F.col(name).alias("label"))
        model = fit(table, labels.where("doc_id < 300"))
        held_out = score(table.where("doc_id >= 300"), model, output="n").collect()
        assert np.mean([(r.n >= 0.5) == bool(r[name]) for r in held_out]) > 0.95
        assert score(odd, model, output="n").where("n between 0 and 1").count() == 12
        assert score(odd, fit(nothing, labels), output="n").count() == 12


def test_mix_meets_its_targets(spark, odd, nothing):
    rows = [(k, ("der und die " if k % 4 == 0 else "the and of ") * 10 + prose(k, 20), "de" if k % 4 == 0 else "en") for k in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labelled = docs.where("doc_id < 100").select("doc_id", F.col("lang").alias("domain"))
    for least, grow in ((0.0, False), (1.0, True)):
        mix = mixing.fit_mix(docs, labelled, {"en": 0.5, "de": 0.5}, least=least, grow=grow)
        got = mixing.with_rates(docs, mix).select("lang", (F.col("mix.rate") * F.col("mix.n_words")).alias("w"), "mix.rate").toPandas()
        assert abs(got[got.lang == "de"].w.sum() / got.w.sum() - 0.5) < 0.03 and got.rate.min() >= least
    assert mixing.with_rates(odd, mix, output="n").count() == 12 and not mixing.fit_mix(nothing, labelled, {"en": 1.0}).steps


def test_mix_meets_the_target_of_a_tiny_domain(spark):
    rows = [(k, "der und die " * 10 if k == 0 else "the and of " * 3000, "de" if k == 0 else "en") for k in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    mix = mixing.fit_mix(docs, docs.select("doc_id", F.col("lang").alias("domain")), {"en": 0.85, "de": 0.15})
    got = mixing.with_rates(docs, mix).select("lang", (F.col("mix.rate") * F.col("mix.n_words")).alias("w")).toPandas()
    assert abs(got[got.lang == "de"].w.sum() / got.w.sum() - 0.15) < 0.005 and abs(mix.reached["de"] - 0.15) < 0.005
