"""Edge cases of the operators on small rows built here (all values are made up for the tests)."""

import datetime

import pytest
from pyspark.sql import functions as F

from meridian.functions.text import WHITESPACE, WHITESPACE_STRING
from meridian.operators import metrics, profile
from meridian.operators.features import fit_minmax, fit_standard, fit_string_index, one_hot
from meridian.plans import logs, sales, text
from meridian.sources import records


def lines(spark, values):
    """A one-column table of text lines."""
    return spark.createDataFrame([(v,) for v in values], "line string")


def test_normalized_words_delete_non_letters(spark):
    got = text.word_count_normalized_of(lines(spark, ["Don't re-use café 42"])).collect()
    assert sorted((r.word, r["count"]) for r in got) == [("caf", 1), ("dont", 1), ("reuse", 1)]


def test_raw_words_keep_case_and_punctuation(spark):
    got = text.word_count_raw_of(lines(spark, ["Go go go.", "a b　c"])).collect()
    assert sorted((r.word, r["count"]) for r in got) == [("Go", 1), ("a", 1), ("b", 1), ("c", 1), ("go", 1), ("go.", 1)]


def test_empty_and_blank_input(spark):
    assert text.word_count_normalized_of(lines(spark, [])).count() == 0
    assert text.word_count_raw_of(lines(spark, ["", "   ", "\t"])).count() == 0


def test_sort_keeps_blank_lines_and_inner_tabs(spark):
    got = text.sorted_lines_of(lines(spark, ["b\tx", "  ", "a", "B", "a "])).collect()
    assert [(r.position, r.line) for r in got] == [(1, ""), (2, "B"), (3, "a"), (4, "a"), (5, "b\tx")]


def test_grep_is_case_sensitive_and_unanchored(spark):
    got = text.grep_of(lines(spark, [" Hadoop rocks ", "hadoop", "HADOOP", "Hadoopish", "Hadoop rocks"])).collect()
    assert sorted(r.line for r in got) == ["Hadoop rocks", "Hadoop rocks", "Hadoopish"]


def test_top_ips_ties_go_to_smaller_address(spark):
    log = lines(spark, [
        "10.0.0.9 - - [05/Jan/2024:03:15:00 +0000] \"GET / HTTP/1.1\" 200 1",
        "9.0.0.1 - - [05/Jan/2024:03:16:00 +0000] \"GET / HTTP/1.1\" 200 1",
        "192.0.2.7 - - [05/Jan/2024:03:17:00 +0000] \"GET / HTTP/1.1\" 200 1",
        "malformed entry",
        "2001:db8::1 - - [05/Jan/2024:03:17:00 +0000] \"GET / HTTP/1.1\" 200 1",
    ])
    hits = records.parse_access_log(log)
    assert sorted((r.ip, r.hour) for r in hits.collect()) == [("10.0.0.9", "03"), ("192.0.2.7", "03"), ("9.0.0.1", "03")]
    top = logs.top_ips_per_hour_of(hits, k=2).collect()
    assert sorted(r.ip for r in top) == ["10.0.0.9", "192.0.2.7"]


def test_period_is_half_open_and_never_wraps(spark):
    rows = [f"10.0.0.{h} - - [05/Jan/2024:{h:02d}:00:00 +0000] x" for h in (2, 3, 4, 5)]
    hits = records.parse_access_log(lines(spark, rows))
    assert sorted(r.ip for r in logs.top_ips_in_period_of(hits, "3-5", 5).collect()) == ["10.0.0.3", "10.0.0.4"]
    assert logs.top_ips_in_period_of(hits, "22-2", 5).count() == 0
    with pytest.raises(ValueError):
        logs.parse_period("9to17")


def test_routing_by_field_count(spark):
    got = records.route_records(lines(spark, [
        "movieId,title,genres,language,runtime",
        "1,Title, with comma,Drama,en,90",
        "2,Title, with, two,Drama,en,90",
        "3,Plain,Drama,en,",
        "",
    ])).collect()
    kinds = sorted((r.kind, r.key) for r in got)
    assert kinds == [("movie", "3"), ("rating", "Title"), ("rejected", None), ("rejected", None)]


def test_string_index_ties_alphabetical_and_unseen(spark):
    train = spark.createDataFrame([("b",), ("b",), ("a",), ("a",), ("c",)], "x string")
    index = fit_string_index(train, ["x"])
    assert [r.value for r in index.labels.orderBy("index").collect()] == ["a", "b", "c"]
    test = spark.createDataFrame([("c",), ("z",), (None,), ("b",)], "x string")
    got = index.transform(test).select("x", "x_index", one_hot(F.col("x_index"), index.sizes["x"]).alias("v")).collect()
    assert {r.x: (r.x_index, r.v) for r in got} == {
        "c": (2.0, [0.0, 0.0]), "z": (3.0, [0.0, 0.0]), None: (3.0, [0.0, 0.0]), "b": (1.0, [0.0, 1.0]),
    }


def test_scalers_on_constant_columns(spark):
    df = spark.createDataFrame([(5.0, 1.0), (5.0, 3.0), (None, 2.0)], "c double, v double")
    mm = fit_minmax(df, ["c", "v"]).transform(df).collect()
    assert [r.c for r in mm] == [0.5, 0.5, None] and [r.v for r in mm] == [0.0, 1.0, 0.5]
    st = fit_standard(df, ["c"]).transform(df).collect()
    assert [r.c for r in st] == [0.0, 0.0, None]


def test_classification_metrics_and_auc(spark):
    df = spark.createDataFrame([(1.0, 0.9), (1.0, 0.6), (0.0, 0.6), (1.0, 0.4), (0.0, 0.1)], "label double, score double")
    df = df.withColumn("prediction", F.when(F.col("score") > 0.5, 1.0).otherwise(0.0)).withColumn("split", F.lit("s"))
    m = metrics.classification_metrics(df).collect()[0]
    assert round(m.accuracy, 9) == 0.6 and round(m.precision, 9) == round(2 / 3, 9)
    assert round(m.recall, 9) == round(2 / 3, 9) and round(m.f1, 9) == round(2 / 3, 9)
    assert metrics.roc_auc(df).collect()[0].auc == 0.75


def test_regression_metrics(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (3.0, 5.0)], "label double, prediction double")
    r = metrics.regression_metrics(df.withColumn("split", F.lit("s"))).collect()[0]
    assert round(r.mse, 9) == round(5 / 3, 9) and r.mae == 1.0 and round(r.r2, 9) == -1.5
    assert round(r.explained_variance, 9) == 3.0


def test_sql_over_view_and_conversions(spark):
    from meridian.functions.numeric import convert
    from meridian.functions.text import extract_groups
    from meridian.operators.relational import sql_over_view

    df = spark.createDataFrame([("12", "ip 10.0.0.1 at 03"), ("x", "none")], "n string, s string")
    got = sql_over_view(df, "made_up_view", "SELECT count(*) AS c FROM made_up_view").collect()[0].c
    assert got == 2
    rows = df.select(convert("n", "int").alias("n"), *extract_groups("s", r"(\d+\.\d+\.\d+\.\d+) at (\d+)", 2)).collect()
    assert [tuple(r) for r in rows] == [(12, "10.0.0.1", "03"), (None, "", "")]


def test_density_integrates_to_one_and_prebinning_stays_close(spark):
    import random

    rnd = random.Random(3)
    df = spark.createDataFrame([("a" if i % 2 else "b", rnd.gauss(50, 10)) for i in range(4000)], "g string, v double")
    exact = {(r.g, r.point): r for r in profile.density_curve(df, "v", "g", 200).collect()}
    binned = {(r.g, r.point): r.density for r in profile.density_curve(df, "v", "g", 200, prebin=5000).collect()}
    for g in ("a", "b"):
        xs = sorted((p, r.x, r.density) for (gg, p), r in exact.items() if gg == g)
        area = sum((x2 - x1) * (d1 + d2) / 2 for (_, x1, d1), (_, x2, d2) in zip(xs, xs[1:]))
        assert abs(area - 1) < 0.02
        assert max(abs(exact[(g, p)].density - binned[(g, p)]) for p in range(200)) < 1e-3 * max(d for *_, d in xs)


def test_many_categories_and_groups(spark):
    df = spark.range(5000).select((F.col("id") % 2500).cast("string").alias("x"), F.col("id").cast("double").alias("v"))
    index = fit_string_index(df, ["x"])
    assert index.sizes == {"x": 2500}
    assert index.transform(df).select("x_index").distinct().count() == 2500
    assert profile.density_curve(df, "v", "x", points=3).count() == 7500


def test_normalized_words_join_over_deleted_signs(spark):
    got = {r.word: r["count"] for r in text.word_count_normalized_of(lines(spark, ["Re-use, re USE: 42", "use"])).collect()}
    assert got == {"reuse": 1, "re": 1, "use": 2}


@pytest.mark.parametrize("before, after, growth", [(2000000.0, 2020099.992, 1.0), (100.0, 50.0, -50.0), (-100.0, 100.0, -200.0), (800.0, 801.0, 0.13)])
def test_growth_is_rounded_once(spark, before, after, growth):
    from meridian.plans.sales import growth_sql

    row = spark.sql(f"SELECT CAST({after} AS DECIMAL(18,2)) AS a, CAST({before} AS DECIMAL(18,2)) AS b").selectExpr(growth_sql("a", "b") + " AS g").first()
    assert float(row.g) == growth


def test_regression_metrics_keep_a_null_group(spark):
    df = spark.createDataFrame([(None, 1.0, 2.0), (None, 3.0, 3.0), ("s", 1.0, 1.0), ("s", 2.0, 2.0)],
                               "split string, label double, prediction double")
    got = {r.split: r for r in metrics.regression_metrics(df).collect()}
    assert set(got) == {None, "s"}
    # labels 1, 3 (mean 2), predictions 2, 3: squared errors 1, 0; (prediction - mean)^2 0, 1
    assert got[None].mse == 0.5 and got[None].explained_variance == 0.5 and got[None].r2 == 0.5
    assert got["s"].mse == 0.0 and got["s"].r2 == 1.0


def test_word_pairs_are_counted_from_one_reading_of_the_lines(spark):
    lines = ["Red gem, red 42 gem!"] * 5 + ["gem", "", None, " 7 ", "a a a a a a", "red\u2003apple"]
    read = spark.sparkContext.accumulator(0)
    rows = spark.sparkContext.parallelize(lines, 3).map(lambda line: (read.add(1), (line,))[1])
    got = {tuple(row)[:3]: row.lift for row in text.word_associations_of(spark.createDataFrame(rows, "line string")).collect()}
    # 21 pairs: red gem ten times, gem red five times, a a five times, red apple once
    assert got == pytest.approx({("red", "gem", 10): 10 * 21 / (11 * 10), ("gem", "red", 5): 5 * 21 / (5 * 5), ("a", "a", 5): 5 * 21 / (5 * 5)})
    assert read.value == len(lines)


def test_whitespace_patterns_match_the_listed_characters_only(spark):
    every = [(chr(c),) for c in range(0x20000) if not 0xD800 <= c < 0xE000]
    found = spark.createDataFrame(every, "sign string").where(F.col("sign").rlike(WHITESPACE)).collect()
    assert sorted(row.sign for row in found) == sorted(WHITESPACE_STRING) == [sign for sign, in every if sign.isspace()]
