"""Writers: formats, no overwriting, grouping and order of written files."""

import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from meridian.plans import text
from meridian.sources.files import csv_scan, csv_sink, keyed_text_sink, partitioned_sink, text_scan


def test_csv_round_trip_keeps_nulls_empty_strings_and_spaces(spark, scratch):
    # made-up values for the test
    df = spark.createDataFrame([("", 1.5), (None, 2.0), (" Town ", None), ('say "hi"', 1e-7)], "s string, x double")
    csv_sink(df, f"{scratch}/out")
    back = csv_scan(spark, f"{scratch}/out", "s string, x double")
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)
    with pytest.raises(Exception):
        csv_sink(df, f"{scratch}/out")


def test_keyed_json_lines(spark, scratch):
    df = spark.createDataFrame([("7", "A, b", "")], "k string, a string, b string")
    keyed_text_sink(df, f"{scratch}/out", "k", ["a", "b"], as_json=True)
    line = text_scan(spark, f"{scratch}/out").collect()[0].line
    key, value = line.split("\t")
    assert json.loads(key) == "7" and json.loads(value) == ["A, b", ""]


def test_partitioned_sink_keeps_each_key_in_one_sorted_file(spark, scratch):
    df = spark.range(600).select((F.col("id") % 6).cast("string").alias("region"), (F.col("id") * 7 % 100).alias("v"))
    partitioned_sink(df, f"{scratch}/out", "region", 5, order=["v"])
    files = [f for f in glob.glob(f"{scratch}/out/*.csv") if os.path.getsize(f) > 0]
    seen = {}
    for f in files:
        rows = spark.read.option("header", True).schema("region string, v long").csv(f).collect()
        assert rows == sorted(rows, key=lambda r: (r.region, r.v))
        for r in rows:
            assert seen.setdefault(r.region, f) == f
    assert len(seen) == 6 and len(files) <= 5


def test_word_count_job_writes_word_tab_count(spark, sf_odd, scratch):
    src = f"{scratch}/corpus.txt"
    lines = [r.line for r in spark.read.parquet(f"{sf_odd}/corpus_lines.parquet").collect()]
    with open(src, "w", encoding="utf-8") as f:
        f.write("\n".join(line.replace("\n", " ") for line in lines) + "\n")
    text.run_word_count(spark, src, f"{scratch}/wc")
    got = {}
    for line in text_scan(spark, f"{scratch}/wc").collect():
        word, count = line.line.split("\t")
        got[word] = int(count)
    expected = {r.word: r["count"] for r in text.word_count_normalized_of(text_scan(spark, src)).collect()}
    assert got == expected


def test_sort_job_writes_one_total_order(spark, sf_odd, scratch):
    src = f"{scratch}/lines.txt"
    lines = [r.line.replace("\n", " ").replace("\r", " ") for r in
             spark.read.parquet(f"{sf_odd}/corpus_lines.parquet").collect()]
    with open(src, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    text.run_sort(spark, src, f"{scratch}/sorted")
    out = []
    for part in sorted(glob.glob(f"{scratch}/sorted/part-*")):
        with open(part, encoding="utf-8") as f:
            out += f.read().split("\n")[:-1]
    assert out == sorted(out, key=lambda s: s.encode("utf-8"))
    assert len(out) == len(lines)


def test_six_hour_export_round_trips_every_feature_row_once(spark, sf_odd, scratch):
    from meridian.plans import sales
    from tests.oracle import assert_same_rows

    out = sales.run_six_hour_feature_export(spark, sf_odd, f"{scratch}/export")
    features = sales.six_hour_features(spark, sf_odd)
    assert_same_rows(out.drop("split").collect(), features.collect())
    assert {r.split for r in out.select("split").distinct().collect()} <= {"train", "test"}
    again = sales.run_six_hour_feature_export(spark, sf_odd, f"{scratch}/export2")
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, out.collect()), key=str)
    with pytest.raises(Exception):
        sales.run_six_hour_feature_export(spark, sf_odd, f"{scratch}/export")


def test_folder_per_key_spreads_a_hot_key_over_several_files(spark, scratch):
    # one region holds a third of the rows
    df = spark.range(3000).select(
        F.when(F.col("id") % 3 == 0, "hot").otherwise((F.col("id") % 7).cast("string")).alias("region"),
        F.col("id").alias("v"))
    partitioned_sink(df, f"{scratch}/out", "region", order=["v"], files_per_key=4)
    hot_files = [f for f in glob.glob(f"{scratch}/out/region=hot/*.csv") if os.path.getsize(f) > 0]
    assert len(hot_files) >= 2
    back = spark.read.option("header", True).schema("v long, region string").csv(f"{scratch}/out")
    assert back.count() == 3000 and back.where("region = 'hot'").count() == 1000


def lines_of(folder):
    """Lines of a text output, in the order of its part files."""
    out = []
    for part in sorted(glob.glob(f"{folder}/part-*")):
        with open(part, encoding="utf-8", newline="") as f:
            out += f.read().split("\n")[:-1]
    return out


@pytest.mark.parametrize("export, plain", [(text.export_word_counts, text.word_count_normalized), (text.export_raw_word_counts, text.word_count_raw)])
def test_exported_word_counts(spark, sf_odd, scratch, export, plain):
    rows, expected = export(spark, sf_odd, out=f"{scratch}/out"), plain(spark, sf_odd)
    assert rows.dtypes == expected.dtypes and sorted(rows.collect()) == sorted(expected.collect())
    assert sorted(lines_of(f"{scratch}/out")) == sorted(f"{r.word}\t{r['count']}" for r in expected.collect())


def test_exported_lines(spark, sf_odd, scratch):
    found = [r.line for r in text.export_matching_lines(spark, sf_odd, out=f"{scratch}/found").collect()]
    assert found and sorted(lines_of(f"{scratch}/found")) == sorted("\n".join(found).split("\n"))
    rows = text.export_sorted_lines(spark, sf_odd, out=f"{scratch}/sorted").collect()
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    assert lines_of(f"{scratch}/sorted") == "\n".join(r.line or "" for r in rows).split("\n")
