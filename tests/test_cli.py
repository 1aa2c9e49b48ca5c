"""The command line runs the file-based jobs and refuses malformed arguments before any work."""

import glob

import pytest

from meridian.__main__ import main


def test_word_count_and_grep_from_the_command_line(spark, scratch):
    # made-up text for the test
    with open(f"{scratch}/in.txt", "w", encoding="utf-8") as f:
        f.write("Hello hello world\nHadoop is here\n  Hadoop again  \n")
    assert main(["word-count", f"{scratch}/in.txt", f"{scratch}/wc"]) == 0
    counts = dict(r.value.split("\t") for r in spark.read.text(f"{scratch}/wc").collect())
    assert counts == {"hello": "2", "world": "1", "hadoop": "2", "is": "1", "here": "1", "again": "1"}
    assert main(["grep", f"{scratch}/in.txt", f"{scratch}/grep"]) == 0
    assert sorted(r.value for r in spark.read.text(f"{scratch}/grep").collect()) == ["Hadoop again", "Hadoop is here"]


def test_malformed_period_is_refused(data_root):
    with pytest.raises(ValueError):
        main(["top-ips-in-period", f"{data_root}/access.log", f"{data_root}/out", "--period", "9to17"])


def test_busiest_addresses_from_a_log_file(spark, scratch):
    # addresses and requests are made up for the test
    hits = [("198.51.100.7", "09"), ("198.51.100.7", "09"), ("203.0.113.4", "09"), ("203.0.113.4", "21")]
    with open(f"{scratch}/access.log", "w", encoding="utf-8") as f:
        f.writelines(f'{ip} - - [05/Mar/2024:{hour}:10:00 +0000] "GET / HTTP/1.1" 200 12\n' for ip, hour in hits)
    assert main(["top-ips-per-hour", f"{scratch}/access.log", f"{scratch}/hours", "--k", "1"]) == 0
    assert sorted(r.value for r in spark.read.text(f"{scratch}/hours").collect()) == ["09\t198.51.100.7\t2", "21\t203.0.113.4\t1"]
    assert main(["top-ips-in-period", f"{scratch}/access.log", f"{scratch}/evening", "--period", "20-24"]) == 0
    assert [r.value for r in spark.read.text(f"{scratch}/evening").collect()] == ["20-24\t203.0.113.4"]


def test_sales_report_from_a_csv_file(spark, scratch, sf_small):
    from meridian.plans import sales
    from tests.oracle import assert_same_rows

    rows = sales.read_sales(spark, sf_small)
    rows.write.option("header", True).option("ignoreTrailingWhiteSpace", False).option("ignoreLeadingWhiteSpace", False).csv(f"{scratch}/sales.csv")
    assert main(["sales-report", f"{scratch}/sales.csv", f"{scratch}/report"]) == 0
    written = spark.read.option("header", True).schema("customer_id long, amount double").csv(f"{scratch}/report/top_10_customers")
    assert_same_rows(written.collect(), sales.top_customers(spark, sf_small).collect())


def test_sorted_movie_join_from_text_files(spark, scratch):
    # titles and ratings are made up for the test
    with open(f"{scratch}/m.csv", "w", encoding="utf-8") as f:
        f.write("51,Paper Comet,Drama,en,95\n")
    with open(f"{scratch}/r.csv", "w", encoding="utf-8") as f:
        f.write("8,51,3.5,2024-01-01,25-34,TV,Asia\n9,51,2.0,2024-01-02,25-34,TV,Asia\n")
    assert main(["movie-join", f"{scratch}/m.csv", f"{scratch}/r.csv", f"{scratch}/out", "--sorted"]) == 0
    # the order holds over the files by name; Spark reads them in any order
    lines = [line for part in sorted(glob.glob(f"{scratch}/out/part-*")) for line in open(part, encoding="utf-8")]
    assert [line.startswith('"51"\t["Paper Comet"') for line in lines] == [True, True] and '"2.0"' in lines[0]
