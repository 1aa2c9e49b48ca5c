"""Visits, customer scores, ingestion, bargains, recommendations and model selection, on made-up rows."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from meridian.plans import bargains, customers, gems, visits

START = dt.datetime(2024, 3, 1, 23, 0)


def log_line(ip, seconds, page="/x"):
    time = (START + dt.timedelta(seconds=seconds)).strftime("%d/%b/%Y:%H:%M:%S")
    return f'{ip} - - [{time} +0000] "GET {page} HTTP/1.1" 200 12 "-" "agent/1.0"'


def test_visits_equal_a_plain_pass(spark, scratch):
    r = random.Random(1)
    hits = [("10.0.0.1", s) for s in (0, 1800, 3600, 5401, 5401, 86400)]
    hits += [(f"10.0.0.{r.choice([2, 2, 2, 3])}", r.randint(0, 4 * 86400)) for _ in range(900)]
    wanted = []
    for ip in sorted({ip for ip, _ in hits}):
        last = None
        for s in sorted(s for i, s in hits if i == ip):
            if last is None or s - last > 1800:
                wanted.append([ip, s, s, 0])
            wanted[-1][2:] = [s, wanted[-1][3] + 1]
            last = s
    r.shuffle(hits)
    lines = [log_line(*h) for h in hits] + ["", "malformed entry", log_line("10.0.0.9", 5).replace("Mar", "Xxx")]
    spark.createDataFrame([(line,) for line in lines], "value string").repartition(4).write.text(f"{scratch}/log")
    visits.run_access_log_sessions(spark, f"{scratch}/log", f"{scratch}/visits")
    text = lambda s: str(START + dt.timedelta(seconds=s))
    got = sorted(row.value for row in spark.read.text(f"{scratch}/visits").collect())
    assert got == sorted(f"{ip}\t{text(a)}\t{text(b)}\t{n}" for ip, a, b, n in wanted)
    assert [w[1:] for w in wanted[:3]] == [[0, 3600, 3], [5401, 5401, 2], [86400, 86400, 1]]


def test_scores_compare_with_all_rows(spark):
    r = random.Random(2)
    values = [r.choice([1, 1, 1, 2, 3, r.randint(4, 99)]) for _ in range(403)]
    rows = spark.createDataFrame([(k, v) for k, v in enumerate(values)], "id int, v int").repartition(7)
    got = {row.id: row.score for row in customers.relative_scores(rows, {"v": "score"}).collect()}
    assert got == {k: 1 + 5 * sum(x < v for x in values) // len(values) for k, v in enumerate(values)}


def test_bargains_equal_a_direct_fit(spark, scratch):
    r = random.Random(3)
    rows = [(k, r.uniform(0.2, 5), r.choice(["Ideal", "ideal", "Fair"]), r.choice("DEJ"), r.choice(["IF", "I1"]), None, 55.0, r.randint(326, 18999), 1.0, 1.0, 1.0) for k in range(400)]
    rows.append((400, 5.0, "Only once", "D", "IF", None, 55.0, 400, 1.0, 1.0, 1.0))
    table = spark.createDataFrame(rows, gems.GEM_SCHEMA)
    table.write.option("header", True).csv(f"{scratch}/prices.csv")
    columns = [np.ones(len(rows)), np.array([row[1] for row in rows])]
    columns += [np.array([float(row[c] == v) for row in rows]) for c in (2, 3, 4) for v in sorted({row[c] for row in rows})]
    price = np.array([row[7] for row in rows], float)
    design = np.array(columns).T
    fitted = design @ np.linalg.lstsq(design, price, rcond=None)[0]
    low = price < fitted - 1.5 * np.sqrt(np.mean((price - fitted) ** 2))
    for source in (table, gems.read_gems(spark, f"{scratch}/prices.csv")):
        got = {row.gem_id: row.predicted_price for row in bargains.undervalued_gems_of(source, deviations=1.5).collect()}
        assert got.keys() == set(np.flatnonzero(low).tolist()) and got
        assert all(abs(value - fitted[k]) < 1e-6 for k, value in got.items())
    assert bargains.undervalued_gems_of(table.where("false")).count() == 0


def test_funnel_follows_the_order_of_pages_across_midnight(spark):
    day = 86400 - 23 * 3600  # seconds from the start time to midnight
    steps = {
        "10.0.0.1": [(0, "/products/1"), (5, "/cart"), (5, "/checkout")],
        "10.0.0.2": [(0, "/cart"), (5, "/products/1"), (9, "/checkout")],
        "10.0.0.3": [(day - 60, "/products/1?x=/cart"), (day + 60, "/cart"), (day + 90, "/checkout?y")],
        "10.0.0.4": [(0, "/products/1"), (1801, "/cart"), (1802, "/checkout")],
        "10.0.0.5": [(day - 9, "/checkout"), (day + 9, "/cart"), (day + 10, "/products/"), (day + 11, "/cart")],
        "10.0.0.6": [(day + 5, "/"), (day + 6, "/products")],
    }
    lines = [log_line(ip, *hit) for ip, hits in steps.items() for hit in reversed(hits)] * 2
    got = visits.checkout_funnel_of(spark.createDataFrame([(line,) for line in lines], "line string")).orderBy("day").collect()
    assert [tuple(row)[1:] for row in got] == [(6, 5, 3, 2), (1, 0, 0, 0)] and str(got[0].day) == "2024-03-01"
