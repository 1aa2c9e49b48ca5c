"""Properties checked against brute-force Python on generated rows."""

import math
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meridian.functions.text import WHITESPACE_STRING
from meridian.plans import text

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
WORDS = st.text(alphabet=st.sampled_from(list("aBc-' é") + list(WHITESPACE_STRING[:8]) + ["　", "\xa0"]),
                max_size=30)


@SETTINGS
@given(st.lists(WORDS, max_size=25))
def test_raw_counts_match_python_split(spark, lines):
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    got = {r.word: r["count"] for r in text.word_count_raw_of(df).collect()}
    expected = {}
    for line in lines:
        for w in line.split():
            expected[w] = expected.get(w, 0) + 1
    assert got == expected


def _check_quantiles(rows, values):
    xs = sorted(v for v in values if v is not None)
    if not xs:
        assert not rows or rows[0].q50 is None
        return
    n = len(xs)
    for p, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
        # the smallest value with at least p*n values at or below it sits at sorted position ceil(p*n)
        expected = xs[max(1, math.ceil(p * n)) - 1]
        assert rows[0][name] == expected


@SETTINGS
@given(st.lists(st.tuples(st.booleans(), st.integers(0, 6)), min_size=1, max_size=40))
def test_auc_matches_pairwise_definition(spark, rows):
    from meridian.operators.metrics import roc_auc

    df = spark.createDataFrame([("s", 1.0 if y else 0.0, float(x)) for y, x in rows], "split string, label double, score double")
    pos = [x for y, x in rows if y]
    neg = [x for y, x in rows if not y]
    expected = (sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
                if pos and neg else None)
    got = roc_auc(df).collect()[0].auc
    assert (got is None and expected is None) or abs(got - expected) < 1e-12


def test_results_survive_repartitioning(spark, sf_odd):
    from meridian.plans import sales
    from tests.oracle import assert_same_rows

    corpus = spark.read.parquet(f"{sf_odd}/corpus_lines.parquet")
    rows = spark.read.parquet(f"{sf_odd}/online_transactions.parquet")
    for parts in (1, 7):
        assert_same_rows(text.word_count_normalized_of(corpus.repartition(parts)).collect(),
                         text.word_count_normalized_of(corpus).collect())
        assert_same_rows(sales.revenue_by_location_of(rows.repartition(parts)).collect(),
                         sales.revenue_by_location_of(rows).collect(), digits=17)
        assert_same_rows(text.sorted_lines_of(corpus.repartition(parts)).collect(),
                         text.sorted_lines_of(corpus).collect())
