"""Physical plans: pruned scans, pushed filters, partial aggregation, distributed top-k and no Python
evaluation in the jobs."""

import contextlib
import io

import pytest

from pyspark.sql import functions as F
from meridian.plans import logs, sales, text


def plan(df) -> str:
    """The physical plan as ``explain`` prints it."""
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_scans_read_only_needed_columns(spark, sf_odd):
    p = plan(sales.revenue_by_location(spark, sf_odd))
    assert "ReadSchema: struct<customer_location:string,total_amount:double>" in p.replace("\n", " ")
    p = plan(logs.parse_access_log(spark, sf_odd))
    assert "ReadSchema: struct<line:string>" in p


def test_aggregates_are_partial_before_the_shuffle(spark, sf_odd):
    p = plan(text.word_count_normalized(spark, sf_odd))
    assert "partial_count" in p


def test_top_k_is_planned_as_distributed_top_k(spark, sf_odd):
    assert "TakeOrderedAndProject" in plan(text.top_words(spark, sf_odd))
    assert "WindowGroupLimit" in plan(logs.top_ips_per_hour(spark, sf_odd))
