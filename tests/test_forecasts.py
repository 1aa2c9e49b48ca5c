"""Revenue forecasts, gem appraisals and the classification of seeds in workbooks."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from meridian.plans import appraisal, forecast, gems, sales, seeds
from meridian.plans.sales import SALES_SCHEMA


def purchase(k, day, location, amount):
    return (k, f"{day.month}/{day.day}/{day:%y} 9:05", 1, location, 30, "Other", "Books", "Card", amount)


def test_forecast_follows_the_weekly_pattern(spark):
    r = random.Random(1)
    first = dt.date(2024, 1, 1)  # a Monday
    days = [first + dt.timedelta(days=k) for k in range(140)]
    rows = [purchase(k, day, where, level * (3 if day.weekday() == 5 else 1) + r.choice([-1, 0, 1])) for k, day in enumerate(days) for where, level in (("Town", 100.0), (None, 10.0))]
    rows += [purchase(900, days[-1], "New town", 5.0), purchase(901, days[-1], "Town", None), purchase(902, days[-30], "Quiet", 0.07), purchase(902, days[-2], "Quiet", 0.07), purchase(902, days[-2], "Quiet", 0.07)]
    rows += [(903, text, 1, "Lost", 30, "Other", "Books", "Card", 9.0) for text in (None, "", "2/30/24 1:00", "2024-01-01 09:00")]
    got = forecast.revenue_forecast_of(spark.createDataFrame(rows, SALES_SCHEMA)).collect()
    found = {(row.customer_location, row.day): row for row in got}
    last = days[-1]
    assert found.keys() == {(where, last + dt.timedelta(days=k)) for where in ("Town", None, "Quiet") for k in range(-27, 29)} and len(got) == len(found)
    for (where, day), row in found.items():
        assert (row.period, row.actual_revenue is None) == (("backtest", False) if day <= last else ("forecast", True))
        if where != "Quiet":
            assert row.predicted_revenue == pytest.approx((100 if where else 10) * (3 if day.weekday() == 5 else 1), rel=0.05)
    assert [found["Quiet", last - dt.timedelta(days=k)].actual_revenue for k in range(3)] == [0.0, 0.14, 0.0]


def test_backtest_ignores_the_last_weeks(spark, sf_small):
    table = sales.read_sales(spark, sf_small)
    before = forecast.revenue_forecast_of(table).where("period = 'backtest'")
    day = F.to_date(forecast.parse_sales_time("txn_time"))
    cut = before.agg(F.min("day")).first()[0]
    changed = table.withColumn("total_amount", F.when(day >= F.lit(cut), F.lit(7777.0)).otherwise(F.col("total_amount")))
    after = forecast.revenue_forecast_of(changed).where("period = 'backtest'")
    columns = ["customer_location", "day", F.round("predicted_revenue", 6)]
    assert before.select(*columns).exceptAll(after.select(*columns)).count() == 0 and before.count() == after.count() > 0
    assert forecast.revenue_forecast_of(table.where("false")).count() == 0


def test_appraisals_depend_on_the_gem_alone(spark, scratch):
    r = random.Random(2)
    rows = []
    for k in range(3000):
        carat, cut, color, clarity = round(r.uniform(0.2, 3), 2), r.choice(["Ideal", "ideal ", "Fair"]), r.choice("DEJ"), r.choice(["IF", "I1"])
        price = 800 + 4000 * carat + 900 * (color == "D") - 500 * (cut == "Fair") + r.gauss(0, 300)
        rows.append((k, carat, cut, color, clarity, 60.0, 55.0, int(price), 1.0, 1.0, 1.0))
    table = spark.createDataFrame(rows, gems.GEM_SCHEMA)
    table.where("gem_id < 2000").write.option("header", True).csv(f"{scratch}/prices")
    odd = [(9000, 1.0, "Unknown", "D", "IF", None, None, None, 0.0, 0.0, 0.0), (9001, None, None, None, None, None, None, None, None, None, None),
           (9002, 1.0, "Ideal", "D", "IF", None, None, None, 1.0, 0.0, 1.0), (9003, 1.0, "Ideal", "D", "IF", None, None, None, 1.0, 0.0, 1.0)]
    fresh = table.where("gem_id >= 2000").unionByName(spark.createDataFrame(odd, gems.GEM_SCHEMA)).drop("price")
    fresh.select(*reversed(fresh.columns)).write.option("header", True).csv(f"{scratch}/fresh")  # columns in another order
    found = {row.gem_id: row for row in appraisal.appraise_price_list(spark, f"{scratch}/prices", f"{scratch}/fresh", f"{scratch}/model").collect()}
    assert found.keys() == {*range(2000, 3000), 9000, 9001, 9002, 9003}
    assert all(None not in row and row.low_price <= row.estimated_price <= row.high_price for row in found.values())
    assert found[9002][1:] == found[9003][1:]
    real = np.array([rows[k][7] for k in range(2000, 3000)])
    guess, low, high = np.array([found[k][1:] for k in range(2000, 3000)]).T
    assert np.sqrt(np.mean((guess - real) ** 2)) < 330 and 0.85 < np.mean((low <= real) & (real <= high)) < 0.95
    alone = appraisal.appraise(appraisal.read_price_list(spark, f"{scratch}/fresh").where("gem_id = 2500"), f"{scratch}/model").first()
    assert alone == found[2500]


def test_workbooks_are_scored_alike_from_table_and_folder(spark, sf_small, scratch):
    table = seeds.read_table(spark, sf_small, "seed_workbooks")
    got = seeds.seed_workbook_classification(spark, sf_small).toPandas()
    plain = seeds.seed_workbook_table(spark, sf_small)
    assert len(got) == plain.count() == len(got.drop_duplicates(["workbook_id", "seed_number"]))
    lacking = plain.where(" or ".join(f"{seeds.ANALYSIS_NAMES[c]} is null" for c in seeds.MODEL_FEATURES)).count()
    assert got.probability.isna().sum() == got.prediction.isna().sum() == lacking
    for _, rows in got.groupby("Class"):
        assert abs((rows.split == "train").sum() - 0.75 * len(rows)) <= 3 * np.sqrt(0.1875 * len(rows))
    test = got[(got.split == "test") & got.probability.notna()]
    good = test.Class == "High_Quality"
    above, below = test.probability[good].to_numpy(), test.probability[~good].to_numpy()
    assert (test.prediction == good).mean() >= 0.80 and np.mean((above[:, None] > below) + 0.5 * (above[:, None] == below)) >= 0.85

    for row in table.select("file_name", "content").collect():
        with open(f"{scratch}/{row.file_name}", "wb") as file:
            file.write(row.content)
    again = seeds.classify_workbook_folder(spark, scratch).toPandas()
    both = got.merge(again, on=["workbook_id", "seed_number", "Class", "split"])
    assert len(both) == len(got) == len(again) and np.allclose(both.probability_x, both.probability_y, atol=1e-6, equal_nan=True)


def test_no_workbooks_give_no_scores(spark, sf_small):
    assert seeds.workbook_scores_of(seeds.read_table(spark, sf_small, "seed_workbooks").where("false")).count() == 0
