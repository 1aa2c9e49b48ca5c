"""Models against brute-force fits and constant predictors, on a split made up for the tests."""

import numpy as np
from pyspark.sql import functions as F

from meridian.operators.metrics import regression_metrics
from meridian.plans import gems, seeds


def made_up_split(df, key):
    """A fixed split for the tests: ids divisible by 4 are test rows."""
    return df.withColumn("split", F.when(F.pmod(key, F.lit(4)) != 0, "train").otherwise("test"))


def test_linear_regressor_is_the_least_squares_fit(spark, sf_small):
    df = made_up_split(gems.read_gems(spark, sf_small), "gem_id")
    pred = {r.gem_id: r.price_pred for r in gems.linear_predictions_of(df).collect()}
    rows = gems.with_volume(df).collect()
    train = [r for r in rows if r.split == "train"]
    x = np.array([[1.0, r.carat, r.volume] for r in train])
    beta, *_ = np.linalg.lstsq(x, np.array([float(r.price) for r in train]), rcond=None)
    for r in rows:
        expected = beta[0] + beta[1] * r.carat + beta[2] * r.volume
        assert abs(pred[r.gem_id] - expected) <= max(1e-3, 1e-6 * abs(expected))


def test_tree_regressor_bars(spark, sf_small):
    df = made_up_split(gems.read_gems(spark, sf_small), "gem_id")
    scored = gems.tree_predictions_of(df)
    assert scored.select("price_pred").distinct().count() <= 32
    m = {r.split: r for r in regression_metrics(scored, "price", "price_pred").collect()}
    assert m["test"].r2 >= 0.80


def test_logistic_regression_is_the_maximum_likelihood_fit(spark, sf_small):
    df = made_up_split(seeds.read_seeds(spark, sf_small), "sample_id")
    scored = {r.sample_id: r for r in seeds.logistic_scores_of(df).collect()}
    rows = seeds.with_label(df).collect()
    train = [r for r in rows if r.split == "train"]
    feats = np.array([[getattr(r, c) for c in seeds.MODEL_FEATURES] for r in train], dtype=float)
    mean, sd = feats.mean(axis=0), feats.std(axis=0, ddof=1)
    x = np.hstack([np.ones((len(train), 1)), (feats - mean) / sd])
    y = np.array([r.label for r in train])
    beta = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ beta))
        beta += np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]), x.T @ (y - p))
    for r in rows:
        z = np.array([1.0, *(((np.array([getattr(r, c) for c in seeds.MODEL_FEATURES]) - mean) / sd))])
        assert abs(scored[r.sample_id].probability - 1 / (1 + np.exp(-z @ beta))) < 0.01
    test = [s for s in scored.values() if s.split == "test"]
    accuracy = sum(s.prediction == s.label for s in test) / len(test)
    majority = max(sum(s.label for s in test), len(test) - sum(s.label for s in test)) / len(test)
    assert accuracy >= 0.80 and accuracy > majority


def test_tree_classifier_raw_score_is_leaf_positive_count(spark, sf_small):
    df = made_up_split(seeds.read_seeds(spark, sf_small), "sample_id")
    scored = seeds.tree_scores_of(df).collect()
    assert len({s.probability for s in scored}) <= 32
    for s in scored:
        assert float(s.raw_score).is_integer()
        assert s.prediction == (1.0 if s.probability > 0.5 else 0.0)
    test = [s for s in scored if s.split == "test"]
    assert sum(s.prediction == s.label for s in test) / len(test) >= 0.78


def test_approximate_quartiles_stay_within_their_rank_error(spark, sf_small):
    columns = {c: sorted(r[0] for r in gems.read_gems(spark, sf_small).select(c).dropna().collect()) for c in gems.NUMERIC}
    for r in gems.gem_approx_quantiles(spark, sf_small).collect():
        values = np.array(columns[r["column"]], dtype=float)
        for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            below, upto = np.searchsorted(values, q, "left") / len(values), np.searchsorted(values, q, "right") / len(values)
            assert below - 0.01 <= p <= upto + 0.01
    for r in gems.gem_outlier_percentage(spark, sf_small).collect():
        values, reach = np.array(columns[r["column"]], dtype=float), 1.5 * (r.q3 - r.q1)
        outside = np.count_nonzero((values < r.q1 - reach) | (values > r.q3 + reach))
        total = gems.read_gems(spark, sf_small).count()
        assert abs(r.outlier_pct - 100 * outside / total) < 1e-9
