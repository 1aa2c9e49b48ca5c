"""Evaluation metrics, computed as grouped aggregates (one group per split or model)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.operators.ordering import running_total


def classification_metrics(
    df: DataFrame, label: str = "label", prediction: str = "prediction", by: Sequence[str] = ("split",),
    positive: float = 1.0,
) -> DataFrame:
    """Accuracy, and precision, recall and F1 of the positive class; undefined ratios are null."""
    y, p, pos = F.col(label), F.col(prediction), F.lit(positive)
    counts = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(y == p).alias("_ok"),
        F.count_if((p == pos) & (y == pos)).alias("_tp"),
        F.count_if((p == pos) & (y != pos)).alias("_fp"),
        F.count_if((p != pos) & (y == pos)).alias("_fn"),
    )
    precision = F.try_divide(F.col("_tp").cast("double"), (F.col("_tp") + F.col("_fp")).cast("double"))
    recall = F.try_divide(F.col("_tp").cast("double"), (F.col("_tp") + F.col("_fn")).cast("double"))
    return counts.select(
        *by,
        F.try_divide(F.col("_ok").cast("double"), F.col("_n").cast("double")).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
        F.try_divide(F.lit(2.0) * precision * recall, precision + recall).alias("f1"),
    )


def roc_auc(df: DataFrame, label: str = "label", score: str = "score", by: Sequence[str] = ("split",),
            positive: float = 1.0) -> DataFrame:
    """Exact area under the ROC curve per group, ties counting one half (Mann-Whitney form).

    Rows are reduced to (group, score) with positive and negative counts; a distributed running total
    of negatives in score order gives, for each score, the negatives ranked below it.
    """
    by = list(by)
    grouped = df.where(F.col(score).isNotNull()).groupBy(*by, score).agg(
        F.count_if(F.col(label) == F.lit(positive)).alias("_pos"),
        F.count_if(F.col(label) != F.lit(positive)).alias("_neg"),
    )
    cum = running_total(grouped, "_neg", [score], by, name="_cneg")
    below = F.col("_cneg") - F.col("_neg")
    per = cum.groupBy(*by).agg(
        F.sum(F.col("_pos") * (below + F.col("_neg") * F.lit(0.5))).alias("_u"),
        F.sum("_pos").alias("_p"),
        F.sum("_neg").alias("_q"),
    )
    return per.select(
        *by, F.try_divide(F.col("_u").cast("double"), F.col("_p").cast("double") * F.col("_q").cast("double")).alias("auc")
    )


def regression_metrics(
    df: DataFrame, label: str = "label", prediction: str = "prediction", by: Sequence[str] = ("split",)
) -> DataFrame:
    """rmse, mse, r2, mae and explained variance ``mean((pred - mean(label))^2)`` per group.

    The per-group label mean is a tiny aggregate joined back by group key before the second pass.
    """
    y, p = F.col(label).cast("double"), F.col(prediction).cast("double")
    if by:
        # one row per group; the planner broadcasts it when it is small, as it is for splits.  The
        # join is null-safe so that rows of a null group keep their group's mean.
        means = df.groupBy(*[F.col(c).alias(f"_m_by_{c}") for c in by]).agg(F.avg(y).alias("_m"))
        cond = None
        for c in by:
            eq = F.col(c).eqNullSafe(F.col(f"_m_by_{c}"))
            cond = eq if cond is None else cond & eq
        joined = df.join(means, cond).drop(*[f"_m_by_{c}" for c in by])
    else:
        joined = df.withColumn("_m", df.select(F.avg(y)).scalar())
    m = F.col("_m")
    agg = joined.groupBy(*by).agg(
        F.avg((p - y) * (p - y)).alias("mse"),
        F.avg(F.abs(p - y)).alias("mae"),
        F.sum((p - y) * (p - y)).alias("_sse"),
        F.sum((y - m) * (y - m)).alias("_sst"),
        F.avg((p - m) * (p - m)).alias("explained_variance"),
    )
    return agg.select(
        *by,
        F.sqrt("mse").alias("rmse"),
        F.col("mse"),
        F.when(F.col("_sst") > 0, F.lit(1.0) - F.col("_sse") / F.col("_sst")).alias("r2"),
        F.col("mae"),
        F.col("explained_variance"),
    )


def metrics_long(wide: DataFrame, keys: Sequence[str], metrics: Sequence[str]) -> DataFrame:
    """``(keys..., metric, value)`` rows from a table with one column per metric."""
    return wide.select(*keys, *[F.col(m).cast("double") for m in metrics]).unpivot(
        list(keys), list(metrics), "metric", "value"
    )
