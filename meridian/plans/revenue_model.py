"""Predicting the revenue of a location in six hours from who bought what."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.plans.sales import CATEGORY_COUNTS, FEATURE_KEY, run_six_hour_feature_export
from meridian.session import work_folder

COUNTS = ["male_count", "female_count", *CATEGORY_COUNTS.values()]


def fit_revenue_model(train: DataFrame) -> PipelineModel:
    """Least squares of ``total_revenue`` on the counts and the mean age of feature rows.

    A missing mean age is filled with that of the rows given here.  The small penalty keeps the fit stable when counts
    nearly add up to each other.
    """
    age = Imputer(inputCols=["avg_customer_age"], outputCols=["_age"], strategy="mean")
    together = VectorAssembler(inputCols=["_age", *COUNTS], outputCol="_features")
    return Pipeline(stages=[age, together, LinearRegression(featuresCol="_features", labelCol="total_revenue", predictionCol="predicted_revenue", regParam=1e-3)]).fit(train)


def six_hour_revenue_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the six-hour features, fit the model on the exported train rows, and predict every row's revenue."""
    rows = run_six_hour_feature_export(spark, data_dir, work_folder(spark, "revenue-features")).where("total_revenue is not null")
    model = fit_revenue_model(rows.where(F.col("split") == "train"))
    return model.transform(rows).select(*FEATURE_KEY, "split", "total_revenue", "predicted_revenue")
