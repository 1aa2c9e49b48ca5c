"""Model training and scoring with Spark ML.

The learners run distributed inside Spark ML; this module fixes their settings, assembles the
feature vector in a ``Pipeline`` and flattens the vector outputs into plain columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression
from pyspark.sql import DataFrame

FEATURES = "_m_features"


def _fit(train: DataFrame, features: Sequence[str], learner) -> PipelineModel:
    assembler = VectorAssembler(inputCols=list(features), outputCol=FEATURES, handleInvalid="error")
    return Pipeline(stages=[assembler, learner]).fit(train)


def logistic_classifier(train: DataFrame, features: Sequence[str], label: str, max_iter: int = 100) -> PipelineModel:
    """Binary logistic regression with intercept and no penalty, threshold 0.5."""
    lr = LogisticRegression(featuresCol=FEATURES, labelCol=label, regParam=0.0, elasticNetParam=0.0,
                            maxIter=max_iter, threshold=0.5, family="binomial")
    return _fit(train, features, lr)


def tree_classifier(train: DataFrame, features: Sequence[str], label: str, seed: int = 42) -> PipelineModel:
    """Gini decision tree of depth 5 with 32 bins."""
    dt = DecisionTreeClassifier(featuresCol=FEATURES, labelCol=label, maxDepth=5, maxBins=32,
                                impurity="gini", seed=seed)
    return _fit(train, features, dt)


def linear_regressor(train: DataFrame, features: Sequence[str], label: str) -> PipelineModel:
    """Ordinary least squares with intercept and no penalty (normal equations, exact)."""
    lr = LinearRegression(featuresCol=FEATURES, labelCol=label, regParam=0.0, elasticNetParam=0.0,
                          solver="normal", fitIntercept=True)
    return _fit(train, features, lr)


def tree_regressor(train: DataFrame, features: Sequence[str], label: str, seed: int = 42) -> PipelineModel:
    """Variance-impurity regression tree of depth 5 with 32 bins."""
    dt = DecisionTreeRegressor(featuresCol=FEATURES, labelCol=label, maxDepth=5, maxBins=32,
                               impurity="variance", seed=seed)
    return _fit(train, features, dt)


def score_classifier(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``raw_score`` (raw output for class 1), ``probability`` (of class 1) and ``prediction``."""
    out = model.transform(df)
    return (
        out.withColumn("raw_score", vector_to_array("rawPrediction")[1])
        .withColumn("probability", vector_to_array("probability")[1])
        .drop("rawPrediction", FEATURES)
    )


def score_regressor(model: PipelineModel, df: DataFrame, name: str = "prediction") -> DataFrame:
    """Add the model's prediction as ``name``."""
    out = model.transform(df).drop(FEATURES)
    return out.withColumnRenamed("prediction", name) if name != "prediction" else out
