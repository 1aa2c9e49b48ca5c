"""Learning gem prices from a price list, and appraising gems that have none.

Both lists are CSV files whose header names the columns.  Everything that an appraisal needs, from cleaning to the price
range, is saved as one Spark ML pipeline.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meridian.functions.numeric import unit_draw
from meridian.plans.gems import CATEGORICAL, GEM_SCHEMA

def read_price_list(spark: SparkSession, path: str) -> DataFrame:
    """The gem columns of CSV files, found by their header; a value that is no number is null in a number's column."""
    table = spark.read.option("header", True).csv(path)
    return table.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in StructType.fromDDL(GEM_SCHEMA) if f.name in table.columns])


def _steps(lowest: float, highest: float) -> list:
    """Cleaning, encoding and price model: a parabola of the weight, and an amount for every cut, color and clarity.

    Spellings are unified, an impossible weight becomes the list's median, and estimates stay within the list's prices.
    """
    names = ", ".join(f"coalesce(lower(trim({c})), '') AS {c}_name" for c in CATEGORICAL)
    return [
        SQLTransformer(statement=f"SELECT *, {names}, CASE WHEN carat > 0 THEN carat END AS weight FROM __THIS__"),
        Imputer(inputCol="weight", outputCol="known_weight", strategy="median"),
        SQLTransformer(statement="SELECT *, known_weight * known_weight AS squared_weight FROM __THIS__"),
        # a category that the list doesn't have gets a place of its own
        StringIndexer(inputCols=[f"{c}_name" for c in CATEGORICAL], outputCols=[f"{c}_index" for c in CATEGORICAL], handleInvalid="keep"),
        OneHotEncoder(inputCols=[f"{c}_index" for c in CATEGORICAL], outputCols=[f"{c}_vec" for c in CATEGORICAL], dropLast=False),
        VectorAssembler(inputCols=["known_weight", "squared_weight", *[f"{c}_vec" for c in CATEGORICAL]], outputCol="features"),
        # the small penalty makes the fit unique, as the indicators of a category always add up to one
        LinearRegression(labelCol="price", predictionCol="fitted_price", regParam=1e-3, solver="normal"),
        SQLTransformer(statement=f"SELECT *, greatest({lowest!r}D, least({highest!r}D, fitted_price)) AS estimated_price FROM __THIS__"),
    ]


def _range_step(appraised: DataFrame, coverage: float, bands: int) -> SQLTransformer:
    """Price ranges by level of the estimate, as wide as the errors of gems that the model hasn't seen."""
    count = appraised.count()
    bands = max(1, min(bands, count // 100))
    edges = sorted(set(appraised.approxQuantile("estimated_price", [k / bands for k in range(1, bands)], 0.001))) if bands > 1 else []
    band = sum((F.when(F.col("estimated_price") >= e, 1).otherwise(0) for e in edges), F.lit(0))
    tail = (1 - coverage) / 2
    errors = appraised.groupBy(band.alias("band")).agg(F.percentile_approx(F.col("price") - F.col("estimated_price"), [tail, 1 - tail], 10000).alias("ends")).collect()
    ends = {row["band"]: row["ends"] for row in errors}

    def bound(end: int) -> str:
        # an empty band can't occur among the edges; without any unseen gem the range is the estimate alone
        offsets = [float(ends[k][end]) if k in ends else 0.0 for k in range(len(edges) + 1)]
        cases = "".join(f" WHEN estimated_price < {e!r}D THEN {offset!r}D" for e, offset in zip(edges, offsets))
        return f"CASE{cases} ELSE {offsets[-1]!r}D END" if edges else f"{offsets[-1]!r}D"

    return SQLTransformer(statement=f"SELECT *, estimated_price + least(0D, {bound(0)}) AS low_price, estimated_price + greatest(0D, {bound(1)}) AS high_price FROM __THIS__")


def learn_prices(gems: DataFrame, folder: str, coverage: float = 0.9, bands: int = 20, seed: int = 42) -> None:
    """Fit an appraiser on priced gems and save it to ``folder``.

    A quarter of the listings, chosen by a hash of their id, is kept from the price model and used to find ranges that hold
    the real price with probability ``coverage``.
    """
    priced = gems.where("price is not null").withColumn("kept", unit_draw(seed, "gem_id") < 0.25).persist()
    try:
        lowest, highest = priced.agg(F.min("price").cast("double"), F.max("price").cast("double")).first()
        model = Pipeline(stages=_steps(lowest, highest)).fit(priced.where("not kept"))
        PipelineModel([*model.stages, _range_step(model.transform(priced.where("kept")), coverage, bands)]).save(folder)
    finally:
        priced.unpersist()


def appraise(gems: DataFrame, folder: str) -> DataFrame:
    """Estimated price and price range of every gem, by the appraiser saved in ``folder``."""
    return PipelineModel.load(folder).transform(gems).select("gem_id", "estimated_price", "low_price", "high_price")


def appraise_price_list(spark: SparkSession, prices: str, unpriced: str, folder: str) -> DataFrame:
    """Learn from the CSV price list ``prices``, save the appraiser to ``folder``, and appraise the CSV list ``unpriced``."""
    learn_prices(read_price_list(spark, prices), folder)
    return appraise(read_price_list(spark, unpriced), folder)
