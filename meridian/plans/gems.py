"""Gem price analysis: profiling, cleaning, price-binned splitting, encoding, scaling and regression.

Cleaning statistics are computed over the whole table before the split, so splitting never
changes them; encoders, scalers and models are fitted on the train side only and applied to both.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.operators import profile
from meridian.operators.clean import cap_outliers, impute_median, outlier_rows, replace_outliers
from meridian.operators.features import fit_minmax, fit_string_index, one_hot, product_feature
from meridian.operators.metrics import metrics_long, regression_metrics
from meridian.operators.models import linear_regressor, score_regressor, tree_regressor
from meridian.operators.quantiles import approx_quantiles, exact_quantiles, iqr_fences
from meridian.operators.relational import materialize_small
from meridian.plans import reference_sql as _ref
from meridian.operators.split import bucketize, equal_width_edges, stratified_split
from meridian.sources.files import csv_scan
from meridian.sources.tables import read_table

GEMS = "gem_listings"
NUMERIC = ["carat", "depth", "table_pct", "price", "x", "y", "z"]
CATEGORICAL = ["cut", "color", "clarity"]
# Fixed price bin edges 0, 1900, ..., 19000 (the data's own range is not used).
PRICE_EDGES = equal_width_edges(0.0, 19000.0, 10)
SCALED = ["carat", "depth", "table_pct", "volume"]
REGRESSION_METRICS = ["rmse", "mse", "r2", "mae", "explained_variance"]


GEM_SCHEMA = ("gem_id bigint, carat double, cut string, color string, clarity string, depth double, table_pct double, "
              "price int, x double, y double, z double")


def read_gems(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gem price list of a data folder, or of CSV files (``*.csv``) with a header line."""
    if data_dir.endswith(".csv"):
        return csv_scan(spark, data_dir, GEM_SCHEMA, null_value="")
    return read_table(spark, data_dir, GEMS)


def with_volume(df: DataFrame) -> DataFrame:
    """``volume = x * y * z``."""
    return df.withColumn("volume", product_feature(["x", "y", "z"]))


def with_price_bin(df: DataFrame) -> DataFrame:
    """Add the fixed-width price bin (0-9)."""
    return df.withColumn("price_bin", bucketize("price", PRICE_EDGES))


def binned_split(df: DataFrame, seed: int = 42) -> DataFrame:
    """About 75% of every price bin on the train side, by a seeded hash of the listing id."""
    return stratified_split(with_price_bin(df), ["gem_id"], "price_bin", 0.75, seed)


# ---------------------------------------------------------------- steps that take a prepared frame

def category_index_of(df: DataFrame, split: str = "split") -> DataFrame:
    """Train-fitted indices of cut, color and clarity for every listing."""
    index = fit_string_index(df.where(F.col(split) == "train"), CATEGORICAL)
    return index.transform(df).select("gem_id", split, *[f"{c}_index" for c in CATEGORICAL])


def one_hot_of(df: DataFrame, split: str = "split") -> DataFrame:
    """Train-fitted one-hot lists of cut, color and clarity (last category dropped)."""
    index = fit_string_index(df.where(F.col(split) == "train"), CATEGORICAL)
    return index.transform(df).select(
        "gem_id", split, *[one_hot(F.col(f"{c}_index"), index.sizes[c]).alias(f"{c}_vec") for c in CATEGORICAL]
    )


def minmax_scaling_of(df: DataFrame, split: str = "split") -> DataFrame:
    """Carat, depth, table and volume scaled with the train side's minimum and maximum."""
    vol = with_volume(df)
    scaler = fit_minmax(vol.where(F.col(split) == "train"), SCALED)
    return vol.select("gem_id", split, *[scaler.scaled(c).alias(c) for c in SCALED])


def linear_predictions_of(df: DataFrame, split: str = "split") -> DataFrame:
    """Least-squares price on carat and volume, fitted on train, predicted for every listing."""
    vol = with_volume(df)
    model = linear_regressor(vol.where(F.col(split) == "train"), ["carat", "volume"], "price")
    return score_regressor(model, vol, "price_pred").select("gem_id", split, "price", "price_pred")


def tree_predictions_of(df: DataFrame, split: str = "split") -> DataFrame:
    """Depth-5 variance tree for price on carat, table_pct and volume, fitted on train."""
    vol = with_volume(df)
    model = tree_regressor(vol.where(F.col(split) == "train"), ["carat", "table_pct", "volume"], "price")
    return score_regressor(model, vol, "price_pred").select("gem_id", split, "price", "price_pred")


def model_comparison_of(df: DataFrame, split: str = "split") -> DataFrame:
    """``(metric, model, train, test)`` for the linear and tree price models."""
    lin = regression_metrics(linear_predictions_of(df, split), "price", "price_pred", [split])
    tree = regression_metrics(tree_predictions_of(df, split), "price", "price_pred", [split])
    long = metrics_long(lin.withColumn("model", F.lit("linear_regression")), ["model", split], REGRESSION_METRICS) \
        .unionByName(metrics_long(tree.withColumn("model", F.lit("decision_tree")), ["model", split],
                                  REGRESSION_METRICS))
    return long.groupBy("metric", "model").pivot(split, ["train", "test"]).agg(F.first("value"))


def density_of(df: DataFrame, split: str = "split", points: int = 200) -> DataFrame:
    """Gaussian kernel density of price per side of the split."""
    return profile.density_curve(df, "price", split, points)


# ---------------------------------------------------------------- jobs over a data folder

def gem_null_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column, in table order."""
    return profile.null_report(read_gems(spark, data_dir))


def gem_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values of cut, color and clarity."""
    return profile.distinct_values(read_gems(spark, data_dir), CATEGORICAL)


def gem_column_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global minimum and maximum price."""
    return profile.column_range(read_gems(spark, data_dir), "price")


def gem_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact discrete quartiles and median of the numeric columns."""
    return exact_quantiles(read_gems(spark, data_dir), NUMERIC)


def gem_approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles and median within one percent rank error."""
    return approx_quantiles(read_gems(spark, data_dir), NUMERIC, rel_error=0.01)


def gem_outlier_rows(spark: SparkSession, data_dir: str, column: str = "carat", k: float = 1.5) -> DataFrame:
    """Listings whose ``column`` lies outside its exact 1.5 x IQR fences."""
    return outlier_rows(read_gems(spark, data_dir), column, k)


def gem_median_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing depth values filled with the exact depth median."""
    return impute_median(read_gems(spark, data_dir), ["depth"])


def gem_outlier_median_replacement(spark: SparkSession, data_dir: str) -> DataFrame:
    """x, y, z and table_pct values outside their fences replaced by the column median."""
    return replace_outliers(read_gems(spark, data_dir), ["x", "y", "z", "table_pct"])


def gem_outlier_capping(spark: SparkSession, data_dir: str) -> DataFrame:
    """carat and depth clamped to their fences."""
    return cap_outliers(read_gems(spark, data_dir), ["carat", "depth"])


def gem_outlier_percentage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of listings outside fences built from 1%-rank-error quartiles, per numeric column."""
    return profile.outlier_percentage(read_gems(spark, data_dir), NUMERIC, rel_error=0.01).select(
        "column", "q1", "q3", "outlier_pct"
    )


def gem_category_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage of listings per cut, most frequent first."""
    return profile.category_distribution(read_gems(spark, data_dir), "cut")


def gem_table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, column count and each column's name and type for the gem list."""
    return profile.table_overview(read_gems(spark, data_dir))


def gem_summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, sample sd, min, max and population variance of the numeric gem columns."""
    return profile.summary_stats(read_gems(spark, data_dir), NUMERIC)


def gem_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of numeric gem columns, price included."""
    return profile.correlation_matrix(read_gems(spark, data_dir), NUMERIC)


def gem_correlated_pairs(spark: SparkSession, data_dir: str, threshold: float = 0.9) -> DataFrame:
    """Numeric gem column pairs with ``|corr| >= threshold``: the redundant dimensions that volume replaces."""
    return profile.correlated_pairs(read_gems(spark, data_dir), NUMERIC, threshold)


def gem_histograms(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Equal-width histogram of every numeric gem column."""
    return profile.histogram(read_gems(spark, data_dir), NUMERIC, bins)


def gem_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, whisker ends and outlier share of every numeric gem column."""
    return profile.box_stats(read_gems(spark, data_dir), NUMERIC)


def gem_category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage of listings per value of cut, color and clarity: ``(column, value, pct)``,
    most frequent first within each column."""
    df = read_gems(spark, data_dir)
    out = None
    for c in CATEGORICAL:
        shares = profile.category_distribution(df, c).select(
            F.lit(c).alias("column"), F.col(c).alias("value"), F.col("pct")
        )
        out = shares if out is None else out.unionByName(shares)
    return out


def gem_price_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listing's fixed-width price bin (0-9)."""
    return with_price_bin(read_gems(spark, data_dir)).select("gem_id", "price", "price_bin")


def gem_binned_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Train/test side of every listing, about 75% of each price bin for train."""
    return binned_split(read_gems(spark, data_dir), seed).select("gem_id", "price_bin", "split")


def clean_gems(df: DataFrame) -> DataFrame:
    """Impute depth, replace x/y/z/table outliers with medians, cap carat and depth, add volume.

    Each step's statistics are taken over the whole table as it stands after the previous step.
    """
    imputed = impute_median(df, ["depth"])
    # Replacing x, y, z and table values leaves carat and depth alone, so the capping fences of the
    # third step equal those of the imputed table: one quantile job serves both steps.
    fences = iqr_fences(imputed, ["x", "y", "z", "table_pct", "carat", "depth"])
    replaced = replace_outliers(imputed, ["x", "y", "z", "table_pct"], fences=fences)
    capped = cap_outliers(replaced, ["carat", "depth"], fences=fences)
    return with_volume(capped)


def gem_price_regression(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """From the raw price list to train/test metrics of a linear and a tree price model.

    Features: carat, depth, table_pct and volume min-max scaled, plus one-hot cut, color and
    clarity (last category dropped), all fitted on train; both models fitted on train.
    """
    prepared = binned_split(clean_gems(read_gems(spark, data_dir)), seed).persist()
    encoded = None
    try:
        train = prepared.where(F.col("split") == "train")
        scaler = fit_minmax(train, SCALED)
        index = fit_string_index(train, CATEGORICAL)
        features = [*[f"{c}_scaled" for c in SCALED], *[f"{c}_vec" for c in CATEGORICAL]]
        encoded = index.transform(prepared).select(
            "gem_id", "split", F.col("price").cast("double").alias("price"),
            *[scaler.scaled(c).alias(f"{c}_scaled") for c in SCALED],
            *[array_to_vector(one_hot(F.col(f"{c}_index"), index.sizes[c])).alias(f"{c}_vec") for c in CATEGORICAL],
        ).persist()
        enc_train = encoded.where(F.col("split") == "train")
        reports = []
        for name, fit in (("linear_regression", linear_regressor), ("decision_tree", tree_regressor)):
            scored = score_regressor(fit(enc_train, features, "price"), encoded, "price_pred")
            m = regression_metrics(scored, "price", "price_pred", ["split"]).withColumn("model", F.lit(name))
            reports.append(metrics_long(m, ["model", "split"], REGRESSION_METRICS))
        return materialize_small(reports[0].unionByName(reports[1]))
    finally:
        prepared.unpersist()
        if encoded is not None:
            encoded.unpersist()


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

GEM_COLUMNS = ["gem_id", "carat", "cut", "color", "clarity", "depth", "table_pct", "price", "x", "y", "z"]

GEM_NULL_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE {c} IS NULL) AS null_count FROM {GEMS}" for c in GEM_COLUMNS
)

GEM_DISTINCT_VALUES_SQL = " UNION ".join(f"SELECT '{c}' AS \"column\", {c} AS value FROM {GEMS}" for c in CATEGORICAL)

GEM_COLUMN_RANGE_SQL = f"SELECT min(price) AS min_price, max(price) AS max_price FROM {GEMS}"

GEM_QUANTILES_SQL = _ref.quantiles(GEMS, NUMERIC)

GEM_OUTLIER_ROWS_SQL = f"""
SELECT * FROM {GEMS} WHERE carat < {_ref.fence_value(GEMS, ["carat"], "carat", "lower_fence")}
                        OR carat > {_ref.fence_value(GEMS, ["carat"], "carat", "upper_fence")}"""

GEM_MEDIAN_IMPUTATION_SQL = "SELECT " + _ref.select_all(
    GEM_COLUMNS, {"depth": f"coalesce(depth, {_ref.fence_value(GEMS, ['depth'], 'depth', 'median')})"}
) + f" FROM {GEMS}"

_REPLACED = ["x", "y", "z", "table_pct"]
GEM_OUTLIER_MEDIAN_REPLACEMENT_SQL = "SELECT " + _ref.select_all(
    GEM_COLUMNS,
    {
        c: f"""CASE WHEN {c} < {_ref.fence_value(GEMS, _REPLACED, c, 'lower_fence')}
                      OR {c} > {_ref.fence_value(GEMS, _REPLACED, c, 'upper_fence')}
                    THEN {_ref.fence_value(GEMS, _REPLACED, c, 'median')} ELSE {c} END"""
        for c in _REPLACED
    },
) + f" FROM {GEMS}"

GEM_OUTLIER_CAPPING_SQL = _ref.capped(GEMS, GEM_COLUMNS, ["carat", "depth"])

GEM_CATEGORY_DISTRIBUTION_SQL = f"""
SELECT cut, count(*) * 100.0 / (SELECT count(*) FROM {GEMS}) AS pct FROM {GEMS}
GROUP BY cut ORDER BY pct DESC, cut"""

GEM_PRICE_BINS_SQL = f"""
SELECT gem_id, price, CAST(least(9, floor(price / 1900)) AS INT) AS price_bin FROM {GEMS}"""

GEM_TABLE_OVERVIEW_SQL = f"""
SELECT CAST(ordinal_position AS INT) AS column_position, column_name,
       CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double' WHEN 'VARCHAR' THEN 'string'
                      WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END AS column_type,
       (SELECT count(*) FROM {GEMS}) AS row_count,
       CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = '{GEMS}') AS INT) AS column_count
FROM information_schema.columns WHERE table_name = '{GEMS}'"""

GEM_SUMMARY_STATS_SQL = _ref.summary_stats(GEMS, NUMERIC)

GEM_CORRELATION_MATRIX_SQL = _ref.correlations(GEMS, NUMERIC)

GEM_CORRELATED_PAIRS_SQL = f"""
SELECT * FROM ({_ref.correlations(GEMS, NUMERIC)}) WHERE col_a < col_b AND abs(corr) >= 0.9"""

GEM_HISTOGRAMS_SQL = _ref.histograms(GEMS, NUMERIC)

GEM_BOX_STATS_SQL = _ref.box_stats(GEMS, NUMERIC)

GEM_CATEGORY_SHARES_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", {c} AS value, count(*) * 100.0 / (SELECT count(*) FROM {GEMS}) AS pct
        FROM {GEMS} GROUP BY {c}""" for c in CATEGORICAL
)
