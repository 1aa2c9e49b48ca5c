"""Seed quality analysis: profiling, outlier treatment, splitting, scaling and classification.

The seed sheet has twelve numeric measurement columns, an id and a text class; the positive class
is ``High_Quality``.  Cleaning statistics come from the whole table before the split, so splitting never
changes them; scalers and models are fitted on the train side only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType

from meridian.operators import features, profile
from meridian.operators.clean import cap_outliers
from meridian.operators.features import assemble_features, fit_standard
from meridian.operators.metrics import classification_metrics, metrics_long, roc_auc
from meridian.operators.models import logistic_classifier, score_classifier, tree_classifier
from meridian.operators.quantiles import iqr_fences
from meridian.operators.relational import materialize_small, rename_columns
from meridian.operators.split import stratified_split
from meridian.plans import reference_sql as _ref
from meridian.session import checkpoint_root
from meridian.sources.tables import read_table
from meridian.sources.workbook import decode_workbooks, numbered_files, workbook_scan

SEEDS = "seed_samples"
MEASUREMENTS = [
    "total_area", "boundary_length", "max_length", "min_length", "seed_eccentricity", "convex_boundary_area",
    "coverage_ratio", "circular_diameter", "shape_ratio", "convexity_factor", "ovality_index", "shape_roundness",
]
# The six model features left after dropping near-duplicate measurements.
MODEL_FEATURES = ["total_area", "max_length", "min_length", "coverage_ratio", "convexity_factor", "ovality_index"]
POSITIVE_CLASS = "High_Quality"

# Analysis names of the sheet's columns, as used by the classification job.
ANALYSIS_NAMES = {
    "total_area": "Seed_Area",
    "boundary_length": "Seed_Perimeter",
    "max_length": "Long_Axis_Length",
    "min_length": "Short_Axis_Length",
    "seed_eccentricity": "Seed_Eccentricity",
    "convex_boundary_area": "Convex_Hull_Area",
    "coverage_ratio": "Bounding_Box_Extent",
    "circular_diameter": "Equivalent_Diameter",
    "shape_ratio": "Shape_Compactness",
    "convexity_factor": "Shape_Solidity",
    "ovality_index": "Aspect_Ratio",
    "shape_roundness": "Shape_Roundness",
    "class": "Class",
}

CLASSIFICATION_METRICS = ["accuracy", "precision", "recall", "f1", "roc_auc"]

# Header names of the seed imaging spreadsheet and the analysis names they are renamed to.
SHEET_NAMES = {
    "Total Area": "Seed_Area",
    "Boundary Length": "Seed_Perimeter",
    "Max Length": "Long_Axis_Length",
    "Min Length": "Short_Axis_Length",
    "Seed Eccentricity": "Seed_Eccentricity",
    "Convex Boundary Area": "Convex_Hull_Area",
    "Coverage Ratio": "Bounding_Box_Extent",
    "Circular Diameter": "Equivalent_Diameter",
    "Shape Ratio": "Shape_Compactness",
    "Convexity Factor": "Shape_Solidity",
    "Ovality Index": "Aspect_Ratio",
    "Shape Roundness": "Shape_Roundness",
    "Class": "Class",
}
SHEET = "Seeds"
SHEET_TYPES = {h: (StringType() if h == "Class" else DoubleType()) for h in SHEET_NAMES}


def read_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seed sheet of a data folder."""
    return read_table(spark, data_dir, SEEDS)


def binary_label(col: str = "class", positive: str = POSITIVE_CLASS) -> Column:
    """1.0 for the positive class, else 0.0 (null too)."""
    return features.binary_label(col, positive)


def with_label(df: DataFrame) -> DataFrame:
    """Add the binary quality label."""
    return df.withColumn("label", binary_label())


# ---------------------------------------------------------------- steps that take a prepared frame

def standard_scaling_of(df: DataFrame, split: str = "split") -> DataFrame:
    """Standardise the model features with train mean and sample sd, applied to every row."""
    scaler = fit_standard(df.where(F.col(split) == "train"), MODEL_FEATURES)
    return scaler.transform(df).select("sample_id", split, *MODEL_FEATURES)


def logistic_scores_of(df: DataFrame, split: str = "split") -> DataFrame:
    """Fit an unpenalised logistic regression on standardised train rows and score every row."""
    labelled = with_label(df)
    scaler = fit_standard(labelled.where(F.col(split) == "train"), MODEL_FEATURES)
    scaled = scaler.transform(labelled)
    model = logistic_classifier(scaled.where(F.col(split) == "train"), MODEL_FEATURES, "label")
    return score_classifier(model, scaled).select("sample_id", split, "label", "probability", "prediction")


def tree_scores_of(df: DataFrame, split: str = "split") -> DataFrame:
    """Fit a depth-5 Gini tree on train rows and score every row (raw score = positive count in the leaf)."""
    labelled = with_label(df)
    model = tree_classifier(labelled.where(F.col(split) == "train"), MODEL_FEATURES, "label")
    return score_classifier(model, labelled).select("sample_id", split, "label", "raw_score", "probability",
                                                    "prediction")


def classification_report_of(scored: DataFrame, model: str, split: str = "split",
                             score: str = "raw_score") -> DataFrame:
    """``(model, split, metric, value)`` from scored rows with label, prediction and a ranking score."""
    m = classification_metrics(scored, "label", "prediction", [split])
    auc = roc_auc(scored, "label", score, [split]).withColumnRenamed("auc", "roc_auc")
    wide = m.join(auc, split, "full").withColumn("model", F.lit(model))
    return metrics_long(wide, ["model", split], CLASSIFICATION_METRICS)


def workbook_scores_of(workbooks: DataFrame, seed: int = 42) -> DataFrame:
    """Train a quality classifier on the seeds of ``workbooks`` (``workbook_id``, ``content``) and score every seed.

    Measurements are capped over all seeds; about 75% of each class, chosen by a hash of workbook and row, set the scaling
    and the logistic regression.  A seed that lacks one of the model's measurements is neither trained on nor scored.
    """
    checkpoint_root(workbooks.sparkSession)
    names = [ANALYSIS_NAMES[c] for c in MODEL_FEATURES]
    key = ["workbook_id", "seed_number"]
    # written once, so that the workbooks are not decoded again for every pass over the seeds
    seeds = rename_columns(decode_workbooks(workbooks, SHEET, SHEET_TYPES, keep=["workbook_id"], number="seed_number"), SHEET_NAMES).select(*key, "Class", *names).checkpoint()
    rows = stratified_split(cap_outliers(seeds, names), key, "Class", 0.75, seed).withColumn("label", features.binary_label("Class", POSITIVE_CLASS))
    complete = rows.dropna(subset=names)
    # rows in a fixed order, so that sums and thus the model don't depend on the order of workbooks
    train = complete.where("split = 'train'").repartition(F.col("workbook_id")).sortWithinPartitions(*key)
    scores = complete.select(*key, F.lit(None).cast("double").alias("probability"), F.lit(None).cast("double").alias("prediction")).where("false")
    if not train.isEmpty():
        scaler = fit_standard(train, names)
        model = logistic_classifier(scaler.transform(train), names, "label")
        scores = score_classifier(model, scaler.transform(complete)).select(*key, "probability", "prediction")
    return rows.select(*key, "Class", "split").join(scores, key, "left")


# ---------------------------------------------------------------- jobs over a data folder

def ingest_seed_workbooks(spark: SparkSession, folder: str, sheet: str = SHEET) -> DataFrame:
    """The seed sheet of every workbook in ``folder`` as one typed table with analysis names.

    The id column (``Sample ID``) is kept as ``sample_id`` when present.
    """
    types = {"Sample ID": LongType(), **SHEET_TYPES}
    table = workbook_scan(spark, folder, sheet, types)
    return rename_columns(table, {"Sample ID": "sample_id", **SHEET_NAMES})


def seed_workbook_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seeds of all workbooks stored in the table ``seed_workbooks``, one row each, with analysis names.

    Columns are found by their header, wherever they stand; an empty cell is null in its own column.
    """
    return rename_columns(decode_workbooks(read_table(spark, data_dir, "seed_workbooks", ["content"]), SHEET, SHEET_TYPES), SHEET_NAMES)


def seed_workbook_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all seeds in the workbooks of the table ``seed_workbooks``, by a model trained on them."""
    return workbook_scores_of(read_table(spark, data_dir, "seed_workbooks", ["workbook_id", "content"]))


def classify_workbook_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The same for a folder of ``.xlsx`` files, whose names end with the workbook's number."""
    return workbook_scores_of(numbered_files(spark, folder))


def seed_column_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seed sheet with its analysis column names."""
    return rename_columns(read_seeds(spark, data_dir), ANALYSIS_NAMES)


def seed_table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, column count and each column's name and type."""
    return profile.table_overview(read_seeds(spark, data_dir))


def seed_summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, sample sd, min, max and population variance of each measurement."""
    return profile.summary_stats(read_seeds(spark, data_dir), MEASUREMENTS)


def seed_outlier_percentage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles, fences and share of rows outside them per measurement."""
    return profile.outlier_percentage(read_seeds(spark, data_dir), MEASUREMENTS)


def seed_class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage of seeds per class, most frequent first."""
    return profile.category_distribution(read_seeds(spark, data_dir), "class")


def seed_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of measurements and the label."""
    df = with_label(read_seeds(spark, data_dir))
    return profile.correlation_matrix(df, [*MEASUREMENTS, "label"])


def seed_correlated_pairs(spark: SparkSession, data_dir: str, threshold: float = 0.9) -> DataFrame:
    """Measurement pairs with ``|corr| >= threshold``, candidates for dropping."""
    return profile.correlated_pairs(read_seeds(spark, data_dir), MEASUREMENTS, threshold)


def seed_histograms(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Equal-width histogram of every measurement."""
    return profile.histogram(read_seeds(spark, data_dir), MEASUREMENTS, bins)


def seed_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, whisker ends and outlier share of every measurement."""
    return profile.box_stats(read_seeds(spark, data_dir), MEASUREMENTS)


def seed_null_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the seed sheet, in table order."""
    return profile.null_report(read_seeds(spark, data_dir))


def seed_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values of the seed sheet's class column."""
    return profile.distinct_values(read_seeds(spark, data_dir), ["class"])


def seed_outlier_capping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every measurement clamped to its whole-table fences; nulls untouched."""
    return cap_outliers(read_seeds(spark, data_dir), MEASUREMENTS)


def seed_stratified_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Every row plus ``split``, about 75% of each class on the train side, seeds never on both sides."""
    return stratified_split(read_seeds(spark, data_dir), ["sample_id"], "class", 0.75, seed)


def seed_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(sample_id, features, label)`` with the six model features in order."""
    df = read_seeds(spark, data_dir)
    return df.select("sample_id", assemble_features(MODEL_FEATURES).alias("features"), binary_label().alias("label"))


def seed_quality_classification(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """From the raw sheet to train/test metrics of a logistic regression and a decision tree.

    Steps: cap all measurements at whole-table fences, label, stratified 75/25 split, standardise
    the six features on train, fit both models on train, score both sides, evaluate.  AUC ranks
    logistic-regression rows by the raw margin and tree rows by the leaf's positive share.
    """
    raw = read_seeds(spark, data_dir)
    capped = cap_outliers(raw, MEASUREMENTS, fences=iqr_fences(raw, MEASUREMENTS))
    split = stratified_split(with_label(capped), ["sample_id"], "class", 0.75, seed)
    prepared = split.select("sample_id", "label", "split", *MODEL_FEATURES).persist()
    try:
        train = prepared.where(F.col("split") == "train")
        scaler = fit_standard(train, MODEL_FEATURES)
        scaled = scaler.transform(prepared)
        scaled_train = scaled.where(F.col("split") == "train")
        lr = score_classifier(logistic_classifier(scaled_train, MODEL_FEATURES, "label"), scaled)
        dt = score_classifier(tree_classifier(scaled_train, MODEL_FEATURES, "label", seed), scaled)
        # both models are ranked by their raw scores: the margin, and the positive count of the leaf
        report = classification_report_of(lr, "logistic_regression", score="raw_score").unionByName(
            classification_report_of(dt, "decision_tree", score="raw_score")
        )
        return materialize_small(report)
    finally:
        prepared.unpersist()



# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

SEED_COLUMNS = ["sample_id", *MEASUREMENTS, "class"]
_LABELLED = f"SELECT *, CASE WHEN class = '{POSITIVE_CLASS}' THEN 1.0 ELSE 0.0 END AS label FROM {SEEDS}"

SEED_COLUMN_RENAME_SQL = "SELECT " + ", ".join(
    f"{_ref.quote(c)} AS {_ref.quote(ANALYSIS_NAMES.get(c, c))}" for c in SEED_COLUMNS
) + f" FROM {SEEDS}"

SEED_TABLE_OVERVIEW_SQL = f"""
SELECT CAST(ordinal_position AS INT) AS column_position, column_name,
       CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double' WHEN 'VARCHAR' THEN 'string'
                      WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END AS column_type,
       (SELECT count(*) FROM {SEEDS}) AS row_count,
       CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = '{SEEDS}') AS INT) AS column_count
FROM information_schema.columns WHERE table_name = '{SEEDS}'"""

SEED_SUMMARY_STATS_SQL = _ref.summary_stats(SEEDS, MEASUREMENTS)

SEED_OUTLIER_PERCENTAGE_SQL = _ref.outlier_share(SEEDS, MEASUREMENTS)

SEED_CLASS_DISTRIBUTION_SQL = f"""
SELECT class, count(*) * 100.0 / (SELECT count(*) FROM {SEEDS}) AS pct FROM {SEEDS}
GROUP BY class ORDER BY pct DESC, class"""

SEED_CORRELATION_MATRIX_SQL = _ref.correlations(_LABELLED, [*MEASUREMENTS, "label"])

SEED_CORRELATED_PAIRS_SQL = f"""
SELECT * FROM ({_ref.correlations(SEEDS, MEASUREMENTS)}) WHERE col_a < col_b AND abs(corr) >= 0.9"""

SEED_HISTOGRAMS_SQL = _ref.histograms(SEEDS, MEASUREMENTS)

SEED_BOX_STATS_SQL = _ref.box_stats(SEEDS, MEASUREMENTS)

SEED_OUTLIER_CAPPING_SQL = _ref.capped(SEEDS, SEED_COLUMNS, MEASUREMENTS)

SEED_FEATURE_VECTORS_SQL = f"""
SELECT sample_id, [{", ".join(f"CAST({c} AS DOUBLE)" for c in MODEL_FEATURES)}] AS features,
       CASE WHEN class = '{POSITIVE_CLASS}' THEN 1.0 ELSE 0.0 END AS label FROM {SEEDS}"""

SEED_NULL_REPORT_SQL = _ref.null_report(SEEDS, SEED_COLUMNS)

SEED_DISTINCT_VALUES_SQL = f"SELECT DISTINCT 'class' AS \"column\", class AS value FROM {SEEDS}"
