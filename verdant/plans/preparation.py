"""Preparation jobs on the specimen training table and the intake table:
split, profile, levels, encoding, feature packing, signatures, de-duplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from verdant.operators import bins, prepare, profile, split
from verdant.plans.registry import registered_run
from verdant.sources.model_store import BOOSTED
from verdant.sources.tables import MEASUREMENTS, read_table

KEY = "specimen_id"
LABEL = "species"
SEED = 123
FRACTION = 0.75


def specimens(spark: SparkSession, folder: str) -> DataFrame:
    """The labelled training table of a folder."""
    return read_table(spark, folder, "specimens")


def intake(spark: SparkSession, folder: str) -> DataFrame:
    """The new-measurement table of a folder."""
    return read_table(spark, folder, "intake")


def split_train(spark: SparkSession, folder: str) -> DataFrame:
    """The seeded training rows: exactly floor(0.75 n), all columns."""
    return split.split_train(specimens(spark, folder), KEY, FRACTION, SEED)


def split_test(spark: SparkSession, folder: str) -> DataFrame:
    """The exact complement of the training rows."""
    return split.split_test(specimens(spark, folder), KEY, FRACTION, SEED)


def split_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the training and test sides."""
    return split.split_counts(specimens(spark, folder), KEY, FRACTION, SEED)


def split_class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How each class fell into the training and test sides of the unstratified split."""
    return split.split_class_counts(specimens(spark, folder), KEY, LABEL, FRACTION, SEED)


def column_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, missing values and exact quartiles of every column, in table order."""
    return profile.column_summary(specimens(spark, folder))


def column_summary_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """The feature profile of each class (null labels form their own group)."""
    return profile.column_summary_by_class(specimens(spark, folder), LABEL, MEASUREMENTS)


def column_summary_approx(spark: SparkSession, folder: str) -> DataFrame:
    """The feature profile with one-pass approximate quartiles, for very large tables."""
    return profile.column_summary_approx(specimens(spark, folder), MEASUREMENTS)


def class_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Levels of the raw intake field label, exact strings in binary order."""
    return prepare.class_levels_frame(intake(spark, folder), LABEL, base=0)


def class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Inverse-class-size weights n / (K n_c) for the weighted logit."""
    return prepare.class_weights(specimens(spark, folder), LABEL)


def label_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Each specimen's class as its 0-based position among the sorted levels."""
    df = specimens(spark, folder)
    return prepare.label_encode(df, LABEL, base=0).select(KEY, LABEL, "label_code")


def label_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored model's class codes with their level names."""
    codes = (
        read_table(spark, folder, "tree_nodes").select("run_id", "class_code")
        .unionByName(read_table(spark, folder, "coefficients").select("run_id", "class_code"))
        .distinct()
    )
    return prepare.decode_with_levels(codes, read_table(spark, folder, "model_levels"))


def feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """The four measurements as one array (NaN as null) beside the encoded label."""
    return prepare.feature_matrix(specimens(spark, folder), MEASUREMENTS, KEY, LABEL)


def feature_select(spark: SparkSession, folder: str) -> DataFrame:
    """Every column but the label, in table order."""
    return prepare.feature_select(specimens(spark, folder), LABEL, KEY)


def signature_project(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Intake columns selected, ordered and cast by a stored model's input signature."""
    run_id = run_id or registered_run(spark, folder, BOOSTED)[0]
    sig = prepare.read_signature(spark, read_table(spark, folder, "model_info"), run_id)
    return prepare.signature_project(intake(spark, folder), sig, keep=["intake_id"])


def stamp_version(spark: SparkSession, folder: str, version: int = 7) -> DataFrame:
    """Every intake row with a constant model_version appended."""
    return prepare.stamp_version(intake(spark, folder), version)


def intake_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """One row per delivered measurement; repeated deliveries are exact copies."""
    return intake(spark, folder).dropDuplicates(["intake_id"])


def feature_bins(spark: SparkSession, folder: str) -> DataFrame:
    """The candidate split thresholds of each measurement, computed once for reuse."""
    th = bins.feature_thresholds(specimens(spark, folder), MEASUREMENTS)
    return bins.thresholds_frame(spark, th)


# Equivalent SQL (DuckDB, tables registered as views under their names).

_IN_TRAIN = ("row_number() OVER (ORDER BY md5('123:' || CAST(specimen_id AS VARCHAR)), specimen_id) "
             "<= floor(0.75 * count(*) OVER ())")


def _clean(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


SPLIT_TRAIN_SQL = f"SELECT * FROM specimens QUALIFY {_IN_TRAIN}"

SPLIT_TEST_SQL = f"SELECT * FROM specimens QUALIFY NOT ({_IN_TRAIN})"

SPLIT_COUNTS_SQL = """
SELECT true AS is_train, CAST(floor(0.75 * count(*)) AS BIGINT) AS rows FROM specimens
UNION ALL
SELECT false, count(*) - CAST(floor(0.75 * count(*)) AS BIGINT) FROM specimens
"""

SPLIT_CLASS_COUNTS_SQL = f"""
WITH s AS (SELECT species, {_IN_TRAIN} AS is_train FROM specimens)
SELECT species, is_train, count(*) AS rows, count(*) / sum(count(*)) OVER (PARTITION BY is_train) AS share
FROM s GROUP BY species, is_train
"""

_LEVELS = ("SELECT species, CAST(row_number() OVER (ORDER BY species) - 1 AS INTEGER) AS code "
           "FROM (SELECT DISTINCT species FROM specimens WHERE species IS NOT NULL)")

LABEL_ENCODE_SQL = f"""
SELECT s.specimen_id, s.species, l.code AS label_code FROM specimens s LEFT JOIN ({_LEVELS}) l ON s.species = l.species
"""

FEATURE_MATRIX_SQL = f"""
SELECT s.specimen_id,
       [{', '.join(_clean('s.' + f) for f in MEASUREMENTS)}] AS features,
       l.code AS label_code
FROM specimens s LEFT JOIN ({_LEVELS}) l ON s.species = l.species
"""

CLASS_LEVELS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY species) - 1 AS INTEGER) AS code, species AS level
FROM (SELECT DISTINCT species FROM intake WHERE species IS NOT NULL)
"""

CLASS_WEIGHTS_SQL = """
WITH c AS (SELECT species, count(*) AS rows FROM specimens WHERE species IS NOT NULL GROUP BY species)
SELECT species, rows, (SELECT sum(rows) FROM c) / ((SELECT count(*) FROM c) * rows) AS weight FROM c
"""

FEATURE_SELECT_SQL = "SELECT * EXCLUDE (species) FROM specimens"

STAMP_VERSION_SQL = "SELECT *, CAST(7 AS INTEGER) AS model_version FROM intake"

INTAKE_DEDUPE_SQL = "SELECT * FROM intake QUALIFY row_number() OVER (PARTITION BY intake_id ORDER BY intake_id) = 1"

SIGNATURE_PROJECT_SQL = "SELECT intake_id, sepal_length, sepal_width, petal_length, petal_width FROM intake"

_QUANTILES = ("min(v) AS min, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, avg(v) AS mean, "
              "quantile_cont(v, 0.75) AS q3, max(v) AS max")
_NO_STATS = ("CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS q1, CAST(NULL AS DOUBLE) AS median, "
             "CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS q3, CAST(NULL AS DOUBLE) AS max")
_SPECIMEN_COLUMNS = [("specimen_id", "bigint"), ("site_code", "string"), ("collected_at", "timestamp"),
                     ("recorded_at", "timestamp"), ("sepal_length", "double"), ("sepal_width", "double"),
                     ("petal_length", "double"), ("petal_width", "double"), ("species", "string"), ("notes", "string")]


def _summary_select(col: str, typ: str) -> str:
    if typ == "bigint":
        v = f"CAST({col} AS DOUBLE)"
    elif typ == "double":
        v = _clean(col)
    else:
        return (f"SELECT '{col}' AS column, '{typ}' AS type, count(*) AS rows, count(*) - count({col}) AS missing, "
                f"{_NO_STATS} FROM specimens")
    return (f"SELECT '{col}' AS column, '{typ}' AS type, count(*) AS rows, count(*) - count(v) AS missing, {_QUANTILES} "
            f"FROM (SELECT {v} AS v FROM specimens)")


COLUMN_SUMMARY_SQL = "\nUNION ALL\n".join(_summary_select(c, t) for c, t in _SPECIMEN_COLUMNS)

COLUMN_SUMMARY_BY_CLASS_SQL = "\nUNION ALL\n".join(
    f"SELECT species, '{f}' AS column, count(*) AS rows, count(*) - count(v) AS missing, {_QUANTILES} "
    f"FROM (SELECT species, {_clean(f)} AS v FROM specimens) GROUP BY species"
    for f in MEASUREMENTS
)

FEATURE_BINS_SQL = f"""
SELECT feature, threshold, CAST(row_number() OVER (PARTITION BY feature ORDER BY threshold) - 1 AS INTEGER) AS bin
FROM ({' UNION ALL '.join(f"SELECT DISTINCT '{f}' AS feature, {f} AS threshold FROM specimens WHERE {f} IS NOT NULL AND NOT isnan({f})" for f in MEASUREMENTS)})
"""
