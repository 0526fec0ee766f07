"""Monitoring jobs over the scored baseline table of a data folder.

Each job takes (spark, folder) where ``folder`` holds the workload's Parquet
tables, and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from verdant.operators import metrics
from verdant.sources.tables import read_table


def baseline_of(spark: SparkSession, folder: str) -> DataFrame:
    """The scored baseline table of a folder."""
    return read_table(spark, folder, "baseline")


def accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy of every scored row with a label, copies included."""
    return metrics.accuracy(baseline_of(spark, folder))


def log_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Mean negative log probability of the true class, copies included."""
    return metrics.log_loss(baseline_of(spark, folder))


def accuracy_by_version(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out accuracy of each model version, a repeated scoring run counted once."""
    return metrics.accuracy_by_version(baseline_of(spark, folder))


def log_loss_by_version(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out log loss of each model version, a repeated scoring run counted once."""
    return metrics.log_loss_by_version(baseline_of(spark, folder))


def confusion_by_version(spark: SparkSession, folder: str) -> DataFrame:
    """How often each true class was predicted as each class, per model version."""
    return metrics.confusion_by_version(baseline_of(spark, folder))


def class_metrics_by_version(spark: SparkSession, folder: str) -> DataFrame:
    """Precision and recall of each class, per model version."""
    return metrics.class_metrics_by_version(baseline_of(spark, folder))


def baseline_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """Drop the copies a repeated scoring run appended."""
    return metrics.dedupe(baseline_of(spark, folder), ["specimen_id", "model_version"])


def baseline_latest_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the newest version present, each specimen once."""
    return metrics.latest_version_rows(baseline_of(spark, folder))


def baseline_prediction_profile(spark: SparkSession, folder: str) -> DataFrame:
    """How often each class is predicted and its mean probability, per model version."""
    return metrics.prediction_profile_by_version(baseline_of(spark, folder))


# Equivalent SQL (DuckDB, tables registered as views under their names): the
# same results stated declaratively, used by the tests.

_DISTINCT_BASELINE = "SELECT DISTINCT * FROM baseline"

ACCURACY_SQL = """
SELECT count(*) AS rows,
       count(*) FILTER (WHERE prediction = label) AS correct,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE prediction = label) / count(*) END AS accuracy
FROM baseline WHERE label IS NOT NULL
"""

_P_TRUE = ("CASE label WHEN 'alpina' THEN alpina WHEN 'glauca' THEN glauca "
           "WHEN 'lutea' THEN lutea WHEN 'maritima' THEN maritima END")

LOG_LOSS_SQL = f"""
SELECT count(*) AS rows, avg(-ln(greatest(p, 1e-16))) AS log_loss
FROM (SELECT {_P_TRUE} AS p FROM baseline) WHERE p IS NOT NULL
"""

ACCURACY_BY_VERSION_SQL = f"""
WITH d AS ({_DISTINCT_BASELINE})
SELECT model_version, count(*) AS rows, count(label) AS labelled,
       count(*) FILTER (WHERE prediction = label) AS correct,
       CASE WHEN count(label) > 0 THEN 100.0 * count(*) FILTER (WHERE prediction = label) / count(label) END AS accuracy
FROM d GROUP BY model_version
"""

LOG_LOSS_BY_VERSION_SQL = f"""
WITH d AS ({_DISTINCT_BASELINE})
SELECT model_version, count(*) AS rows, avg(-ln(greatest(p, 1e-16))) AS log_loss
FROM (SELECT model_version, {_P_TRUE} AS p FROM d) WHERE p IS NOT NULL GROUP BY model_version
"""

CONFUSION_BY_VERSION_SQL = f"""
WITH d AS ({_DISTINCT_BASELINE})
SELECT model_version, label, prediction, count(*) AS rows FROM d WHERE label IS NOT NULL
GROUP BY model_version, label, prediction
"""

CLASS_METRICS_BY_VERSION_SQL = f"""
WITH d AS (SELECT * FROM ({_DISTINCT_BASELINE}) WHERE label IS NOT NULL),
e AS (SELECT model_version, label AS level, 1 AS s, 0 AS p, CASE WHEN label = prediction THEN 1 ELSE 0 END AS c FROM d
      UNION ALL SELECT model_version, prediction, 0, 1, 0 FROM d)
SELECT model_version, level, CAST(sum(s) AS BIGINT) AS support, CAST(sum(p) AS BIGINT) AS predicted,
       CAST(sum(c) AS BIGINT) AS correct,
       CASE WHEN sum(p) > 0 THEN sum(c) / sum(p) END AS precision,
       CASE WHEN sum(s) > 0 THEN sum(c) / sum(s) END AS recall
FROM e WHERE level IS NOT NULL GROUP BY model_version, level
"""

BASELINE_DEDUPE_SQL = _DISTINCT_BASELINE

BASELINE_LATEST_ROWS_SQL = f"""
SELECT * FROM ({_DISTINCT_BASELINE}) WHERE model_version = (SELECT max(model_version) FROM baseline)
"""

BASELINE_PREDICTION_PROFILE_SQL = f"""
WITH d AS ({_DISTINCT_BASELINE})
""" + "\nUNION ALL\n".join(
    f"""SELECT model_version, '{lv}' AS level, count(*) AS rows,
       count(*) FILTER (WHERE prediction = '{lv}') / count(*) AS predicted_share, avg({lv}) AS mean_probability
FROM d GROUP BY model_version"""
    for lv in ["alpina", "glauca", "lutea", "maritima"]
)
