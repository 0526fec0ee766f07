"""Run-log and model-registry jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.operators import runs as R
from verdant.session import fresh_folder
from verdant.sources.model_store import BOOSTED
from verdant.sources.tables import VERSIONS_SCHEMA, read_table, table_scan, target_exists
from verdant.sources.tables import view_replace as replace_view

EXPERIMENT = "/shared/specimen-classifier"
MODEL_NAME = "specimen-classifier"


def runs_of(spark: SparkSession, folder: str) -> DataFrame:
    """The run log of a folder."""
    return read_table(spark, folder, "runs")


def versions_of(spark: SparkSession, folder: str) -> DataFrame:
    """The model registry of a folder."""
    return read_table(spark, folder, "versions")


def registered_run(spark: SparkSession, folder: str, kind: str = BOOSTED, name: str = MODEL_NAME, version: int | None = None) -> tuple[str, int]:
    """(run_id, version) of the given or newest registered version of a model. Its stored model must have this kind."""
    info = read_table(spark, folder, "model_info").filter(F.col("kind") == F.lit(kind)).select("run_id")
    best = (
        versions_of(spark, folder)
        .filter((F.col("name") == F.lit(name)) & (F.lit(version is None) | (F.col("version") == F.lit(version or 0))))
        .join(info, "run_id", "left_semi")
        .agg(F.max(F.struct("version", "run_id")).alias("b"))
        .first()["b"]
    )
    if best is None:
        raise ValueError(f"model {name} has no registered {kind} version" + ("" if version is None else f" {version}"))
    return best["run_id"], int(best["version"])


def runs_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """The run log with logging-retry copies removed."""
    return R.runs_dedupe(runs_of(spark, folder))


def run_search(spark: SparkSession, folder: str, experiment: str = EXPERIMENT, metric: str = "accuracy") -> DataFrame:
    """An experiment's runs ranked by a metric, largest first, missing values last."""
    return R.run_search(runs_of(spark, folder), experiment, metric, ascending=False)


def best_run(spark: SparkSession, folder: str, maximize: bool = True) -> DataFrame:
    """Per experiment, the most (or least) accurate run with its model location."""
    return R.best_run(runs_of(spark, folder), "accuracy", maximize)


def best_logit_run(spark: SparkSession, folder: str) -> DataFrame:
    """Per experiment, the logit run with the smallest AIC."""
    return R.best_logit_run(runs_of(spark, folder))


def experiment_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per experiment: runs, failed runs, best accuracy, smallest AIC and time range."""
    return R.experiment_summary(runs_of(spark, folder))


def run_metrics_long(spark: SparkSession, folder: str) -> DataFrame:
    """One row per run and metric, for comparing runs across experiments."""
    return R.run_metrics_long(runs_of(spark, folder))


def run_params_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Each run's hyperparameters as typed columns."""
    return R.run_params_wide(runs_of(spark, folder))


def latest_version(spark: SparkSession, folder: str) -> DataFrame:
    """Every registered model's newest version."""
    return R.latest_version(versions_of(spark, folder))


def version_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Each registered version beside the experiment and metrics of its run."""
    return R.version_runs(versions_of(spark, folder), runs_of(spark, folder))


def orphan_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Registered versions whose run is missing from the run log."""
    return R.orphan_versions(versions_of(spark, folder), runs_of(spark, folder))


def registry_copy(spark: SparkSession, folder: str, workspace: str) -> str:
    """The workspace's registry, begun as a copy of the folder's versions table and never overwritten."""
    target = f"{workspace}/versions"
    if not target_exists(spark, target):
        versions_of(spark, folder).select(*[f.name for f in VERSIONS_SCHEMA.fields]).write.parquet(target)
    return target


def register_model(spark: SparkSession, folder: str, experiment: str = EXPERIMENT, name: str = MODEL_NAME,
                   versions_target: str | None = None) -> DataFrame:
    """Register the experiment's most accurate run as the model's next version.

    Without a target, the job registers into a fresh copy of the folder's
    versions table, so the source tables stay as they are.
    """
    runs = runs_of(spark, folder)
    chosen = R.best_run(runs.filter(F.col("experiment") == F.lit(experiment))).first()
    if versions_target is None:
        versions_target = registry_copy(spark, folder, fresh_folder(spark, "register"))
    versions = table_scan(spark, versions_target)
    run_id = chosen["run_id"] if chosen is not None else None
    path = chosen["model_path"] if chosen is not None else None
    return R.register_model(spark, versions, run_id, name, model_path=path, versions_target=versions_target)


def run_log(spark: SparkSession, folder: str, experiment: str = "/shared/evaluation",
            runs_target: str | None = None) -> DataFrame:
    """Log each stored boosted model as a sweep result into a runs table and return the logged rows.

    The sweep results are the boosted models of ``model_info`` with their
    stored hyperparameters, and the accuracy and location logged for their run.
    """
    info = read_table(spark, folder, "model_info").filter(F.col("kind") == F.lit(BOOSTED))
    logged = R.runs_dedupe(runs_of(spark, folder)).select(
        "run_id", R.metric("accuracy").alias("accuracy"), "model_path"
    )
    results = info.join(logged, "run_id", "left").select(
        "run_id", "created_at", "model_path", "accuracy",
        F.try_element_at("params", F.lit("eta")).alias("eta"),
        F.try_element_at("params", F.lit("max_depth")).alias("max_depth"),
        F.try_element_at("params", F.lit("gamma")).alias("gamma"),
    )
    target = runs_target or f"{fresh_folder(spark, 'runlog')}/runs"
    return R.run_log(results, experiment, target)


def view_replace(spark: SparkSession, folder: str, view: str = "run_log_view") -> DataFrame:
    """Register a view over another frame, then replace it with the runs log and query it."""
    replace_view(versions_of(spark, folder), view)
    replace_view(runs_of(spark, folder), view)
    return spark.sql(f"SELECT * FROM `{view}`")



# Equivalent SQL (DuckDB, tables registered as views under their names).

_RUNS_ONCE = "SELECT * FROM runs QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY run_id) = 1"


def _metric_sql(name: str) -> str:
    return f"CASE WHEN isnan(metrics['{name}']) THEN NULL ELSE metrics['{name}'] END"


RUNS_DEDUPE_SQL = _RUNS_ONCE

VIEW_REPLACE_SQL = "SELECT * FROM runs"

BEST_RUN_SQL = f"""
SELECT experiment, run_id, acc AS accuracy, model_path
FROM (SELECT experiment, run_id, {_metric_sql('accuracy')} AS acc, model_path FROM ({_RUNS_ONCE}))
WHERE acc IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY experiment ORDER BY acc DESC, run_id) = 1
"""

BEST_LOGIT_RUN_SQL = f"""
SELECT experiment, run_id, aic, resss
FROM (SELECT experiment, run_id, {_metric_sql('AIC')} AS aic, {_metric_sql('ResSS')} AS resss FROM ({_RUNS_ONCE}))
WHERE aic IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY experiment ORDER BY aic, run_id) = 1
"""

EXPERIMENT_SUMMARY_SQL = f"""
SELECT experiment, count(*) AS runs, count(*) FILTER (WHERE cardinality(metrics) = 0) AS failed,
       max({_metric_sql('accuracy')}) AS best_accuracy, min({_metric_sql('AIC')}) AS min_aic,
       min(created_at) AS first_run, max(created_at) AS last_run
FROM ({_RUNS_ONCE}) GROUP BY experiment
"""

RUN_METRICS_LONG_SQL = f"""
SELECT run_id, experiment, metric, CASE WHEN isnan(v) THEN NULL ELSE v END AS value
FROM (SELECT run_id, experiment, unnest(map_keys(metrics)) AS metric, unnest(map_values(metrics)) AS v
      FROM ({_RUNS_ONCE}))
"""

RUN_PARAMS_WIDE_SQL = f"""
SELECT run_id, experiment, TRY_CAST(params['eta'] AS DOUBLE) AS eta, TRY_CAST(params['max_depth'] AS INTEGER) AS max_depth,
       TRY_CAST(params['gamma'] AS DOUBLE) AS gamma, params['sample_weighting'] AS sample_weighting
FROM ({_RUNS_ONCE})
"""

RUN_SEARCH_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY value DESC NULLS LAST, run_id) AS INTEGER) AS rank, run_id, value, model_path
FROM (SELECT run_id, {_metric_sql('accuracy')} AS value, model_path FROM ({_RUNS_ONCE})
      WHERE experiment = '{EXPERIMENT}')
"""

LATEST_VERSION_SQL = """
SELECT name, version, run_id, model_path, created_at FROM versions
QUALIFY row_number() OVER (PARTITION BY name ORDER BY version DESC) = 1
"""

VERSION_RUNS_SQL = f"""
SELECT v.name, v.version, v.run_id, r.experiment, r.accuracy, r.aic
FROM versions v LEFT JOIN (SELECT run_id, experiment, {_metric_sql('accuracy')} AS accuracy, {_metric_sql('AIC')} AS aic
                           FROM ({_RUNS_ONCE})) r ON v.run_id = r.run_id
"""

ORPHAN_VERSIONS_SQL = """
SELECT name, version, run_id, created_at FROM versions v
WHERE NOT EXISTS (SELECT 1 FROM runs r WHERE r.run_id = v.run_id)
"""

REGISTER_MODEL_SQL = f"""
SELECT '{MODEL_NAME}' AS name,
       CAST(coalesce((SELECT max(version) FROM versions WHERE name = '{MODEL_NAME}'), 0) + 1 AS INTEGER) AS version,
       run_id
FROM ({BEST_RUN_SQL}) WHERE experiment = '{EXPERIMENT}' AND run_id <> ''
"""
