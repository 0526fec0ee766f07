"""The run log and model registry as ordinary append-only tables.

``runs``: run_id, experiment, params map<string,string>, metrics map<string,double>,
model_path, created_at. ``versions``: name, version, run_id, model_path, created_at.
A logging retry may append a run twice as an exact copy; choices below are
taken with order-insensitive aggregates (min/max of a struct), so copies never
change a result and a popular experiment is combined map-side, not in one task.
"""

from __future__ import annotations

import datetime as _dt
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verdant.functions.ranking import global_position
from verdant.session import settle
from verdant.sources.tables import RUNS_SCHEMA, VERSIONS_SCHEMA, claim_file, local_rows, table_append, table_append_shared, table_folder, target_exists


def metric(name: str):
    """A run's metric, null when absent or NaN."""
    v = F.try_element_at(F.col("metrics"), F.lit(name))
    return F.when(~F.isnan(v), v)


def param(name: str):
    """A run's hyperparameter text, null when absent."""
    return F.try_element_at(F.col("params"), F.lit(name))


def runs_dedupe(runs: DataFrame) -> DataFrame:
    """One row per run_id; rows equal in run_id are identical copies."""
    return runs.dropDuplicates(["run_id"])


def run_search(runs: DataFrame, experiment: str, metric_name: str = "accuracy",
               ascending: bool = False) -> DataFrame:
    """An experiment's runs in metric order (missing values last, ties by run_id), ranked from 1.

    The ranking is a range-partitioned sort: the rank of a row is the number of
    rows in earlier sort partitions plus its position inside its own, so no
    single task ever sees the whole experiment.
    """
    rows = runs_dedupe(runs.filter(F.col("experiment") == F.lit(experiment))).select(
        "run_id", metric(metric_name).alias("value"), "model_path"
    )
    order = [F.col("value").asc_nulls_last() if ascending else F.col("value").desc_nulls_last(), F.col("run_id").asc()]
    ranked = global_position(rows, order, "rank")
    return ranked.select(F.col("rank").cast("int").alias("rank"), "run_id", "value", "model_path")


def best_run(runs: DataFrame, metric_name: str = "accuracy", maximize: bool = True) -> DataFrame:
    """Per experiment: the run with the best non-NaN metric, ties to the smallest run_id."""
    v = metric(metric_name)
    score = -v if maximize else v
    best = (
        runs.filter(v.isNotNull())
        .groupBy("experiment")
        .agg(F.min(F.struct(score.alias("s"), F.col("run_id"), v.alias("v"), F.col("model_path"))).alias("b"))
    )
    return best.select("experiment", F.col("b.run_id").alias("run_id"), F.col("b.v").alias(metric_name),
                       F.col("b.model_path").alias("model_path"))


def best_logit_run(runs: DataFrame) -> DataFrame:
    """Per experiment: the run with the smallest AIC, ties to the smallest run_id, with its ResSS."""
    aic = metric("AIC")
    best = (
        runs.filter(aic.isNotNull())
        .groupBy("experiment")
        .agg(F.min(F.struct(aic.alias("aic"), F.col("run_id"), metric("ResSS").alias("resss"))).alias("b"))
    )
    return best.select("experiment", "b.run_id", "b.aic", "b.resss")


def experiment_summary(runs: DataFrame) -> DataFrame:
    """Per experiment: distinct runs, failed runs (empty metrics), best accuracy, smallest AIC, time range."""
    return runs.groupBy("experiment").agg(
        F.count_distinct("run_id").alias("runs"),
        F.count_distinct(F.when(F.size("metrics") == 0, F.col("run_id"))).alias("failed"),
        F.max(metric("accuracy")).alias("best_accuracy"),
        F.min(metric("AIC")).alias("min_aic"),
        F.min("created_at").alias("first_run"),
        F.max("created_at").alias("last_run"),
    )


def run_metrics_long(runs: DataFrame) -> DataFrame:
    """One row per run and metric key; NaN values become null."""
    return runs_dedupe(runs).select("run_id", "experiment", F.explode("metrics").alias("metric", "value")).select(
        "run_id", "experiment", "metric", F.when(~F.isnan("value"), F.col("value")).alias("value")
    )


def run_params_wide(runs: DataFrame) -> DataFrame:
    """Hyperparameters as typed columns; absent or unparsable text gives null."""
    return runs_dedupe(runs).select(
        "run_id",
        "experiment",
        F.expr("try_cast(try_element_at(params, 'eta') as double)").alias("eta"),
        F.expr("try_cast(try_element_at(params, 'max_depth') as int)").alias("max_depth"),
        F.expr("try_cast(try_element_at(params, 'gamma') as double)").alias("gamma"),
        param("sample_weighting").alias("sample_weighting"),
    )


def latest_version(versions: DataFrame, name: str | None = None) -> DataFrame:
    """Per model name: the largest version number and that version's row."""
    rows = versions if name is None else versions.filter(F.col("name") == F.lit(name))
    best = rows.groupBy("name").agg(
        F.max(F.struct("version", "run_id", "model_path", "created_at")).alias("b")
    )
    return best.select("name", "b.version", "b.run_id", "b.model_path", "b.created_at")


def version_runs(versions: DataFrame, runs: DataFrame) -> DataFrame:
    """Each registered version beside the experiment and metrics of its run (null when missing)."""
    r = runs_dedupe(runs).select("run_id", "experiment", metric("accuracy").alias("accuracy"), metric("AIC").alias("aic"))
    return versions.select("name", "version", "run_id").join(r, "run_id", "left").select(
        "name", "version", "run_id", "experiment", "accuracy", "aic"
    )


def orphan_versions(versions: DataFrame, runs: DataFrame) -> DataFrame:
    """Versions whose run_id is missing from the run log."""
    return versions.join(runs.select("run_id"), "run_id", "left_anti").select("name", "version", "run_id", "created_at")


def next_version(versions: DataFrame, name: str) -> int:
    """One more than the largest version of a model name (1 for a new name); a single scalar."""
    top = versions.filter(F.col("name") == F.lit(name)).agg(F.max("version")).first()[0]
    return 1 if top is None else int(top) + 1


def register_model(spark, versions: DataFrame, run_id: str | None, name: str, model_path: str | None = None,
                   versions_target: str | None = None) -> DataFrame:
    """Give a run's model the next version of a named model and append it to the registry.

    The version is computed (one scalar) before anything is written, so the
    returned row does not change when the registry grows. It is then claimed by a file
    in the registry's folder: of several registrations at the same time, each gets a number of its
    own, and one that fails after its claim leaves a gap. An empty run id
    registers nothing and returns no row.
    """
    schema = T.StructType([T.StructField("name", T.StringType()), T.StructField("version", T.IntegerType()),
                           T.StructField("run_id", T.StringType())])
    if not run_id:
        return spark.createDataFrame([], schema)
    version = next_version(versions, name)
    if versions_target:
        if not target_exists(spark, versions_target):
            table_append(spark.createDataFrame([], VERSIONS_SCHEMA), versions_target)
        claims = f"{table_folder(spark, versions_target)}/_claims/{quote(name, safe='')}"
        while not claim_file(spark, f"{claims}/{version}"):
            version += 1
    created = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    row = spark.createDataFrame(
        [(name, version, run_id, model_path or f"models/{name}/{version}", created)], VERSIONS_SCHEMA
    )
    if versions_target:
        table_append_shared(row, versions_target)
    return spark.createDataFrame([(name, version, run_id)], schema)


def run_rows(spark, records: list[dict]) -> DataFrame:
    """Build run-log rows (one per record) in the runs schema."""
    rows = [
        (
            r["run_id"],
            r["experiment"],
            {k: str(v) for k, v in r.get("params", {}).items()},
            {k: float(v) for k, v in r.get("metrics", {}).items()},
            r.get("model_path"),
            r.get("created_at") or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None),
        )
        for r in records
    ]
    return local_rows(spark, rows, RUNS_SCHEMA)


def run_log(results: DataFrame, experiment: str, target: str) -> DataFrame:
    """Append one run per sweep result to the runs table; returns the appended rows.

    ``results`` holds run_id, created_at, model_path, eta, max_depth, gamma
    (as stored text) and accuracy; a missing or NaN accuracy logs an empty
    metrics map, as a failed run does.
    """
    acc = F.col("accuracy")
    rows = results.select(
        "run_id",
        F.lit(experiment).alias("experiment"),
        F.create_map(F.lit("eta"), F.col("eta").cast("string"), F.lit("max_depth"), F.col("max_depth").cast("string"),
                     F.lit("gamma"), F.col("gamma").cast("string")).alias("params"),
        F.when(acc.isNotNull() & ~F.isnan(acc), F.create_map(F.lit("accuracy"), acc.cast("double")))
        .otherwise(F.create_map().cast("map<string,double>")).alias("metrics"),
        "model_path",
        "created_at",
    )
    rows = settle(rows)
    table_append(rows, target)
    return rows
