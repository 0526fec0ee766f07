"""Training jobs: boosted trees and multinomial logits on the specimen table,
with the exact seeded split, model storage, run logging and registration."""

from __future__ import annotations

import datetime as _dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verdant.functions.columns import clean_label
from verdant.functions.trees import Node
from verdant.operators import prepare, split
from verdant.operators.bins import feature_thresholds
from verdant.operators.boost import BoostModel, BoostParams, boost_fit, boost_fits, boost_rows
from verdant.operators.logit import LogitFit, fit_logit
from verdant.operators.runs import register_model, run_rows
from verdant.operators.scoring import score
from verdant.plans.registry import EXPERIMENT, MODEL_NAME, registry_copy
from verdant.session import fresh_folder
from verdant.sources.model_store import BOOSTED, LOGIT, StoredModel, append_model, model_save
from verdant.sources.tables import MEASUREMENTS, read_table, table_append, table_scan, target_exists

KEY = "specimen_id"
LABEL = "species"
SEED = 123
FRACTION = 0.75

# The three boosting settings a sweep compares: (eta, max_depth, gamma).
SWEEP_TRIALS = [(0.001, 5, 3.0), (0.01, 10, 3.0), (0.0001, 15, 3.0)]

NODES_DDL = ("round int, class_code int, node_id bigint, feature string, threshold double, "
             "missing_left boolean, leaf_value double, gain double, cover double")


def _specimens(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "specimens")


def split_frames(df: DataFrame, key: str = KEY, label: str = LABEL):
    """Levels of the whole table, the cut, and the labelled rows flagged train/test."""
    levels = prepare.class_levels(df, label)
    cut = split.find_cut(df, key, FRACTION, SEED)
    rows = boost_rows(df, label, levels, test=~cut.is_train())
    return levels, cut, rows


@dataclass
class Prepared:
    """What every fit on one table shares: levels, the split, labelled rows and candidate thresholds."""

    levels: list
    rows: DataFrame
    thresholds: dict
    cut: split.SplitCut


def prepare_fit(df: DataFrame, max_bins: int | None = None) -> Prepared:
    """Compute the levels, the seeded split and the feature thresholds once for a table.

    Thresholds come from the fit rows alone: each distinct value, or quantile edges for
    features with more than ``max_bins`` of them. Set it for continuous features.
    """
    levels, cut, rows = split_frames(df)
    thresholds = feature_thresholds(rows.filter(~F.col("_test")), MEASUREMENTS, max_bins)
    return Prepared(levels, rows, thresholds, cut)


def boosted_model(df: DataFrame | Prepared, params: BoostParams, patience: int | None = None, on_round=None,
                  start: BoostModel | None = None) -> BoostModel:
    """Fit boosted trees on a table (or prepared rows); test rows only feed early stopping."""
    prep = df if isinstance(df, Prepared) else prepare_fit(df)
    rows = prep.rows if patience is not None else prep.rows.filter(~F.col("_test"))
    return boost_fit(rows, KEY, MEASUREMENTS, prep.levels, params, patience=patience, on_round=on_round,
                     start=start, thresholds=prep.thresholds)


def nodes_frame(spark: SparkSession, model: BoostModel, rounds: int | None = None) -> DataFrame:
    """A fitted ensemble's node rows as a DataFrame."""
    return spark.createDataFrame(model.node_rows(rounds), NODES_DDL)


def boost_fit_job(spark: SparkSession, folder: str, rounds: int = 5) -> DataFrame:
    """Trees of a 5-round fit (eta 0.3, depth 5, gamma 3, subsample 0.75) on the training split."""
    params = BoostParams(eta=0.3, max_depth=5, gamma=3.0, subsample=0.75, rounds=rounds, seed=SEED)
    model = boosted_model(_specimens(spark, folder), params)
    return nodes_frame(spark, model)


def early_stop_history(spark: SparkSession, model: BoostModel) -> DataFrame:
    """Per-round train and test log loss, the best round marked."""
    rows = [(r, tr, te, r == model.best_round) for r, tr, te in model.history]
    return spark.createDataFrame(rows, "round int, train_log_loss double, test_log_loss double, best boolean")


def boost_early_stop_job(spark: SparkSession, folder: str, max_rounds: int = 10000, patience: int = 10) -> DataFrame:
    """Per-round train and test log loss of an early-stopped fit (eta 0.3, depth 5, gamma 3)."""
    params = BoostParams(eta=0.3, max_depth=5, gamma=3.0, subsample=0.75, rounds=max_rounds, seed=SEED)
    model = boosted_model(_specimens(spark, folder), params, patience=patience)
    return early_stop_history(spark, model)


def kept_rounds(model: BoostModel) -> BoostModel:
    """The model up to its best round."""
    return model.truncated((model.best_round or 0) + 1)


def held_out_accuracy(prep: Prepared, stored: StoredModel) -> float | None:
    """100 x share of labelled test rows whose most probable class is the label; a row without a prediction is wrong."""
    scored = score(stored, prep.rows.filter(F.col("_test")), [KEY, LABEL])
    r = scored.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("prediction") == F.col(LABEL)).alias("c")).first()
    return None if not r["n"] else 100.0 * r["c"] / r["n"]


def as_stored(model: BoostModel, run_id: str, name: str = MODEL_NAME) -> StoredModel:
    """A fitted ensemble as a stored model with its signature and hyperparameters."""
    sig = prepare.Signature(tuple((f, "double") for f in model.features),
                            tuple((str(v), "double") for v in model.levels))
    p = model.params
    return StoredModel(
        run_id=run_id, kind=BOOSTED, model_name=name,
        created_at=_dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None), signature=sig,
        levels=list(model.levels), level_codes=list(range(len(model.levels))),
        params={"eta": p.eta, "max_depth": p.max_depth, "gamma": p.gamma, "subsample": p.subsample,
                "colsample_bytree": p.colsample, "rounds": 1 + max((r for r, _ in model.trees), default=-1),
                "num_class": len(model.levels)},
        trees=dict(model.trees),
    )


def boost_sweep(spark: SparkSession, df: DataFrame, trials=SWEEP_TRIALS, max_rounds: int = 10000,
                patience: int = 10, subsample: float = 0.75) -> list[dict]:
    """Fit and score each setting on the same split; returns one result per trial.

    All settings are fitted in shared passes over one split.
    """
    prep = prepare_fit(df)
    params = [BoostParams(eta=eta, max_depth=depth, gamma=gamma, subsample=subsample, rounds=max_rounds, seed=SEED) for eta, depth, gamma in trials]
    models = boost_fits(prep.rows, KEY, MEASUREMENTS, prep.levels, params, patience=patience, thresholds=prep.thresholds)
    out = []
    for (eta, depth, gamma), model in zip(trials, models, strict=True):
        kept = kept_rounds(model)
        best = model.best_round if model.best_round is not None else 0
        loss = next((te for r, tr, te in model.history if r == best), None)
        out.append({"eta": eta, "max_depth": depth, "gamma": gamma, "best_round": best, "test_log_loss": loss,
                    "accuracy": held_out_accuracy(prep, as_stored(kept, "trial")), "model": kept})
    order = sorted(range(len(out)), key=lambda i: (-(out[i]["accuracy"] or -1.0), i))
    for rank, i in enumerate(order, 1):
        out[i]["rank"] = rank
    return out


def boost_sweep_job(spark: SparkSession, folder: str) -> DataFrame:
    """The three listed boosting settings fitted and ranked by held-out accuracy."""
    res = boost_sweep(spark, _specimens(spark, folder))
    rows = [(r["eta"], r["max_depth"], r["gamma"], r["best_round"], r["test_log_loss"], r["accuracy"], r["rank"])
            for r in res]
    return spark.createDataFrame(rows, "eta double, max_depth int, gamma double, best_round int, "
                                       "test_log_loss double, accuracy double, rank int")


def boosted_training_run(spark: SparkSession, folder: str, experiment: str = EXPERIMENT,
                         workspace: str | None = None, trials=SWEEP_TRIALS, max_rounds: int = 10000) -> DataFrame:
    """Train each setting with early stopping, store each kept model, log one run per setting
    and mark the most accurate. Per-round losses and trees are kept under the workspace, so
    a rerun with the same workspace resumes each fit from its last completed round."""
    df = _specimens(spark, folder)
    workspace = workspace or fresh_folder(spark, "boosted-training")
    prep = prepare_fit(df)  # the split fails on a null or repeated specimen_id
    results = []
    for eta, depth, gamma in trials:
        params = BoostParams(eta=eta, max_depth=depth, gamma=gamma, subsample=0.75, rounds=max_rounds, seed=SEED)
        state = f"{workspace}/state/eta_{eta}_depth_{depth}_gamma_{gamma}"
        start = _load_state(spark, state, params)
        model = boosted_model(prep, params, patience=10, on_round=lambda m, r, s=state: _save_state(spark, m, r, s),
                              start=start)
        kept = kept_rounds(model)
        run_id = uuid.uuid4().hex
        stored = as_stored(kept, run_id)
        path = f"{workspace}/models/{run_id}"
        model_save(spark, stored, path)
        append_model(spark, stored, f"{workspace}/model_tables")
        acc = held_out_accuracy(prep, stored)
        results.append((eta, depth, gamma, run_id, model.best_round or 0, acc, path))
    best = min(results, key=lambda r: (-(r[5] if r[5] is not None else -1.0), r[3]))
    runs = run_rows(spark, [
        {"run_id": r[3], "experiment": experiment, "params": {"eta": r[0], "max_depth": r[1], "gamma": r[2]},
         "metrics": {"accuracy": r[5]} if r[5] is not None else {}, "model_path": r[6]}
        for r in results
    ])
    table_append(runs, f"{workspace}/runs")
    rows = [(r[0], r[1], r[2], r[3], r[4], r[5], r[3] == best[3]) for r in results]
    return spark.createDataFrame(rows, "eta double, max_depth int, gamma double, run_id string, best_round int, "
                                       "accuracy double, chosen boolean")


def _save_state(spark: SparkSession, model: BoostModel, rnd: int, state: str) -> None:
    """Append one completed round (its trees and losses) under the state folder."""
    rows = [r for r in model.node_rows() if r[0] == rnd]
    spark.createDataFrame(rows, NODES_DDL).write.mode("overwrite").parquet(f"{state}/nodes/r{rnd:06d}")
    hist = [h for h in model.history if h[0] == rnd]
    spark.createDataFrame(hist or [(rnd, None, None)], "round int, train double, test double").write.mode(
        "overwrite").parquet(f"{state}/losses/r{rnd:06d}")


def _load_state(spark: SparkSession, state: str, params: BoostParams) -> BoostModel | None:
    if not target_exists(spark, f"{state}/losses"):
        return None
    losses = spark.read.option("recursiveFileLookup", "true").parquet(f"{state}/losses").collect()
    done = sorted(r["round"] for r in losses)
    complete = 0
    while complete < len(done) and done[complete] == complete:
        complete += 1
    if complete == 0:
        return None
    trees: dict = {}
    nodes = spark.read.option("recursiveFileLookup", "true").parquet(f"{state}/nodes")
    for r in nodes.filter(F.col("round") < complete).collect():
        trees.setdefault((r["round"], r["class_code"]), {})[r["node_id"]] = Node(
            r["node_id"], r["feature"], r["threshold"], r["missing_left"], r["leaf_value"], r["gain"], r["cover"])
    model = BoostModel(list(MEASUREMENTS), [], params, trees,
                       sorted((r["round"], r["train"], r["test"]) for r in losses if r["round"] < complete))
    return model


# -- logits -----------------------------------------------------------------------

def logit_fit_rows(df: DataFrame):
    """The sorted class levels and the seeded training rows of a table."""
    levels = prepare.class_levels(df, LABEL)
    cut = split.find_cut(df, KEY, FRACTION, SEED)
    return levels, df.filter(cut.is_train())


def _coef_frame(spark: SparkSession, fit, extra: dict | None = None) -> DataFrame:
    rows = fit.rows_out()
    if extra:
        return spark.createDataFrame([r + tuple(extra.values()) for r in rows],
                                     "class_code int, term string, estimate double, "
                                     + ", ".join(f"{k} double" for k in extra))
    return spark.createDataFrame(rows, "class_code int, term string, estimate double")


def logit_as_stored(fit: LogitFit, levels: list, run_id: str, name: str, params: dict) -> StoredModel:
    """A logit fitted on the measurements as a stored model with its signature."""
    sig = prepare.Signature(tuple((f, "double") for f in MEASUREMENTS), tuple((str(v), "double") for v in levels))
    return StoredModel(run_id=run_id, kind=LOGIT, model_name=name, created_at=_dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None), signature=sig,
                       levels=list(levels), level_codes=list(range(1, len(levels) + 1)), params=params, coefficients=dict(fit.coefficients))


def logit_fit_job(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficients of the unweighted multinomial logit fitted on the training split."""
    levels, train = logit_fit_rows(_specimens(spark, folder))
    return _coef_frame(spark, fit_logit(train, LABEL, MEASUREMENTS, levels, base=1))


def logit_fit_weighted_job(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficients of the class-weighted multinomial logit fitted on the training split."""
    levels, train = logit_fit_rows(_specimens(spark, folder))
    fit = fit_logit(train, LABEL, MEASUREMENTS, levels, base=1, weighting="inverse_number_of_samples")
    return _coef_frame(spark, fit)


def logit_training_run(spark: SparkSession, folder: str, experiment: str = EXPERIMENT, name: str = MODEL_NAME,
                       workspace: str | None = None) -> DataFrame:
    """Fit the unweighted logit, store it, log a run with AIC and ResSS and register it."""
    df = _specimens(spark, folder)
    levels, train = logit_fit_rows(df)  # the split fails on a null or repeated specimen_id
    fit = fit_logit(train, LABEL, MEASUREMENTS, levels, base=1)
    workspace = workspace or fresh_folder(spark, "logit-training")
    run_id = uuid.uuid4().hex
    stored = logit_as_stored(fit, levels, run_id, name, {"sample_weighting": "none", "baseline_class": str(levels[-1])})
    path = f"{workspace}/models/{run_id}"
    model_save(spark, stored, path)
    append_model(spark, stored, f"{workspace}/model_tables")
    table_append(run_rows(spark, [{"run_id": run_id, "experiment": experiment,
                                   "params": {"sample_weighting": "none"},
                                   "metrics": {"ResSS": fit.resss, "AIC": fit.aic}, "model_path": path}]),
                 f"{workspace}/runs")
    versions_target = registry_copy(spark, folder, workspace)
    register_model(spark, spark.read.parquet(versions_target), run_id, name, model_path=path,
                   versions_target=versions_target)
    return _coef_frame(spark, fit, {"aic": fit.aic, "resss": fit.resss})


def labelled_table(spark: SparkSession, table: str, label: str, key: str, features: list[str] | None = None) -> tuple[DataFrame, list[str]]:
    """Key, label and numeric features of a table, each key once, and the features' names.

    ``table`` is a catalog name or a path; ``features`` are all columns but label and key unless given.
    Text labels are put in lower case without surrounding white space.
    """
    rows = table_scan(spark, table)
    features = features or [c for c in rows.columns if c not in (label, key)]
    if missing := {label, key, *features} - set(rows.columns):
        raise ValueError(f"{table} has no column {sorted(missing)}")
    if wrong := [f for f in features if not isinstance(rows.schema[f].dataType, T.NumericType)]:
        raise ValueError(f"features must be numeric: {wrong}")
    own = clean_label(label) if isinstance(rows.schema[label].dataType, T.StringType) else F.col(label)
    return rows.dropDuplicates([key]).select(key, own.alias(label), *features), features


def train_logit(spark: SparkSession, table: str, label: str, key: str, features: list[str] | None = None, experiment: str = EXPERIMENT,
                name: str = MODEL_NAME, workspace: str | None = None) -> DataFrame:
    """Fit a multinomial logit on any table, store it and log the run.

    ``table`` is a catalog name or a path; ``features`` are all columns but label and key
    unless given, and must be numeric. Rows with the same key count once. Text labels are
    compared in lower case without surrounding white space. Returns one row per class and term:
    level, estimate, and the fit's log_lik and converged, false where no finite optimum was reached.
    """
    rows, features = labelled_table(spark, table, label, key, features)
    levels = prepare.class_levels(rows, label)
    cut = split.find_cut(rows, key, FRACTION, SEED)  # fails on a null key
    fit = fit_logit(rows.filter(cut.is_train()), label, features, levels, base=1)
    workspace, run_id = workspace or fresh_folder(spark, "logit-training"), uuid.uuid4().hex
    stored = StoredModel(run_id=run_id, kind=LOGIT, model_name=name, created_at=_dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None),
                         signature=prepare.Signature.of_frame(rows, features, levels), levels=list(levels), level_codes=list(range(1, len(levels) + 1)),
                         params={"table": table, "label": label, "converged": fit.converged}, coefficients=dict(fit.coefficients))
    model_save(spark, stored, f"{workspace}/models/{run_id}")
    append_model(spark, stored, f"{workspace}/model_tables")
    table_append(run_rows(spark, [{"run_id": run_id, "experiment": experiment, "params": stored.params, "metrics": {"ResSS": fit.resss, "AIC": fit.aic},
                                   "model_path": f"{workspace}/models/{run_id}"}]), f"{workspace}/runs")
    out = [(code, str(levels[code - 1]), term, value, fit.log_lik, fit.converged) for (code, term), value in sorted(fit.coefficients.items())]
    return spark.createDataFrame(out, "class_code int, level string, term string, estimate double, log_lik double, converged boolean")


def own_table_training_run(spark: SparkSession, folder: str) -> DataFrame:
    """A logit trained on the field-labelled intake measurements, and whether its fit converged."""
    return train_logit(spark, f"{folder.rstrip('/')}/intake.parquet", "species", "intake_id", MEASUREMENTS)


def boost_fit_deep(spark: SparkSession, folder: str, max_rounds: int = 10000, patience: int = 10) -> DataFrame:
    """Trees up to depth 10, fitted until the test loss stops improving and kept up to the best round."""
    params = BoostParams(eta=0.3, max_depth=10, gamma=3.0, subsample=0.75, rounds=max_rounds, seed=SEED)
    return nodes_frame(spark, kept_rounds(boosted_model(_specimens(spark, folder), params, patience=patience)))
