"""Scoring and evaluation jobs with stored models, and the monitoring-baseline workflows.

Stored models are read from the folder's shared model tables (tree_nodes,
coefficients, model_levels, model_info). Unless a run is named, a job uses
the newest registered version of the model whose stored kind fits the job.
Jobs that write (baseline appends, registry updates, scored tables) write
under a fresh folder of the session workspace unless given a target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.functions.columns import argmax_level, clean_label, neg_log, true_class_probability
from verdant.operators import ensembles, logit, prepare, split
from verdant.operators.runs import metric, register_model
from verdant.operators.scoring import log_odds, score
from verdant.plans.registry import EXPERIMENT, MODEL_NAME, registered_run, registry_copy
from verdant.session import fresh_folder, settle
from verdant.sources.model_store import BOOSTED, LOGIT, ModelTables, StoredModel, load_model, model_save
from verdant.sources.tables import MEASUREMENTS, read_table, table_append, table_scan, target_exists

KEY = "specimen_id"
LABEL = "species"
SEED = 123
FRACTION = 0.75
LEVELS = ["alpina", "glauca", "lutea", "maritima"]


def _model(spark: SparkSession, folder: str, kind: str, run_id: str | None = None) -> StoredModel:
    """A stored model for scoring; null cells in its node rows follow the rules of ``functions.trees``."""
    run_id = run_id or registered_run(spark, folder, kind)[0]
    return load_model(ModelTables.from_folder(spark, folder), run_id, validate=False)


def _specimens(spark, folder):
    return read_table(spark, folder, "specimens")


def _test_rows(df: DataFrame) -> DataFrame:
    return split.split_test(df, KEY, FRACTION, SEED)


def enabled(monitoring: str | None) -> bool:
    """Whether a monitoring mode switches baseline appends on (case-insensitive 'enabled')."""
    return (monitoring or "").lower() == "enabled"


# -- per-specimen scores ------------------------------------------------------------

def boost_predict(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """One probability column per level for every specimen."""
    return score(_model(spark, folder, BOOSTED, run_id), _specimens(spark, folder), [KEY], with_prediction=False)


def boost_score_table(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Class probabilities and the predicted class of every specimen under a stored boosted model."""
    return score(_model(spark, folder, BOOSTED, run_id), _specimens(spark, folder), [KEY])


def logit_predict(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Log-odds of each non-baseline level against the baseline level."""
    return log_odds(_model(spark, folder, LOGIT, run_id), _specimens(spark, folder), [KEY])


def logit_score_table(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Class probabilities and the predicted class of every specimen under a stored logit."""
    return score(_model(spark, folder, LOGIT, run_id), _specimens(spark, folder), [KEY])


def argmax_class(spark: SparkSession, folder: str) -> DataFrame:
    """Most probable level from four per-level score columns of the intake rows.

    The four measurement columns stand in for the scores of the four levels,
    in level order; missing scores are skipped and the earliest level wins ties.
    """
    scores = [F.col(c) for c in MEASUREMENTS]
    return read_table(spark, folder, "intake").select("intake_id", argmax_level(scores, LEVELS).alias("prediction"))


# -- fit statistics of stored logits --------------------------------------------------

def _logit_rows(spark, folder, run_id):
    m = _model(spark, folder, LOGIT, run_id)
    rows = logit.prepare_rows(_specimens(spark, folder), LABEL, m.features, m.levels)
    return m, rows


def logit_aic(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Log-likelihood and AIC of a stored logit over the complete labelled specimens."""
    m, rows = _logit_rows(spark, folder, run_id)
    r = logit.logit_metrics(rows, m.coefficients, m.level_codes, m.features)
    k, p = len(m.levels), len(m.features)
    aic = None if r["ll"] is None else -2.0 * r["ll"] + 2.0 * (k - 1) * (p + 1)
    return spark.createDataFrame([(r["n"], r["ll"], aic)], "rows bigint, log_lik double, aic double")


def logit_resss(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Working residual sum of squares, sum of 1/p_true - 1, of a stored logit."""
    m, rows = _logit_rows(spark, folder, run_id)
    r = logit.logit_metrics(rows, m.coefficients, m.level_codes, m.features)
    return spark.createDataFrame([(r["n"], r["rss"])], "rows bigint, resss double")


# -- held-out metrics ---------------------------------------------------------------

def _held_out(model: StoredModel, test: DataFrame) -> DataFrame:
    names = [str(v) for v in model.levels]
    scored = score(model, test.filter(F.col(LABEL).isNotNull()), [KEY, LABEL])
    p_true = true_class_probability(F.col(LABEL), [F.col(n) for n in names], names)
    return scored.select(LABEL, "prediction", p_true.alias("_p"))


def boost_test_metrics(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """rows, accuracy and log loss of a stored boosted model on the labelled test split."""
    m = _model(spark, folder, BOOSTED, run_id)
    s = _held_out(m, _test_rows(_specimens(spark, folder)))
    return s.agg(
        F.count(F.lit(1)).alias("rows"),
        (F.lit(100.0) * F.avg((F.col("prediction") == F.col(LABEL)).cast("double"))).alias("accuracy"),
        F.avg(neg_log(F.col("_p"))).alias("log_loss"),
    )


def logit_test_metrics(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """As boost_test_metrics; rows with a missing feature have no prediction and are left out."""
    m = _model(spark, folder, LOGIT, run_id)
    s = _held_out(m, _test_rows(_specimens(spark, folder)))
    ok = F.col("prediction").isNotNull()
    return s.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(ok).alias("scored"),
        (F.lit(100.0) * F.avg(F.when(ok, (F.col("prediction") == F.col(LABEL)).cast("double")))).alias("accuracy"),
        F.avg(F.when(ok, neg_log(F.col("_p")))).alias("log_loss"),
    )


# -- baseline appends ---------------------------------------------------------------

def score_for_baseline(model: StoredModel, rows: DataFrame, version: int) -> DataFrame:
    """key, one probability column per level, prediction, label and model_version; no features."""
    scored = score(model, rows, [KEY], extra=[F.col(LABEL).alias("label")])
    names = [str(v) for v in model.levels]
    return scored.select(KEY, *names, "prediction", "label", F.lit(int(version)).alias("model_version"))


def baseline_append(model: StoredModel, test: DataFrame, version: int, target: str,
                    monitoring: str = "enabled") -> DataFrame | None:
    """Score the test rows, stamp the version and append them when monitoring is enabled; returns these rows."""
    if not enabled(monitoring):
        return None
    rows = settle(score_for_baseline(model, test, version))
    table_append(rows, target)
    return rows


def empty_baseline(spark, model: StoredModel) -> DataFrame:
    """No rows, with the columns that ``score_for_baseline`` gives for this model."""
    names = [str(v) for v in model.levels]
    ddl = f"{KEY} bigint, " + ", ".join(f"`{n}` double" for n in names) + ", prediction string, label string, model_version int"
    return spark.createDataFrame([], ddl)


def baseline_table(spark: SparkSession, folder: str, run_id: str | None = None, version: int | None = None,
                   monitoring: str = "enabled", target: str | None = None) -> DataFrame:
    """Score the test split with a stored boosted model and append it to a baseline table."""
    reg_run, reg_version = registered_run(spark, folder, BOOSTED)
    run_id = run_id or reg_run
    version = version if version is not None else reg_version
    model = _model(spark, folder, BOOSTED, run_id)
    target = target or f"{fresh_folder(spark, 'baseline')}/baseline"
    rows = baseline_append(model, _test_rows(_specimens(spark, folder)), version, target, monitoring)
    return empty_baseline(spark, model) if rows is None else rows


def logit_baseline_append(spark: SparkSession, folder: str, run_id: str | None = None, version: int | None = None,
                          monitoring: str = "enabled", target: str | None = None) -> DataFrame:
    """Score the test split with a stored logit and append it to a baseline table."""
    reg_run, reg_version = registered_run(spark, folder, LOGIT)
    run_id = run_id or reg_run
    version = version if version is not None else reg_version
    model = _model(spark, folder, LOGIT, run_id)
    target = target or f"{fresh_folder(spark, 'baseline')}/baseline"
    rows = baseline_append(model, _test_rows(_specimens(spark, folder)), version, target, monitoring)
    return empty_baseline(spark, model) if rows is None else rows


def best_model_registration(spark: SparkSession, folder: str, experiment: str = EXPERIMENT, name: str = MODEL_NAME,
                            monitoring: str = "enabled", workspace: str | None = None) -> DataFrame:
    """Register the experiment's most accurate stored boosted run and append its test scores.

    Runs and models that training has added to the workspace compete with the folder's.
    The workspace's registry begins as a copy of the folder's versions and keeps every
    version. Returns the appended rows.
    """
    workspace = workspace or fresh_folder(spark, "registration")
    tables = ModelTables.from_folder(spark, folder).with_trained(spark, workspace)
    runs = read_table(spark, folder, "runs")
    if target_exists(spark, f"{workspace}/runs"):
        runs = runs.unionByName(spark.read.parquet(f"{workspace}/runs"))
    acc = metric("accuracy")
    best = (
        runs.filter((F.col("experiment") == F.lit(experiment)) & acc.isNotNull())
        .join(tables.info.filter(F.col("kind") == F.lit(BOOSTED)).select("run_id"), "run_id", "left_semi")
        .agg(F.min(F.struct((-acc).alias("s"), F.col("run_id"), F.col("model_path"))).alias("b"))
        .first()["b"]
    )
    if best is None:
        return spark.createDataFrame([], "specimen_id bigint, alpina double, glauca double, lutea double, "
                                         "maritima double, prediction string, label string, model_version int")
    model = load_model(tables, best["run_id"], validate=False)
    if not enabled(monitoring):
        return empty_baseline(spark, model)
    versions_target = registry_copy(spark, folder, workspace)
    reg = register_model(spark, spark.read.parquet(versions_target), best["run_id"], name,
                         model_path=best["model_path"], versions_target=versions_target).first()
    return baseline_append(model, _test_rows(_specimens(spark, folder)), reg["version"], f"{workspace}/baseline", monitoring)


def score_version(spark: SparkSession, folder: str, workspace: str, version: int, name: str = MODEL_NAME) -> DataFrame:
    """Class probabilities and the predicted class of every specimen under a version of the workspace's registry."""
    row = spark.read.parquet(registry_copy(spark, folder, workspace)).filter((F.col("name") == name) & (F.col("version") == version)).first()
    if row is None:
        raise ValueError(f"model {name} has no version {version}")
    model = load_model(ModelTables.from_folder(spark, folder).with_trained(spark, workspace), row["run_id"], validate=False)
    return score(model, _specimens(spark, folder), [KEY])


# -- intake ------------------------------------------------------------------------

def scorable_version(spark: SparkSession, folder: str, name: str = MODEL_NAME, version: int | None = None):
    """(run_id, version) of the given or newest boosted version of a model."""
    return registered_run(spark, folder, BOOSTED, name, version)


def score_intake(model: StoredModel, intake: DataFrame, version: int) -> DataFrame:
    """One scored row per distinct intake_id: signature columns, probabilities, prediction, clean label."""
    prepare.signature_project(intake, model.signature)  # fails early on a missing column
    rows = intake.dropDuplicates(["intake_id"])
    scored = score(model, rows, ["intake_id", "received_at"], extra=[clean_label(F.col(LABEL)).alias("label")])
    names = [str(v) for v in model.levels]
    return scored.select("intake_id", "received_at", *names, "prediction", "label",
                         F.lit(int(version)).alias("model_version"))


def intake_batch_scoring(spark: SparkSession, folder: str, name: str = MODEL_NAME, version: int | None = None,
                         target: str | None = None) -> DataFrame:
    """Score new intake rows and append those not yet scored with this version."""
    run_id, version = scorable_version(spark, folder, name, version)
    model = load_model(ModelTables.from_folder(spark, folder), run_id, validate=False)
    target = target or f"{fresh_folder(spark, 'intake-scored')}/scored"
    new = score_intake(model, read_table(spark, folder, "intake"), version)
    if target_exists(spark, target):
        done = table_scan(spark, target).filter(F.col("model_version") == F.lit(version)).select("intake_id")
        new = new.join(done, "intake_id", "left_anti")
    table_append(new, target)
    return table_scan(spark, target).filter(F.col("model_version") == F.lit(version))


# -- stored models -------------------------------------------------------------------

def model_save_job(spark: SparkSession, folder: str, run_id: str | None = None, path: str | None = None) -> DataFrame:
    """Store a boosted model under a fresh path (twice, keeping one copy) and read its nodes back.

    The node rows are stored as they are, so no structural check is applied here.
    """
    run_id = run_id or registered_run(spark, folder, BOOSTED)[0]
    model = load_model(ModelTables.from_folder(spark, folder), run_id, validate=False)
    path = path or fresh_folder(spark, "model")
    model_save(spark, model, path)
    model_save(spark, model, path)
    return spark.read.parquet(f"{path}/nodes").select(
        "round", "class_code", "node_id", "feature", "threshold", "missing_left", "leaf_value", "gain", "cover")


def model_load_job(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Levels, kind, ordered input features, tree count and coefficient count of a stored model."""
    tables = ModelTables.from_folder(spark, folder)
    run_id = run_id or registered_run(spark, folder, BOOSTED)[0]
    m = load_model(tables, run_id)
    n_terms = tables.coefficients.filter(F.col("run_id") == F.lit(run_id)).count()
    rows = [(c, str(v), m.kind, list(m.features), m.n_trees, n_terms) for c, v in zip(m.level_codes, m.levels)]
    return spark.createDataFrame(rows, "code int, level string, kind string, features array<string>, "
                                       "n_trees bigint, n_terms bigint")


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Each feature's share of split gain, cover and count in every stored ensemble."""
    return ensembles.feature_importance(read_table(spark, folder, "tree_nodes"))


def ensemble_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Trees, splits, leaves, depth and leaf sum of every stored ensemble per class."""
    return ensembles.ensemble_summary(read_table(spark, folder, "tree_nodes"))


# -- the flagship: language of documents from letter shares -------------------------------

LETTERS = ["a", "e", "h", "t"]


def letter_shares(documents: DataFrame) -> DataFrame:
    """Share of each of a, e, h, t among the characters of the whole text."""
    n = F.greatest(F.length("text"), F.lit(1))
    return documents.select(
        "doc_id", "lang",
        *[((F.length("text") - F.length(F.replace(F.col("text"), F.lit(c), F.lit("")))) / n).cast("double").alias(f"share_{c}")
          for c in LETTERS],
    )


def document_language_logit(spark: SparkSession, folder: str, max_iter: int = 50) -> DataFrame:
    """Fit a multinomial logit of language on letter shares over 75% of documents and
    report how often it names the language of the held-out 25%."""
    docs = letter_shares(read_table(spark, folder, "documents"))
    feats = [f"share_{c}" for c in LETTERS]
    levels = prepare.class_levels(docs, "lang")
    cut = split.find_cut(docs, "doc_id", FRACTION, SEED)
    fit = logit.fit_logit(docs.filter(cut.is_train()), "lang", feats, levels, base=1, max_iter=max_iter)
    sig = prepare.Signature(tuple((f, "double") for f in feats))
    model = StoredModel("document-language", LOGIT, "document-language", None, sig, list(levels),
                        list(range(1, len(levels) + 1)), coefficients=dict(fit.coefficients))
    test = docs.filter(~cut.is_train())
    scored = score(model, test, ["doc_id", "lang"])
    majority = docs.filter(cut.is_train()).groupBy("lang").count().orderBy(F.col("count").desc(), "lang").first()
    top = majority["lang"] if majority else None
    return scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("prediction") == F.col("lang")).alias("correct"),
        (F.lit(100.0) * F.avg((F.col("prediction") == F.col("lang")).cast("double"))).alias("accuracy"),
        (F.lit(100.0) * F.avg((F.col("lang") == F.lit(top)).cast("double"))).alias("majority_accuracy"),
    ).withColumn("converged", F.lit(bool(fit.converged)))



# Equivalent SQL (DuckDB, tables registered as views under their names).

FEATURE_IMPORTANCE_SQL = """
WITH f AS (SELECT run_id, feature, sum(gain) AS g, sum(cover) AS c, count(*) AS n
           FROM tree_nodes WHERE feature IS NOT NULL GROUP BY run_id, feature),
s AS (SELECT run_id, feature, g / sum(g) OVER (PARTITION BY run_id) AS gain,
             c / sum(c) OVER (PARTITION BY run_id) AS cover, n / sum(n) OVER (PARTITION BY run_id) AS frequency FROM f)
SELECT run_id, feature, gain, cover, frequency,
       CAST(row_number() OVER (PARTITION BY run_id ORDER BY gain DESC, feature) AS INTEGER) AS rank FROM s
"""

ENSEMBLE_SUMMARY_SQL = """
SELECT run_id, class_code, count(DISTINCT round) AS trees, count(feature) AS splits, count(leaf_value) AS leaves,
       CAST(max(length(bin(node_id)) - 1) AS INTEGER) AS max_depth, sum(leaf_value) AS leaf_sum
FROM tree_nodes GROUP BY run_id, class_code
"""

LABEL_DECODE_SQL = """
WITH c AS (SELECT DISTINCT run_id, class_code FROM (SELECT run_id, class_code FROM tree_nodes
                                                     UNION ALL SELECT run_id, class_code FROM coefficients))
SELECT c.run_id, c.class_code, l.level FROM c LEFT JOIN model_levels l ON c.run_id = l.run_id AND c.class_code = l.code
"""

_S = [f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END" for c in MEASUREMENTS]

ARGMAX_CLASS_SQL = f"""
SELECT intake_id, CASE
  WHEN s1 IS NOT NULL AND (s2 IS NULL OR s1 >= s2) AND (s3 IS NULL OR s1 >= s3) AND (s4 IS NULL OR s1 >= s4) THEN 'alpina'
  WHEN s2 IS NOT NULL AND (s3 IS NULL OR s2 >= s3) AND (s4 IS NULL OR s2 >= s4) THEN 'glauca'
  WHEN s3 IS NOT NULL AND (s4 IS NULL OR s3 >= s4) THEN 'lutea'
  WHEN s4 IS NOT NULL THEN 'maritima' END AS prediction
FROM (SELECT intake_id, {_S[0]} AS s1, {_S[1]} AS s2, {_S[2]} AS s3, {_S[3]} AS s4 FROM intake)
"""

# The newest registered version of the model whose stored model is a logit.
_LOGIT_RUN = f"""(SELECT v.run_id FROM versions v JOIN model_info m ON v.run_id = m.run_id
 WHERE v.name = '{MODEL_NAME}' AND m.kind = 'multinomial_logit' ORDER BY v.version DESC LIMIT 1)"""

_COMPLETE = " AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in MEASUREMENTS)

_ETAS = f"""
b AS (SELECT class_code,
        max(estimate) FILTER (WHERE term = '(Intercept)') AS b0,
        {', '.join(f"coalesce(max(estimate) FILTER (WHERE term = '{c}'), 0) AS b_{c}" for c in MEASUREMENTS)}
      FROM coefficients WHERE run_id = {_LOGIT_RUN} GROUP BY class_code),
e AS (SELECT s.specimen_id, s.species,
        max(CASE WHEN b.class_code = 1 AND {_COMPLETE} THEN b0 + {' + '.join(f'b_{c} * {c}' for c in MEASUREMENTS)} END) AS e1,
        max(CASE WHEN b.class_code = 2 AND {_COMPLETE} THEN b0 + {' + '.join(f'b_{c} * {c}' for c in MEASUREMENTS)} END) AS e2,
        max(CASE WHEN b.class_code = 3 AND {_COMPLETE} THEN b0 + {' + '.join(f'b_{c} * {c}' for c in MEASUREMENTS)} END) AS e3
      FROM specimens s, b GROUP BY s.specimen_id, s.species)"""

_PROBS = """
p AS (SELECT specimen_id, species, e1, e2, e3, greatest(e1, e2, e3, 0.0) AS top FROM e),
q AS (SELECT specimen_id, species, exp(e1 - top) AS x1, exp(e2 - top) AS x2, exp(e3 - top) AS x3, exp(-top) AS x4
      FROM p WHERE e1 IS NOT NULL
      UNION ALL SELECT specimen_id, species, NULL, NULL, NULL, NULL FROM p WHERE e1 IS NULL),
r AS (SELECT specimen_id, species, x1 / (x1 + x2 + x3 + x4) AS alpina, x2 / (x1 + x2 + x3 + x4) AS glauca,
             x3 / (x1 + x2 + x3 + x4) AS lutea, x4 / (x1 + x2 + x3 + x4) AS maritima FROM q),
o AS (SELECT *, CASE WHEN alpina IS NULL THEN NULL
        WHEN alpina >= glauca AND alpina >= lutea AND alpina >= maritima THEN 'alpina'
        WHEN glauca >= lutea AND glauca >= maritima THEN 'glauca'
        WHEN lutea >= maritima THEN 'lutea' ELSE 'maritima' END AS prediction FROM r)"""

LOGIT_PREDICT_SQL = f"""
WITH {_ETAS.strip()}
SELECT specimen_id, e1 AS alpina, e2 AS glauca, e3 AS lutea FROM e
"""

LOGIT_SCORE_TABLE_SQL = f"""
WITH {_ETAS.strip()}, {_PROBS.strip()}
SELECT specimen_id, alpina, glauca, lutea, maritima, prediction FROM o
"""

_P_TRUE_LOGIT = ("CASE species WHEN 'alpina' THEN alpina WHEN 'glauca' THEN glauca "
                 "WHEN 'lutea' THEN lutea WHEN 'maritima' THEN maritima END")

LOGIT_AIC_SQL = f"""
WITH {_ETAS.strip()}, {_PROBS.strip()}
SELECT count(*) AS rows, sum(ln({_P_TRUE_LOGIT})) AS log_lik, -2 * sum(ln({_P_TRUE_LOGIT})) + 2 * 3 * 5 AS aic
FROM o WHERE alpina IS NOT NULL AND species IN ('alpina', 'glauca', 'lutea', 'maritima')
"""

LOGIT_RESSS_SQL = f"""
WITH {_ETAS.strip()}, {_PROBS.strip()}
SELECT count(*) AS rows, sum(1 / {_P_TRUE_LOGIT} - 1) AS resss
FROM o WHERE alpina IS NOT NULL AND species IN ('alpina', 'glauca', 'lutea', 'maritima')
"""

LOGIT_TEST_METRICS_SQL = f"""
WITH {_ETAS.strip()}, {_PROBS.strip()},
t AS (SELECT specimen_id FROM specimens
      QUALIFY row_number() OVER (ORDER BY md5('123:' || CAST(specimen_id AS VARCHAR)), specimen_id)
              > floor(0.75 * count(*) OVER ()))
SELECT count(*) AS rows, count(prediction) AS scored,
       100.0 * avg(CASE WHEN prediction IS NULL THEN NULL WHEN prediction = species THEN 1.0 ELSE 0.0 END) AS accuracy,
       avg(CASE WHEN prediction IS NOT NULL THEN -ln(greatest({_P_TRUE_LOGIT}, 1e-16)) END) AS log_loss
FROM o JOIN t ON o.specimen_id = t.specimen_id WHERE species IS NOT NULL
"""

# The newest registered version of the model whose stored model is a boosted ensemble.
_BOOSTED_RUN = f"""(SELECT v.run_id FROM versions v JOIN model_info m ON v.run_id = m.run_id
 WHERE v.name = '{MODEL_NAME}' AND m.kind = 'boosted_trees' ORDER BY v.version DESC LIMIT 1)"""

MODEL_SAVE_SQL = f"""
SELECT round, class_code, node_id, feature, threshold, missing_left, leaf_value, gain, cover
FROM tree_nodes WHERE run_id = {_BOOSTED_RUN}
"""

MODEL_LOAD_SQL = f"""
WITH run AS ({_BOOSTED_RUN.strip()[1:-1]})
SELECT l.code, l.level, m.kind, json_extract_string(m.input_schema, '$[*].name') AS features,
       (SELECT count(*) FROM (SELECT DISTINCT round, class_code FROM tree_nodes
                              WHERE run_id = (SELECT run_id FROM run))) AS n_trees,
       (SELECT count(*) FROM coefficients WHERE run_id = (SELECT run_id FROM run)) AS n_terms
FROM model_levels l JOIN model_info m ON l.run_id = m.run_id WHERE l.run_id = (SELECT run_id FROM run)
"""


def _boosted_scores_sql(run: str, rows: str, key: str) -> str:
    """CTEs ending in ``pp(k, alpina, glauca, lutea, maritima, prediction)``: a row-by-row walk of
    every tree of the run over ``rows`` (a table or subquery with ``key`` and the four features).

    A node with both children stored is a split; an unknown feature counts as missing, a null
    threshold or missing_left as "not true", and a leaf without a value adds nothing.
    """
    x = "CASE nd.feature " + " ".join(f"WHEN '{f}' THEN r.{f}" for f in MEASUREMENTS) + " END"
    clean = ", ".join(f"CASE WHEN isnan({f}) THEN NULL ELSE {f} END AS {f}" for f in MEASUREMENTS)
    return f"""
raw AS (SELECT * FROM tree_nodes WHERE run_id = {run}),
nodes AS (SELECT n.*, EXISTS (SELECT 1 FROM raw c WHERE c.round = n.round AND c.class_code = n.class_code
                                                    AND c.node_id = 2 * n.node_id)
                     AND EXISTS (SELECT 1 FROM raw c WHERE c.round = n.round AND c.class_code = n.class_code
                                                        AND c.node_id = 2 * n.node_id + 1) AS is_split
          FROM raw n),
trees AS (SELECT DISTINCT round, class_code FROM nodes),
r AS (SELECT {key} AS k, {clean} FROM {rows}),
walk(k, round, class_code, node_id) AS (
  SELECT r.k, t.round, t.class_code, CAST(1 AS BIGINT) FROM r, trees t
  UNION ALL
  SELECT w.k, w.round, w.class_code,
         CASE WHEN {x} < nd.threshold OR ({x} IS NULL AND coalesce(nd.missing_left, false))
              THEN 2 * w.node_id ELSE 2 * w.node_id + 1 END
  FROM walk w JOIN nodes nd ON nd.round = w.round AND nd.class_code = w.class_code AND nd.node_id = w.node_id
  JOIN r ON r.k = w.k WHERE nd.is_split),
m AS (SELECT w.k, nd.class_code, sum(coalesce(nd.leaf_value, 0.0)) AS margin FROM walk w
      JOIN nodes nd ON nd.round = w.round AND nd.class_code = w.class_code AND nd.node_id = w.node_id
      WHERE NOT nd.is_split GROUP BY w.k, nd.class_code),
mm AS (SELECT k, {', '.join(f"max(margin) FILTER (WHERE class_code = {i}) AS m{i}" for i in range(4))}
       FROM m GROUP BY k),
e AS (SELECT k, {', '.join(f"exp(m{i} - greatest(m0, m1, m2, m3)) AS x{i}" for i in range(4))} FROM mm),
p AS (SELECT k, {', '.join(f"x{i} / (x0 + x1 + x2 + x3) AS {lv}" for i, lv in enumerate(LEVELS))} FROM e),
pp AS (SELECT *, CASE WHEN alpina >= glauca AND alpina >= lutea AND alpina >= maritima THEN 'alpina'
                      WHEN glauca >= lutea AND glauca >= maritima THEN 'glauca'
                      WHEN lutea >= maritima THEN 'lutea' ELSE 'maritima' END AS prediction FROM p)"""


_TEST_SPECIMENS = """(SELECT * FROM specimens
  QUALIFY row_number() OVER (ORDER BY md5('123:' || CAST(specimen_id AS VARCHAR)), specimen_id)
          > floor(0.75 * count(*) OVER ()))"""

_BOOSTED_VERSION = f"""(SELECT v.version FROM versions v JOIN model_info m ON v.run_id = m.run_id
 WHERE v.name = '{MODEL_NAME}' AND m.kind = 'boosted_trees' ORDER BY v.version DESC LIMIT 1)"""

BOOST_PREDICT_SQL = f"""
WITH RECURSIVE {_boosted_scores_sql(_BOOSTED_RUN, 'specimens', 'specimen_id').strip()}
SELECT k AS specimen_id, alpina, glauca, lutea, maritima FROM pp
"""

BOOST_SCORE_TABLE_SQL = f"""
WITH RECURSIVE {_boosted_scores_sql(_BOOSTED_RUN, 'specimens', 'specimen_id').strip()}
SELECT k AS specimen_id, alpina, glauca, lutea, maritima, prediction FROM pp
"""

BOOST_TEST_METRICS_SQL = f"""
WITH RECURSIVE {_boosted_scores_sql(_BOOSTED_RUN, _TEST_SPECIMENS, 'specimen_id').strip()}
SELECT count(*) AS rows, 100.0 * avg(CASE WHEN pp.prediction = s.species THEN 1.0 ELSE 0.0 END) AS accuracy,
       avg(-ln(greatest(CASE s.species WHEN 'alpina' THEN alpina WHEN 'glauca' THEN glauca
                                       WHEN 'lutea' THEN lutea WHEN 'maritima' THEN maritima END, 1e-16))) AS log_loss
FROM pp JOIN specimens s ON s.specimen_id = pp.k WHERE s.species IS NOT NULL
"""

BASELINE_TABLE_SQL = f"""
WITH RECURSIVE {_boosted_scores_sql(_BOOSTED_RUN, _TEST_SPECIMENS, 'specimen_id').strip()}
SELECT pp.k AS specimen_id, alpina, glauca, lutea, maritima, prediction, s.species AS label,
       CAST({_BOOSTED_VERSION} AS INTEGER) AS model_version
FROM pp JOIN specimens s ON s.specimen_id = pp.k
"""

_INTAKE_ONCE = "(SELECT * FROM intake QUALIFY row_number() OVER (PARTITION BY intake_id ORDER BY intake_id) = 1)"

_CLEAN_LABEL = r"NULLIF(lower(regexp_replace(i.species, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')), '')"

INTAKE_BATCH_SCORING_SQL = f"""
WITH RECURSIVE {_boosted_scores_sql(_BOOSTED_RUN, _INTAKE_ONCE, 'intake_id').strip()}
SELECT pp.k AS intake_id, i.received_at, alpina, glauca, lutea, maritima, prediction, {_CLEAN_LABEL} AS label,
       CAST({_BOOSTED_VERSION} AS INTEGER) AS model_version
FROM pp JOIN {_INTAKE_ONCE} i ON i.intake_id = pp.k
"""

# The experiment's most accurate run that has a stored boosted model, and its new version.
_REGISTERED_BEST = f"""(SELECT r.run_id FROM runs r JOIN model_info m ON r.run_id = m.run_id
 WHERE r.experiment = '{EXPERIMENT}' AND m.kind = 'boosted_trees'
   AND r.metrics['accuracy'] IS NOT NULL AND NOT isnan(r.metrics['accuracy'])
 ORDER BY r.metrics['accuracy'] DESC, r.run_id LIMIT 1)"""

BEST_MODEL_REGISTRATION_SQL = f"""
WITH RECURSIVE {_boosted_scores_sql(_REGISTERED_BEST, _TEST_SPECIMENS, 'specimen_id').strip()}
SELECT pp.k AS specimen_id, alpina, glauca, lutea, maritima, prediction, s.species AS label,
       CAST((SELECT coalesce(max(version), 0) + 1 FROM versions WHERE name = '{MODEL_NAME}') AS INTEGER)
         AS model_version
FROM pp JOIN specimens s ON s.specimen_id = pp.k
"""

_LOGIT_VERSION = f"""(SELECT v.version FROM versions v JOIN model_info m ON v.run_id = m.run_id
 WHERE v.name = '{MODEL_NAME}' AND m.kind = 'multinomial_logit' ORDER BY v.version DESC LIMIT 1)"""

LOGIT_BASELINE_APPEND_SQL = f"""
WITH {_ETAS.strip()}, {_PROBS.strip()}
SELECT o.specimen_id, alpina, glauca, lutea, maritima, prediction, o.species AS label,
       CAST({_LOGIT_VERSION} AS INTEGER) AS model_version
FROM o JOIN {_TEST_SPECIMENS} t ON o.specimen_id = t.specimen_id
"""
