"""Reports on how models and measurements change: version against version, and month by month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verdant.functions.columns import nan_to_null
from verdant.plans.registry import MODEL_NAME
from verdant.plans.scoring import score_intake
from verdant.sources.model_store import BOOSTED, ModelTables, load_model
from verdant.sources.tables import MEASUREMENTS, read_table


def _month() -> Column:
    """The UTC month of arrival, whatever the session's time zone."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / 86400).cast("int"))
    return F.date_format(day, "yyyy-MM").alias("month")


def version_head_to_head(spark: SparkSession, folder: str) -> DataFrame:
    """Each pair of model versions on the labelled specimens that both scored, with the newer one's lead in percentage points."""
    scored = read_table(spark, folder, "baseline").filter("label is not null").groupBy("specimen_id", "model_version").agg(
        F.max(F.col("prediction") == F.col("label")).alias("right"))
    old = scored.select("specimen_id", F.col("model_version").alias("old_version"), F.col("right").alias("old"))
    new = scored.select("specimen_id", F.col("model_version").alias("new_version"), F.col("right").alias("new"))
    pairs = old.join(new, "specimen_id").filter("old_version < new_version").groupBy("old_version", "new_version").agg(
        F.count("*").alias("rows"), F.count_if(F.expr("old and new")).alias("both_right"), F.count_if(F.expr("old and not new")).alias("only_old_right"),
        F.count_if(F.expr("new and not old")).alias("only_new_right"), F.count_if(F.expr("not old and not new")).alias("both_wrong"))
    return pairs.withColumn("gain", 100.0 * (F.col("only_new_right") - F.col("only_old_right")) / F.col("rows"))


def _values(df: DataFrame, *keep: Column) -> DataFrame:
    """One row per measurement: the kept columns, feature and value, missing as null."""
    entries = [F.struct(F.lit(f).alias("feature"), nan_to_null(F.col(f).cast("double")).alias("value")) for f in MEASUREMENTS]
    return df.select(*keep, F.inline(F.array(*entries)))


def feature_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """How far each month's measurements are from the training table.

    The distance is the largest gap between the two cumulative distributions. Both sides are
    counted by value first, so a month's running sums pass over different values, not rows.
    """
    shares = [F.count("*").alias("rows"), F.count("value").alias("known")]
    new = _values(read_table(spark, folder, "intake").dropDuplicates(["intake_id"]), _month())
    old = _values(read_table(spark, folder, "specimens"))
    months = new.groupBy("month", "feature").agg(*shares)
    training = old.groupBy("feature").agg(*shares).select("feature", F.col("rows").alias("old_rows"), F.col("known").alias("old_known"))
    new_counts = new.filter("value is not null").groupBy("month", "feature", "value").agg(F.count("*").alias("new"), F.lit(0).cast("long").alias("old"))
    old_counts = old.filter("value is not null").groupBy("feature", "value").agg(F.count("*").alias("old"))
    old_counts = months.select("month", "feature").join(old_counts, "feature").select("month", "feature", "value", F.lit(0).cast("long").alias("new"), "old")
    counts = new_counts.union(old_counts).groupBy("month", "feature", "value").agg(F.sum("new").alias("new"), F.sum("old").alias("old"))
    upto = Window.partitionBy("month", "feature").orderBy("value")
    reached = counts.select("month", "feature", F.sum("new").over(upto).alias("new"), F.sum("old").over(upto).alias("old"))
    gaps = reached.join(months, ["month", "feature"]).join(training, "feature").groupBy("month", "feature").agg(
        F.max(F.abs(F.try_divide("new", "known") - F.try_divide("old", "old_known"))).alias("distance"))
    return months.join(training, "feature", "left").join(gaps, ["month", "feature"], "left").select(
        "month", "feature", "rows", ((F.col("rows") - F.col("known")) / F.col("rows")).alias("missing_share"),
        F.try_divide(F.col("old_rows") - F.col("old_known"), F.col("old_rows")).alias("training_missing_share"), "distance")


def prediction_drift_report(spark: SparkSession, folder: str, name: str = MODEL_NAME) -> DataFrame:
    """What the newest boosted version in the baseline predicts for each month's measurements, beside its baseline and the field labels."""
    baseline, info = read_table(spark, folder, "baseline"), read_table(spark, folder, "model_info")
    boosted = read_table(spark, folder, "versions").filter(F.col("name") == name).join(info.filter(F.col("kind") == BOOSTED).select("run_id"), "run_id", "left_semi")
    newest = boosted.join(baseline.select(F.col("model_version").alias("version")).distinct(), "version").agg(F.max(F.struct("version", "run_id")).alias("v")).first()["v"]
    if newest is None:
        raise ValueError(f"no boosted version of {name} occurs in the baseline")
    tables = ModelTables.from_folder(spark, folder)
    broken = tables.nodes.filter((F.col("run_id") == newest["run_id"]) & F.expr("leaf_value is null and (feature is null or threshold is null)"))
    if not broken.isEmpty():
        raise ValueError(f"run {newest['run_id']} has a tree node that neither splits nor ends")
    model = load_model(tables, newest["run_id"], validate=False)
    scored = score_intake(model, read_table(spark, folder, "intake"), newest["version"])
    counts = scored.groupBy(_month(), "prediction", "label").count()
    months = counts.groupBy("month").agg(F.sum("count").alias("rows"))
    levels = spark.createDataFrame([(str(level),) for level in model.levels], "level string")
    own = counts.select("month", F.col("count"), F.explode(F.array_distinct(F.array_compact(F.array("prediction", "label")))).alias("level"), "prediction", "label")
    own = own.groupBy("month", "level").agg(
        F.sum(F.when(F.col("prediction") == F.col("level"), F.col("count"))).alias("predicted"), F.sum(F.when(F.col("label") == F.col("level"), F.col("count"))).alias("labelled"),
        F.sum(F.when(F.expr("prediction = level and label = level"), F.col("count"))).alias("correct"))
    before = baseline.filter(F.col("model_version") == newest["version"]).groupBy("specimen_id").agg(F.max("prediction").alias("level")).groupBy("level").agg(F.count("*").alias("n"))
    total = baseline.filter(F.col("model_version") == newest["version"]).agg(F.count_distinct("specimen_id")).first()[0]
    shares = months.join(levels).join(own, ["month", "level"], "left").join(before, "level", "left").select(
        "month", "level", F.lit(newest["version"]).cast("int").alias("model_version"), "rows", (F.coalesce("predicted", F.lit(0)) / F.col("rows")).alias("predicted_share"),
        F.coalesce(F.col("n") / F.lit(total), F.lit(0.0)).alias("baseline_share"), F.coalesce("labelled", F.lit(0)).alias("labelled"), F.coalesce("correct", F.lit(0)).alias("correct"))
    distance = F.sum(F.abs(F.col("predicted_share") - F.col("baseline_share"))).over(Window.partitionBy("month")) / 2
    return shares.select("month", "level", "model_version", "rows", "predicted_share", "baseline_share", distance.alias("distance"), "labelled", "correct")


# Equivalent SQL (DuckDB, tables registered as views under their names).

VERSION_HEAD_TO_HEAD_SQL = """
WITH s AS (SELECT DISTINCT specimen_id, model_version, prediction = label AS ok FROM baseline WHERE label IS NOT NULL)
SELECT a.model_version, b.model_version, count(*), count_if(a.ok AND b.ok), count_if(a.ok AND NOT b.ok), count_if(b.ok AND NOT a.ok), count_if(NOT a.ok AND NOT b.ok),
       100.0 * (count_if(b.ok AND NOT a.ok) - count_if(a.ok AND NOT b.ok)) / count(*)
FROM s a JOIN s b ON a.specimen_id = b.specimen_id AND a.model_version < b.model_version GROUP BY ALL
"""

FEATURE_DRIFT_REPORT_SQL = """
WITH once AS (SELECT * FROM intake QUALIFY row_number() OVER (PARTITION BY intake_id) = 1),
new AS (UNPIVOT (SELECT strftime(received_at, '%Y-%m') AS month, sepal_length, sepal_width, petal_length, petal_width FROM once)
        ON sepal_length, sepal_width, petal_length, petal_width INTO NAME feature VALUE v),
sizes AS (SELECT strftime(received_at, '%Y-%m') AS month, count(*) AS n FROM once GROUP BY 1),
old AS (UNPIVOT (SELECT sepal_length, sepal_width, petal_length, petal_width FROM specimens) ON sepal_length, sepal_width, petal_length, petal_width INTO NAME feature VALUE v),
n AS (SELECT month, feature, v FROM new WHERE NOT isnan(v)), o AS (SELECT feature, v FROM old WHERE NOT isnan(v)),
cn AS (SELECT month, feature, count(*) AS c FROM n GROUP BY ALL), co AS (SELECT feature, count(*) AS c FROM o GROUP BY ALL),
points AS (SELECT DISTINCT cn.month, cn.feature, x.v FROM cn JOIN (SELECT feature, v FROM n UNION SELECT feature, v FROM o) x USING (feature)),
gaps AS (SELECT p.month, p.feature, abs((SELECT count(*) FROM n WHERE n.month = p.month AND n.feature = p.feature AND n.v <= p.v) / cn.c
                                        - (SELECT count(*) FROM o WHERE o.feature = p.feature AND o.v <= p.v) / co.c) AS d
         FROM points p JOIN cn USING (month, feature) JOIN co ON co.feature = p.feature)
SELECT month, feature, any_value(sizes.n), 1 - any_value(cn.c) / any_value(sizes.n), 1 - any_value(co.c) / (SELECT count(*) FROM specimens), max(d)
FROM gaps JOIN sizes USING (month) JOIN cn USING (month, feature) JOIN co USING (feature) GROUP BY ALL
"""
