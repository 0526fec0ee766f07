"""Fit and monitoring metrics over scored tables (class-probability columns,
``prediction``, ``label``, ``model_version``).

Per-version metrics first drop the copies a repeated scoring run appended:
rows equal in (key, version) are identical, so a key-level de-duplication is
exact. Every aggregate is partial-then-final, so the few, heavily populated
version groups never pile up in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant.functions.columns import neg_log, true_class_probability

LEVELS = ["alpina", "glauca", "lutea", "maritima"]


def dedupe(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key; rows equal in the key are copies, so any one of them is the row."""
    return df.dropDuplicates(list(keys))


def accuracy(scored: DataFrame, prediction: str = "prediction", label: str = "label") -> DataFrame:
    """rows (with a label), correct, accuracy = 100 correct / rows (null with no rows)."""
    lab = scored.filter(F.col(label).isNotNull())
    return lab.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(prediction) == F.col(label)).alias("correct"),
    ).select(
        "rows", "correct",
        F.when(F.col("rows") > 0, F.lit(100.0) * F.col("correct") / F.col("rows")).alias("accuracy"),
    )


def log_loss(scored: DataFrame, levels: Sequence[str] = LEVELS, label: str = "label",
             by: Sequence[str] | None = None) -> DataFrame:
    """Mean of -ln(max(p_true, 1e-16)) over rows whose label names a class column."""
    p_true = true_class_probability(F.col(label), [F.col(lv) for lv in levels], levels)
    rows = scored.select(*(by or []), p_true.alias("_p")).filter(F.col("_p").isNotNull())
    aggs = [F.count(F.lit(1)).alias("rows"), F.avg(neg_log(F.col("_p"))).alias("log_loss")]
    if by:
        return rows.groupBy(*by).agg(*aggs)
    return rows.agg(*aggs)


def accuracy_by_version(baseline: DataFrame, key: str = "specimen_id", version: str = "model_version") -> DataFrame:
    """Per version: distinct rows, labelled rows, correct rows and accuracy.

    Copies are identical, so each (key, version) group is first reduced to two
    numeric flags; both steps are hash aggregations with map-side combining.
    """
    per_key = baseline.groupBy(key, version).agg(
        F.max(F.col("label").isNotNull().cast("int")).alias("_l"),
        F.max((F.col("prediction") == F.col("label")).cast("int")).alias("_c"),
    )
    return (
        per_key.groupBy(version)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum("_l").cast("bigint").alias("labelled"),
            F.coalesce(F.sum("_c"), F.lit(0)).cast("bigint").alias("correct"),
        )
        .select(
            version, "rows", "labelled", "correct",
            F.when(F.col("labelled") > 0, F.lit(100.0) * F.col("correct") / F.col("labelled")).alias("accuracy"),
        )
    )


def log_loss_by_version(baseline: DataFrame, levels: Sequence[str] = LEVELS, key: str = "specimen_id",
                        version: str = "model_version") -> DataFrame:
    """Per version: rows whose label names a class column, and their mean -ln(max(p_true, 1e-16))."""
    p_true = true_class_probability(F.col("label"), [F.col(lv) for lv in levels], levels)
    per_key = baseline.groupBy(key, version).agg(F.max(p_true).alias("_p"))
    return per_key.filter(F.col("_p").isNotNull()).groupBy(version).agg(
        F.count(F.lit(1)).alias("rows"), F.avg(neg_log(F.col("_p"))).alias("log_loss")
    )


def confusion_by_version(baseline: DataFrame, key: str = "specimen_id", version: str = "model_version") -> DataFrame:
    """Per version, true class and predicted class: distinct labelled rows."""
    rows = dedupe(baseline.select(key, version, "label", "prediction"), [key, version])
    return rows.filter(F.col("label").isNotNull()).groupBy(version, "label", "prediction").agg(
        F.count(F.lit(1)).alias("rows")
    )


def class_metrics_by_version(baseline: DataFrame, key: str = "specimen_id", version: str = "model_version") -> DataFrame:
    """Per version and level seen as label or prediction: support, predicted, correct, precision, recall."""
    rows = dedupe(baseline.select(key, version, "label", "prediction"), [key, version]).filter(
        F.col("label").isNotNull()
    )
    both = rows.select(
        version,
        F.inline(
            F.array(
                F.struct(F.col("label").alias("level"), F.lit(1).alias("s"), F.lit(0).alias("p"),
                         (F.col("label") == F.col("prediction")).cast("int").alias("c")),
                F.struct(F.col("prediction").alias("level"), F.lit(0).alias("s"), F.lit(1).alias("p"),
                         F.lit(0).alias("c")),
            )
        ),
    ).filter(F.col("level").isNotNull())
    agg = both.groupBy(version, "level").agg(
        F.sum("s").cast("bigint").alias("support"),
        F.sum("p").cast("bigint").alias("predicted"),
        F.sum("c").cast("bigint").alias("correct"),
    )
    return agg.select(
        version, "level", "support", "predicted", "correct",
        F.when(F.col("predicted") > 0, F.col("correct") / F.col("predicted")).alias("precision"),
        F.when(F.col("support") > 0, F.col("correct") / F.col("support")).alias("recall"),
    )


def prediction_profile_by_version(baseline: DataFrame, levels: Sequence[str] = LEVELS, key: str = "specimen_id",
                                  version: str = "model_version") -> DataFrame:
    """Per version and level: distinct rows, share predicted as the level, mean probability."""
    flags = [F.max((F.col("prediction") == F.lit(lv)).cast("int")).alias(f"_c{i}") for i, lv in enumerate(levels)]
    probs = [F.max(F.col(lv)).alias(f"_p{i}") for i, lv in enumerate(levels)]
    per_key = baseline.groupBy(key, version).agg(*flags, *probs)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i in range(len(levels)):
        aggs.append(F.sum(f"_c{i}").alias(f"_c{i}"))
        aggs.append(F.avg(f"_p{i}").alias(f"_m{i}"))
    wide = per_key.groupBy(version).agg(*aggs)
    entries = F.array(*[
        F.struct(F.lit(lv).alias("level"), F.col(f"_c{i}").alias("_c"), F.col(f"_m{i}").alias("mean_probability"))
        for i, lv in enumerate(levels)
    ])
    return wide.select(version, "rows", F.inline(entries)).select(
        version, "level", "rows", (F.coalesce(F.col("_c"), F.lit(0)) / F.col("rows")).alias("predicted_share"),
        "mean_probability",
    )


def latest_version_rows(baseline: DataFrame, key: str = "specimen_id", version: str = "model_version") -> DataFrame:
    """Rows of the largest version present, one per key."""
    newest = baseline.agg(F.max(version)).first()[0]
    if newest is None:
        return baseline.filter(F.lit(False))
    return dedupe(baseline.filter(F.col(version) == F.lit(newest)), [key])
