"""Reports over stored tree ensembles (node tables keyed by run_id)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def feature_importance(nodes: DataFrame) -> DataFrame:
    """Per run and feature: share of split gain, split cover and split count; rank by gain.

    The per-run totals are windows over the already aggregated (run, feature)
    rows, a handful per run, so no window ever holds raw node rows.
    """
    per = (
        nodes.filter(F.col("feature").isNotNull())
        .groupBy("run_id", "feature")
        .agg(F.sum("gain").alias("g"), F.sum("cover").alias("c"), F.count(F.lit(1)).alias("n"))
    )
    run = Window.partitionBy("run_id")
    ranked = Window.partitionBy("run_id").orderBy(F.col("gain").desc(), F.col("feature").asc())
    shares = per.select(
        "run_id", "feature",
        (F.col("g") / F.sum("g").over(run)).alias("gain"),
        (F.col("c") / F.sum("c").over(run)).alias("cover"),
        (F.col("n") / F.sum("n").over(run)).alias("frequency"),
    )
    return shares.withColumn("rank", F.row_number().over(ranked).cast("int"))


def ensemble_summary(nodes: DataFrame) -> DataFrame:
    """Per run and class: trees, split rows, leaf rows, deepest node and the sum of leaf values."""
    depth = (F.length(F.bin(F.col("node_id"))) - 1).cast("int")
    return nodes.groupBy("run_id", "class_code").agg(
        F.count_distinct("round").alias("trees"),
        F.count("feature").alias("splits"),
        F.count("leaf_value").alias("leaves"),
        F.max(depth).alias("max_depth"),
        F.sum("leaf_value").alias("leaf_sum"),
    )
