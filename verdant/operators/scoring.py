"""Scoring with stored models: per-class probabilities, log-odds and the predicted class.

Scoring a table is a single narrow stage without a shuffle: logits are built-in
expressions, ensembles walk Arrow batches. The features are the only columns
read besides the ones the caller keeps.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verdant.functions import ensemble_arrow
from verdant.functions.columns import argmax_level, softmax
from verdant.functions.trees import feature_sql, sum_exprs, tree_expr
from verdant.session import spread
from verdant.sources.model_store import StoredModel

INTERCEPT = "(Intercept)"

# The batch kernels travel with the task, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(ensemble_arrow)


def _features(model: StoredModel) -> dict[str, str]:
    return {f: feature_sql(f) for f in model.features}


def boost_margins(model: StoredModel) -> list[Column]:
    """Margin of each class code: the sum of the leaf values its trees reach."""
    feats = _features(model)
    out = []
    for code in model.level_codes:
        trees = [tree_expr(nodes, feats) for (rnd, cls), nodes in sorted(model.trees.items()) if cls == code]
        out.append(sum_exprs(trees))
    return out


def logit_links(model: StoredModel) -> list[Column]:
    """Log-odds of each non-baseline code against the largest code; null if a feature is missing."""
    feats = {f: F.col(f"`{f}`").cast("double") for f in model.features}
    complete = F.lit(True)
    for c in feats.values():
        complete = complete & c.isNotNull() & ~F.isnan(c)
    links = []
    for code in model.level_codes[:-1]:
        eta = F.lit(float(model.coefficients.get((code, INTERCEPT), 0.0)))
        for f, c in feats.items():
            est = model.coefficients.get((code, f))
            if est is not None:
                eta = eta + F.lit(float(est)) * c
        links.append(F.when(complete, eta))
    return links


def probabilities(model: StoredModel) -> list[Column]:
    """One probability column per level, in code order."""
    if model.trees:
        return softmax(boost_margins(model))
    links = logit_links(model)
    return softmax(links + [F.when(links[0].isNotNull(), F.lit(0.0))]) if links else [F.lit(1.0)]


def score(model: StoredModel, df: DataFrame, keep: list[str], with_prediction: bool = True,
          extra: list[Column] | None = None) -> DataFrame:
    """Kept columns, one probability column per level (named by it) and the predicted level.

    Logits are pure expressions: an inner projection computes the probabilities
    and the arg-max reads them. Ensembles go through ``score_arrow``.
    """
    names = [str(v) for v in model.levels]
    if model.trees:
        base = df.select(*[F.col(f"`{k}`") for k in keep], *(extra or []))
        feats = df.select(*[F.col(f"`{k}`") for k in keep], *(extra or []),
                          *[F.col(f"`{f}`").cast("double").alias(f"_x{i}") for i, f in enumerate(model.features)])
        return score_arrow(model, feats, base.columns, with_prediction)
    probs = probabilities(model)
    inner = df.select(*[F.col(f"`{k}`") for k in keep], *(extra or []),
                      *[p.alias(n) for p, n in zip(probs, names)])
    if not with_prediction:
        return inner
    return inner.withColumn("prediction", argmax_level([F.col(f"`{n}`") for n in names], names))


def log_odds(model: StoredModel, df: DataFrame, keep: list[str]) -> DataFrame:
    """Kept columns and the log-odds of each non-baseline level, named by the level."""
    names = [str(v) for v in model.levels[:-1]]
    return df.select(*[F.col(f"`{k}`") for k in keep], *[c.alias(n) for c, n in zip(logit_links(model), names)])


def score_arrow(model: StoredModel, df: DataFrame, keep: list[str], with_prediction: bool = True) -> DataFrame:
    """Score a boosted ensemble in Arrow batches with the packed model broadcast.

    ``df`` holds the kept columns and the features as ``_x0, _x1, ...`` in
    signature order. Kept columns pass through untouched.
    """
    spark = df.sparkSession
    names = [str(v) for v in model.levels]
    packed = ensemble_arrow.pack(model.trees, {c: i for i, c in enumerate(model.level_codes)}, model.features)
    shared = spark.sparkContext.broadcast(packed)
    n_feat = len(model.features)
    fields = [df.schema[k] for k in keep] + [T.StructField(n, T.DoubleType()) for n in names]
    if with_prediction:
        fields.append(T.StructField("prediction", T.StringType()))
    schema = T.StructType(fields)
    level_arr = np.asarray(names, dtype=object)
    margins_of, softmax_of = ensemble_arrow.margins, ensemble_arrow.softmax_rows

    def walk(batches):
        pe = shared.value
        for b in batches:
            x = np.column_stack(
                [b.column(f"_x{i}").to_numpy(zero_copy_only=False).astype(np.float64) for i in range(n_feat)]
            ) if b.num_rows else np.zeros((0, n_feat))
            probs = softmax_of(margins_of(pe, x))
            cols = [b.column(k) for k in keep] + [pa.array(probs[:, j], pa.float64()) for j in range(len(names))]
            if with_prediction:
                cols.append(pa.array(level_arr[np.argmax(probs, axis=1)] if b.num_rows else [], pa.string()))
            yield pa.RecordBatch.from_arrays(cols, names=schema.names)

    return spread(df).mapInArrow(walk, schema)
