"""Stored models as tables.

A model lives in four tables keyed by ``run_id``: ``nodes`` (boosted trees),
``coefficients`` (logits), ``levels`` (class code -> level) and ``metadata``
(kind, model name, creation time, input and output signature, params). The
workload's shared tables (``tree_nodes``, ``coefficients``, ``model_levels``,
``model_info``) hold many models in this layout; ``model_save`` writes one
model's rows under a folder, and ``load_model`` reads either form back into a
small driver-side object, checked for structure.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verdant.functions.trees import Node, validate_tree
from verdant.operators.prepare import Signature
from verdant.sources.tables import is_path, local_rows, read_table, target_exists

NODE_COLUMNS = ["round", "class_code", "node_id", "feature", "threshold", "missing_left", "leaf_value", "gain", "cover"]

NODES_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("round", T.IntegerType()),
        T.StructField("class_code", T.IntegerType()),
        T.StructField("node_id", T.LongType()),
        T.StructField("feature", T.StringType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("missing_left", T.BooleanType()),
        T.StructField("leaf_value", T.DoubleType()),
        T.StructField("gain", T.DoubleType()),
        T.StructField("cover", T.DoubleType()),
    ]
)
COEF_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("class_code", T.IntegerType()),
        T.StructField("term", T.StringType()),
        T.StructField("estimate", T.DoubleType()),
    ]
)
LEVELS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("code", T.IntegerType()),
        T.StructField("level", T.StringType()),
    ]
)
INFO_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("input_schema", T.StringType()),
        T.StructField("output_schema", T.StringType()),
        T.StructField("params", T.MapType(T.StringType(), T.StringType())),
    ]
)

BOOSTED = "boosted_trees"
LOGIT = "multinomial_logit"


@dataclass
class ModelTables:
    """The four model tables, each possibly holding many runs."""

    nodes: DataFrame
    coefficients: DataFrame
    levels: DataFrame
    info: DataFrame

    @staticmethod
    def from_folder(spark: SparkSession, folder: str) -> "ModelTables":
        """The shared tables of an exported workload folder."""
        return ModelTables(
            read_table(spark, folder, "tree_nodes"),
            read_table(spark, folder, "coefficients"),
            read_table(spark, folder, "model_levels"),
            read_table(spark, folder, "model_info"),
        )

    def with_trained(self, spark: SparkSession, workspace: str) -> "ModelTables":
        """These tables and the models that training runs have added to a workspace."""
        own = f"{workspace.rstrip('/')}/model_tables"
        if not target_exists(spark, f"{own}/model_info.parquet"):
            return self
        new = ModelTables.from_folder(spark, own)
        return ModelTables(*(getattr(self, t).unionByName(getattr(new, t)) for t in ("nodes", "coefficients", "levels", "info")))

    @staticmethod
    def from_saved(spark: SparkSession, path: str) -> "ModelTables":
        """Tables written by ``model_save`` under one folder."""
        base = path.rstrip("/")
        return ModelTables(
            spark.read.parquet(f"{base}/nodes"),
            spark.read.parquet(f"{base}/coefficients"),
            spark.read.parquet(f"{base}/levels"),
            spark.read.parquet(f"{base}/metadata"),
        )


@dataclass
class StoredModel:
    """A model restored to the driver: small by construction and checked on load."""

    run_id: str
    kind: str
    model_name: str
    created_at: object
    signature: Signature
    levels: list  # level names in code order
    level_codes: list  # the stored codes, same order
    params: dict = field(default_factory=dict)
    trees: dict = field(default_factory=dict)  # (round, class_code) -> {node_id: Node}
    coefficients: dict = field(default_factory=dict)  # (class_code, term) -> estimate

    @property
    def features(self) -> list[str]:
        return self.signature.names

    @property
    def n_trees(self) -> int:
        return len(self.trees)

    def rounds(self) -> int:
        return 1 + max((r for r, _ in self.trees), default=-1)


def load_model(tables: ModelTables, run_id: str, validate: bool = True) -> StoredModel:
    """Restore one run's model; fails if the run has no stored model or its trees are malformed."""
    info = tables.info.filter(F.col("run_id") == F.lit(run_id)).collect()
    if not info:
        raise ValueError(f"run {run_id} has no stored model")
    meta = info[0]
    lv = sorted(
        (r["code"], r["level"]) for r in tables.levels.filter(F.col("run_id") == F.lit(run_id)).select("code", "level").collect()
    )
    sig = Signature.from_json(meta["input_schema"], meta["output_schema"])
    model = StoredModel(
        run_id=run_id,
        kind=meta["kind"],
        model_name=meta["model_name"],
        created_at=meta["created_at"],
        signature=sig,
        levels=[v for _, v in lv],
        level_codes=[c for c, _ in lv],
        params=dict(meta["params"] or {}),
    )
    if model.kind == BOOSTED:
        nodes_df = tables.nodes.filter(F.col("run_id") == F.lit(run_id)).select(*NODE_COLUMNS)
        rows = nodes_df.collect()
        trees: dict = {}
        for r in rows:
            trees.setdefault((r["round"], r["class_code"]), {})[r["node_id"]] = Node(
                r["node_id"], r["feature"], r["threshold"], r["missing_left"], r["leaf_value"], r["gain"], r["cover"]
            )
        if validate:
            for key, nodes in trees.items():
                validate_tree(nodes, f"run {run_id} tree {key}")
        model.trees = trees
    else:
        coef = tables.coefficients.filter(F.col("run_id") == F.lit(run_id)).collect()
        model.coefficients = {(r["class_code"], r["term"]): r["estimate"] for r in coef}
    if not model.trees and not model.coefficients:
        raise ValueError(f"run {run_id} has no stored model")
    return model


def model_frames(spark: SparkSession, *models: StoredModel) -> ModelTables:
    """The models' rows as the four tables."""
    nodes = [
        (model.run_id, rnd, cls, n.node_id, n.feature, n.threshold, n.missing_left, n.leaf_value, n.gain, n.cover)
        for model in models
        for (rnd, cls), tree in sorted(model.trees.items())
        for n in sorted(tree.values(), key=lambda n: n.node_id)
    ]
    coefs = [(model.run_id, int(c), t, float(e)) for model in models for (c, t), e in sorted(model.coefficients.items())]
    levels = [(model.run_id, c, str(v)) for model in models for c, v in zip(model.level_codes, model.levels)]
    now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    info = [(model.run_id, model.kind, model.model_name, model.created_at or now, model.signature.input_json(),
             model.signature.output_json(), {k: str(v) for k, v in model.params.items()}) for model in models]
    return ModelTables(
        local_rows(spark, nodes, NODES_SCHEMA),
        local_rows(spark, coefs, COEF_SCHEMA),
        local_rows(spark, levels, LEVELS_SCHEMA),
        local_rows(spark, info, INFO_SCHEMA),
    )


def model_save(spark: SparkSession, model: StoredModel, path: str) -> None:
    """Write the model's node, coefficient, level and metadata tables under ``path``.

    Each table is replaced, so saving the same model twice keeps one copy.
    The output signature lists one double per class, as the model really emits.
    """
    if not is_path(path):
        raise ValueError("model_save expects a folder path")
    if not model.signature.outputs:
        model.signature = Signature(model.signature.inputs, tuple((str(v), "double") for v in model.levels))
    frames = model_frames(spark, model)
    base = path.rstrip("/")
    frames.nodes.write.mode("overwrite").parquet(f"{base}/nodes")
    frames.coefficients.write.mode("overwrite").parquet(f"{base}/coefficients")
    frames.levels.write.mode("overwrite").parquet(f"{base}/levels")
    frames.info.write.mode("overwrite").parquet(f"{base}/metadata")


def append_model(spark: SparkSession, model: StoredModel, tables_root: str, *more: StoredModel) -> None:
    """Add the rows of one or more models to shared model tables under a folder (one table per kind of row)."""
    frames = model_frames(spark, model, *more)
    base = tables_root.rstrip("/")
    frames.nodes.write.mode("append").parquet(f"{base}/tree_nodes.parquet")
    frames.coefficients.write.mode("append").parquet(f"{base}/coefficients.parquet")
    frames.levels.write.mode("append").parquet(f"{base}/model_levels.parquet")
    frames.info.write.mode("append").parquet(f"{base}/model_info.parquet")
