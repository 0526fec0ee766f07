"""Label levels, encoding and decoding, feature selection and packing, signatures."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verdant.functions.columns import nan_to_null
from verdant.functions.ranking import global_position


LISTED_LEVELS = 1000  # more levels than this are kept as a table and never reach the driver


def _levels(df: DataFrame, label: str) -> DataFrame:
    return df.select(F.col(label).alias("level")).filter(F.col("level").isNotNull()).distinct()


def class_levels(df: DataFrame, label: str) -> list:
    """Sorted distinct non-null labels, in the label's own type (binary order for text)."""
    return [r[0] for r in _levels(df, label).orderBy("level").collect()]


def few_levels(df: DataFrame, label: str) -> list | None:
    """The sorted levels, or None if there are more than LISTED_LEVELS."""
    rows = _levels(df, label).orderBy("level").limit(LISTED_LEVELS + 1).collect()
    return [r[0] for r in rows] if len(rows) <= LISTED_LEVELS else None


def class_levels_frame(df: DataFrame, label: str, base: int = 0) -> DataFrame:
    """One row per level: its code (base-based position) and the level. Any number of levels is numbered where it lies."""
    levels = few_levels(df, label)
    if levels is None:
        placed = global_position(_levels(df, label), [F.col("level")])
        return placed.select((F.col("position") - 1 + base).cast("int").alias("code"), "level")
    dtype = df.schema[label].dataType
    schema = T.StructType([T.StructField("code", T.IntegerType()), T.StructField("level", dtype)])
    return df.sparkSession.createDataFrame([(i + base, v) for i, v in enumerate(levels)], schema)


def encode_column(label: str, levels: list, base: int = 0):
    """Column expression: base + position of the label among the levels; null if unseen."""
    arr = F.array(*[F.lit(v) for v in levels])
    pos = F.array_position(arr, F.col(label))
    return F.when(pos > 0, (pos - 1 + base).cast("int"))


def label_encode(df: DataFrame, label: str, levels: list | None = None, base: int = 0,
                 out: str = "label_code") -> DataFrame:
    """Add the label's code; levels default to those of the whole frame.

    A few levels are looked up in place, without moving a row; many are joined by value.
    """
    levels = few_levels(df, label) if levels is None else levels
    if levels is not None:
        return df.withColumn(out, encode_column(label, levels, base))
    index = class_levels_frame(df, label, base).select(F.col("level").alias("_level"), F.col("code").alias("_code"))
    return df.join(index, F.col(label) == F.col("_level"), "left").withColumn(out, F.col("_code")).drop("_level", "_code")


def label_decode(df: DataFrame, code: str, levels: list, base: int = 0, out: str = "level") -> DataFrame:
    """Map codes back to level names; an unknown code gives null."""
    arr = F.array(*[F.lit(v) for v in levels])
    idx = (F.col(code) - base).cast("int")
    return df.withColumn(out, F.when((idx >= 0) & (idx < len(levels)), F.get(arr, idx)))


def decode_with_levels(codes: DataFrame, level_table: DataFrame) -> DataFrame:
    """Join (run_id, class_code) rows to a model_levels table; a missing code gives null.

    The level table holds one row per class per stored model, so it is small;
    Catalyst broadcasts it when its estimated size allows.
    """
    lv = level_table.select("run_id", F.col("code").alias("class_code"), "level")
    return codes.join(lv, ["run_id", "class_code"], "left")


def feature_select(df: DataFrame, label: str, key: str | None = None,
                   features: list[str] | None = None) -> DataFrame:
    """Every column but the label, in table order (or the key plus the given features)."""
    if features is None:
        return df.select(*[F.col(f"`{c}`") for c in df.columns if c != label])
    keep = ([key] if key else []) + [f for f in features if f != key]
    return df.select(*[F.col(f"`{c}`") for c in keep])


def feature_matrix(df: DataFrame, features: list[str], key: str, label: str,
                   levels: list | None = None, base: int = 0) -> DataFrame:
    """key, features as array<double> (NaN as null), and the encoded label."""
    return label_encode(df, label, levels, base, "_label_code").select(
        F.col(key),
        F.array(*[nan_to_null(F.col(f).cast("double")) for f in features]).alias("features"),
        F.col("_label_code").alias("label_code"),
    )


@dataclass(frozen=True)
class Signature:
    """Ordered model inputs (name, Spark type name) and the real per-class outputs."""

    inputs: tuple[tuple[str, str], ...]
    outputs: tuple[tuple[str, str], ...] = ()

    @property
    def names(self) -> list[str]:
        return [n for n, _ in self.inputs]

    def input_json(self) -> str:
        return json.dumps([{"type": t, "name": n} for n, t in self.inputs])

    def output_json(self) -> str:
        return json.dumps([{"type": t, "name": n} for n, t in self.outputs])

    @staticmethod
    def from_json(inputs: str, outputs: str | None = None) -> "Signature":
        ins = tuple((d["name"], d["type"]) for d in json.loads(inputs))
        outs = tuple((d["name"], d["type"]) for d in json.loads(outputs)) if outputs else ()
        return Signature(ins, outs)

    @staticmethod
    def of_frame(df: DataFrame, features: list[str], levels: list | None = None) -> "Signature":
        ins = tuple((f, df.schema[f].dataType.simpleString()) for f in features)
        outs = tuple((str(lv), "double") for lv in (levels or []))
        return Signature(ins, outs)


def signature_project(df: DataFrame, signature: Signature, keep: list[str] | None = None) -> DataFrame:
    """Select the signature's columns by exact name, in signature order, cast to its types.

    A missing column fails instead of silently becoming null.
    """
    present = set(df.columns)
    missing = [n for n in signature.names if n not in present]
    if missing:
        raise ValueError(f"input lacks signature columns {missing}")
    cols = [F.col(f"`{k}`") for k in (keep or [])]
    cols += [F.col(f"`{n}`").cast(t).alias(n) for n, t in signature.inputs]
    return df.select(*cols)


def stamp_version(df: DataFrame, version: int, name: str = "model_version") -> DataFrame:
    """Append a constant integer version column."""
    return df.withColumn(name, F.lit(int(version)).cast("int"))


def class_weights(df: DataFrame, label: str) -> DataFrame:
    """Per class: rows n_c and weight n / (K n_c), over rows with a label."""
    counts = df.filter(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    n, k = counts.agg(F.sum("rows"), F.count(F.lit(1))).first()
    if not k:
        return counts.withColumn("weight", F.lit(None).cast("double"))
    return counts.select(label, "rows", (F.lit(float(n)) / (F.lit(float(k)) * F.col("rows"))).alias("weight"))


def read_signature(spark: SparkSession, model_info: DataFrame, run_id: str) -> Signature:
    """The stored input and output signature of a run; fails if the run has no stored model."""
    rows = model_info.filter(F.col("run_id") == run_id).select("input_schema", "output_schema").limit(2).collect()
    if not rows:
        raise ValueError(f"run {run_id} has no stored model")
    return Signature.from_json(rows[0][0], rows[0][1])
