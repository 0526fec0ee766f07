"""Column profiles: counts, missing values, exact or approximate quartiles.

Exact quartiles interpolate at position 1 + (m - 1) q (type 7 of Hyndman and
Fan) and are resolved in a few bounded passes (``verdant.functions.quantiles``);
``column_summary_approx`` answers in one pass within a stated rank error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verdant.functions.columns import nan_to_null
from verdant.functions.quantiles import exact_quantiles

QUARTILES = [0.25, 0.5, 0.75]
NUMERIC = (T.LongType, T.IntegerType, T.ShortType, T.ByteType, T.DoubleType, T.FloatType, T.DecimalType)

SUMMARY_DDL = ("column string, type string, rows bigint, missing bigint, min double, q1 double, "
               "median double, mean double, q3 double, max double")


def _value(df: DataFrame, c: str):
    dt = df.schema[c].dataType
    v = F.col(f"`{c}`")
    if isinstance(dt, (T.DoubleType, T.FloatType)):
        return nan_to_null(v.cast("double"))
    return v.cast("double")


def _stats_struct(v, exact: bool, accuracy: int = 10000):
    if exact:
        qs = F.percentile(v, F.array(*[F.lit(q) for q in QUARTILES]))
    else:
        qs = F.percentile_approx(v, F.array(*[F.lit(q) for q in QUARTILES]), accuracy)
    return F.struct(
        F.min(v).alias("min"),
        F.get(qs, 0).cast("double").alias("q1"),
        F.get(qs, 1).cast("double").alias("median"),
        F.avg(v).alias("mean"),
        F.get(qs, 2).cast("double").alias("q3"),
        F.max(v).alias("max"),
    )


def _stack(df: DataFrame, cols: list[str], group: str | None = None) -> DataFrame:
    """Unpivot numeric columns to (group?, column, v) rows, NaN as null."""
    entries = F.array(*[F.struct(F.lit(c).alias("column"), _value(df, c).alias("v")) for c in cols])
    head = [F.col(f"`{group}`").alias("_g")] if group else []
    return df.select(*head, F.inline(entries))


def column_summary(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """One row per column, in table order.

    Counts come from one aggregation pass. Numeric columns get min, exact
    quartiles, mean and max over their non-missing values (NaN counts as
    missing), resolved by ``exact_quantiles`` without sorting a column in one
    task; other columns get counts only.
    """
    spark = df.sparkSession
    cols = cols or df.columns
    numeric = [c for c in cols if isinstance(df.schema[c].dataType, NUMERIC)]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        v = _value(df, c) if c in numeric else F.col(f"`{c}`")
        aggs.append(F.count_if(v.isNull()).alias(f"_m{i}"))
    counts = df.agg(*aggs).first()
    stats = {}
    if numeric:
        for r in exact_quantiles(_stack(df, numeric), ["column"]).collect():
            stats[r["column"]] = r
    out = []
    for i, c in enumerate(cols):
        s = stats.get(c)
        nums = (s["min"], s["q0"], s["q1"], s["mean"], s["q2"], s["max"]) if s is not None and s["m"] else (None,) * 6
        out.append((c, df.schema[c].dataType.simpleString(), counts["_rows"], counts[f"_m{i}"], *nums))
    return spark.createDataFrame(out, SUMMARY_DDL)


def column_summary_by_class(df: DataFrame, label: str, features: list[str]) -> DataFrame:
    """Per label value (null is its own group) and feature: counts and exact quartiles.

    Features are unpivoted to (group, column, value) rows, so every pass is
    keyed by (label, column) and partially aggregated map-side; a hot class
    spreads over as many reducers as there are features.
    """
    spark = df.sparkSession
    stacked = _stack(df, features, group=label)
    counts = stacked.groupBy("_g", "column").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("v").isNull()).alias("missing")
    ).collect()
    stats = {(r["_g"], r["column"]): r for r in exact_quantiles(stacked, ["_g", "column"]).collect()}
    order = {c: i for i, c in enumerate(features)}
    out = []
    for r in sorted(counts, key=lambda r: (r["_g"] is not None, r["_g"] or "", order[r["column"]])):
        s = stats.get((r["_g"], r["column"]))
        nums = (s["min"], s["q0"], s["q1"], s["mean"], s["q2"], s["max"]) if s is not None and s["m"] else (None,) * 6
        out.append((r["_g"], r["column"], r["rows"], r["missing"], *nums))
    dtype = df.schema[label].dataType.simpleString()
    ddl = (f"`{label}` {dtype}, column string, rows bigint, missing bigint, min double, q1 double, "
           "median double, mean double, q3 double, max double")
    return spark.createDataFrame(out, ddl)


def column_summary_approx(df: DataFrame, features: list[str], accuracy: int = 10000) -> DataFrame:
    """As column_summary for the given features, with bounded-memory approximate quartiles.

    ``percentile_approx`` with accuracy 10000 keeps rank error within m / 10000,
    inside a 0.001 m bound, and always returns an observed value.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(features):
        v = _value(df, c)
        aggs.append(F.count_if(v.isNull()).alias(f"_m{i}"))
        aggs.append(_stats_struct(v, exact=False, accuracy=accuracy).alias(f"_s{i}"))
    wide = df.agg(*aggs)
    entries = [
        F.struct(F.lit(i).alias("pos"), F.lit(c).alias("column"), F.col("_rows").alias("rows"),
                 F.col(f"_m{i}").cast("bigint").alias("missing"), F.col(f"_s{i}").alias("s"))
        for i, c in enumerate(features)
    ]
    return wide.select(F.inline(F.array(*entries))).orderBy("pos").select(
        "column", "rows", "missing", *[F.col(f"s.{n}").alias(n) for n in ["min", "q1", "median", "mean", "q3", "max"]]
    )
