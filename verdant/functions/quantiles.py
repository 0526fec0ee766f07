"""Exact type-7 quantiles without sorting a column in one task.

Quantile q of m sorted values is the value at position 1 + (m - 1) q,
interpolated between the neighbouring ranks. Each pass cuts the value range
that holds a wanted rank into cells, counts the rows of each cell and goes on
with the smallest and largest value of the cell that holds the rank. A cell of
equal values settles it, so ties of any size cost nothing. Measurements with a
few decimals take one or two passes.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CELLS = 4096


def _cell(v: Column, lo: Column, hi: Column) -> Column:
    """The cell of a value: 0 for the lowest, CELLS - 1 for the highest, in between by its place in the range."""
    place = F.nanvl((v / 2 - lo / 2) / (hi / 2 - lo / 2), F.lit(0.5))
    inner = F.least(F.lit(CELLS - 2), 1 + F.floor(place * (CELLS - 2)))
    return F.when(v == lo, 0).when(v == hi, CELLS - 1).otherwise(inner)


def in_ranges(stacked: DataFrame, groups: Sequence[str], value: str, bounds: DataFrame) -> DataFrame:
    """The rows whose value lies in a range of their group.

    The few ranges are sent to the rows. To meet by group, all values of a column would have to go to one task.
    """
    same = F.lit(True)
    for g in groups:
        same &= stacked[g].eqNullSafe(bounds[g])
    return stacked.join(F.broadcast(bounds), same & stacked[value].between(bounds["_lo"], bounds["_hi"]))


def exact_quantiles(stacked: DataFrame, groups: Sequence[str], value: str = "v",
                    qs: Sequence[float] = (0.25, 0.5, 0.75)) -> DataFrame:
    """Per group: m, min, mean, max and the exact quantiles ``q0, q1, ...``.

    ``stacked`` holds the group columns (at least one) and one double value
    column with missing values as null. The result has one row per group; of
    each pass, one row per group and wanted rank reaches the driver.
    """
    if not groups:
        raise ValueError("exact_quantiles needs at least one group column")
    spark, groups, v = stacked.sparkSession, list(groups), F.col(value)
    per_group = {
        tuple(row[g] for g in groups): row
        for row in stacked.groupBy(*groups).agg(
            F.count(v).alias("m"), F.min(v).alias("min"), F.avg(v).alias("mean"), F.max(v).alias("max")).collect()
    }
    position = {(g, q): 1 + (row["m"] - 1) * q for g, row in per_group.items() if row["m"] for q in qs}
    # (group, rank) -> (lowest value, highest value, rank within these)
    state = {(g, r): (per_group[g]["min"], per_group[g]["max"], r)
             for (g, _), at in position.items() for r in (math.floor(at), math.ceil(at))}
    types = ", ".join(f"`{g}` {stacked.schema[g].dataType.simpleString()}" for g in groups)
    while wide := {k: s for k, s in state.items() if s[0] != s[1]}:
        ranges = {r: i for i, r in enumerate({(g, lo, hi) for (g, _), (lo, hi, _) in wide.items()})}
        bounds = spark.createDataFrame([(*g, i, lo, hi) for (g, lo, hi), i in ranges.items()], f"{types}, _range int, _lo double, _hi double")
        within = in_ranges(stacked, groups, value, bounds)
        cells = within.groupBy("_range", _cell(v, F.col("_lo"), F.col("_hi")).alias("_cell")).agg(
            F.count("*").alias("n"), F.min(v).alias("lo"), F.max(v).alias("hi"))
        cells = cells.withColumn("upto", F.sum("n").over(Window.partitionBy("_range").orderBy("_cell")))
        asked = {(ranges[(g, lo, hi)], rank) for (g, _), (lo, hi, rank) in wide.items()}
        asked = spark.createDataFrame(sorted(asked), "_range int, _rank long")
        found = {(r["_range"], r["_rank"]): (r["lo"], r["hi"], r["_rank"] - r["upto"] + r["n"])
                 for r in cells.join(F.broadcast(asked), "_range").filter("_rank <= upto and _rank > upto - n").collect()}
        state |= {(g, r): found[ranges[(g, lo, hi)], rank] for (g, r), (lo, hi, rank) in wide.items()}
    out = []
    for g, row in per_group.items():
        values = [None] * len(qs)
        if row["m"]:
            for i, q in enumerate(qs):
                at = position[g, q]
                low, high = state[g, math.floor(at)][0], state[g, math.ceil(at)][0]
                values[i] = float(low + (at - math.floor(at)) * (high - low)) if low != high else float(low)
        out.append((*g, row["m"], row["min"], row["mean"], row["max"], *values))
    return spark.createDataFrame(out, f"{types}, m bigint, min double, mean double, max double, " + ", ".join(f"q{i} double" for i in range(len(qs))))
