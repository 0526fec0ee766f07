"""Global 1-based positions in a sort order without a single-partition window."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdant.session import settle

ROWS_PER_PARTITION = 1 << 33  # monotonically_increasing_id counts from partition * 2^33


def global_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add the 1-based position of each row in ``order`` (which must be total).

    The rows are sorted once and kept in the checkpoint folder with their places,
    so that every later step sees the same partitions. One count for each partition reaches the driver.
    """
    placed = settle(df.orderBy(*order).withColumn("_place", F.monotonically_increasing_id()))
    part = F.floor(F.col("_place") / ROWS_PER_PARTITION)
    counts = sorted(tuple(r) for r in placed.groupBy(part.alias("_part")).count().collect())
    before = accumulate((n for _, n in counts), initial=0)
    shifts = [(p, b - p * ROWS_PER_PARTITION + 1) for (p, _), b in zip(counts, before)]
    shifts = df.sparkSession.createDataFrame(shifts, "_part bigint, _shift bigint")
    return placed.join(shifts, part == F.col("_part")).withColumn(name, F.col("_place") + F.col("_shift")).drop("_place", "_part", "_shift")
