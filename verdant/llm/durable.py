"""Row numbers within groups of any size."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant.session import settle

ROWS_PER_PARTITION = 1 << 33  # monotonically_increasing_id counts from partition * 2^33


def number_within(df: DataFrame, group: str, name: str) -> DataFrame:
    """Add the long column ``name``: each row's place among the rows of its group, gapless from 0.

    Groups may be of any size: rows are dealt by ranges of (group, row), so that a large
    group covers several partitions. The driver sees one row for each group in each
    partition, which is about one per partition. Meant for few groups, such as shards, and
    for a frame from ``settle``, whose rows keep their order when they are read again.
    """
    dealt = settle(df.withColumn("_row", F.monotonically_increasing_id()).repartitionByRange(group, "_row").sortWithinPartitions(group)
                   .withColumn("_place", F.monotonically_increasing_id()))
    part = F.floor(F.col("_place") / ROWS_PER_PARTITION)
    counts = dealt.groupBy(part.alias("_part"), F.col(group).alias("_group")).agg(F.min("_place").alias("first"), F.count("*").alias("n")).collect()
    seen: Counter = Counter()
    shifts = []
    for row in sorted(counts, key=lambda r: r["first"]):
        shifts.append((row["_part"], row["_group"], row["first"] - seen[row["_group"]]))
        seen[row["_group"]] += row["n"]
    kind = dealt.schema[group].dataType.simpleString()
    shifts = df.sparkSession.createDataFrame(shifts, f"_part bigint, _group {kind}, _shift bigint")
    return (dealt.join(shifts, (part == F.col("_part")) & (F.col(group) == F.col("_group")))
            .withColumn(name, F.col("_place") - F.col("_shift")).select(*df.columns, name))
