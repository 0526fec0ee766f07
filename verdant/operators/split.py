"""Exact, seeded, repeatable train/test split.

Rows are ordered by ``(md5('<seed>:<key>'), key)`` and the first
``floor(fraction * n)`` rows train. The order does not depend on how the
table is partitioned, so the split is repeatable on any cluster.

Finding the cut never funnels the table through one task: rows are counted
per hash prefix (at most 16**PREFIX_DIGITS groups), the group that holds rank
m is refined the same way until it holds few rows, and only that small group
is sorted. The split itself is then a plain filter on the cut ``(hash, key)``.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdant.functions.columns import hash_order_key
from verdant.sources.tables import assert_unique_key

PREFIX_DIGITS = 4
SMALL_GROUP = 200_000

HASH_COL = "_split_hash"


@dataclass(frozen=True)
class SplitCut:
    """Where the seeded order is cut: the m-th row's hash and key (None when m = 0)."""

    key: str
    seed: int
    n: int
    m: int
    cut_hash: str | None
    cut_key: object | None

    def hash_col(self) -> Column:
        return hash_order_key(self.key, self.seed)

    def is_train(self) -> Column:
        if self.m == 0:
            return F.lit(False)
        h = self.hash_col()
        k = F.col(self.key)
        return (h < F.lit(self.cut_hash)) | ((h == F.lit(self.cut_hash)) & (k <= F.lit(self.cut_key)))


def _locate(groups: list[tuple[str, int]], rank: int) -> tuple[str, int, int]:
    """Group holding the 1-based rank, the rank inside it, and the group's size."""
    before = 0
    for g, cnt in sorted(groups):
        if before + cnt >= rank:
            return g, rank - before, cnt
        before += cnt
    raise AssertionError("rank beyond the counted rows")


def find_cut(df: DataFrame, key: str, fraction: float = 0.75, seed: int = 123,
             check_key: bool = True) -> SplitCut:
    """Compute the cut of the seeded order; fails on a null or repeated key."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    if check_key:
        assert_unique_key(df, key)
    hashed = df.select(F.col(key), hash_order_key(key, seed).alias(HASH_COL))
    prefix = ""
    groups = None
    n = None
    rank = None
    while True:
        width = min(len(prefix) + PREFIX_DIGITS, 32)
        scope = hashed if not prefix else hashed.filter(F.col(HASH_COL).startswith(prefix))
        groups = [
            (r[0], r[1])
            for r in scope.groupBy(F.substring(HASH_COL, 1, width).alias("g")).count().collect()
        ]
        if n is None:
            n = sum(c for _, c in groups)
            m = math.floor(fraction * n)
            if m == 0:
                return SplitCut(key, seed, n, 0, None, None)
            rank = m
        prefix, rank, size = _locate(groups, rank)
        if size <= SMALL_GROUP or width == 32:
            break
    last = (
        hashed.filter(F.col(HASH_COL).startswith(prefix))
        .orderBy(F.col(HASH_COL).asc(), F.col(key).asc())
        .offset(rank - 1)
        .limit(1)
        .collect()[0]
    )
    return SplitCut(key, seed, n, m, last[HASH_COL], last[key])


def split_train(df: DataFrame, key: str, fraction: float = 0.75, seed: int = 123,
                cut: SplitCut | None = None) -> DataFrame:
    """Exactly floor(fraction * n) rows, all columns unchanged."""
    cut = cut or find_cut(df, key, fraction, seed)
    return df.filter(cut.is_train())


def split_test(df: DataFrame, key: str, fraction: float = 0.75, seed: int = 123,
               cut: SplitCut | None = None) -> DataFrame:
    """The exact complement of split_train."""
    cut = cut or find_cut(df, key, fraction, seed)
    return df.filter(~cut.is_train())


def with_split_flag(df: DataFrame, cut: SplitCut, name: str = "is_train") -> DataFrame:
    """Add a boolean column that is true on the training side of the cut."""
    return df.withColumn(name, cut.is_train())


def split_counts(df: DataFrame, key: str, fraction: float = 0.75, seed: int = 123) -> DataFrame:
    """Row counts of the training and test sides; both sides always appear."""
    cut = find_cut(df, key, fraction, seed)
    spark = df.sparkSession
    return spark.createDataFrame(
        [(True, cut.m), (False, cut.n - cut.m)], "is_train boolean, rows bigint"
    )


def split_class_counts(df: DataFrame, key: str, label: str, fraction: float = 0.75,
                       seed: int = 123) -> DataFrame:
    """Per (label, side): rows and their share of that side's rows."""
    cut = find_cut(df, key, fraction, seed)
    counted = (
        with_split_flag(df.select(key, label), cut)
        .groupBy(label, "is_train")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    side_total = F.when(F.col("is_train"), F.lit(cut.m)).otherwise(F.lit(cut.n - cut.m))
    return counted.select(
        F.col(label),
        "is_train",
        "rows",
        (F.col("rows") / side_total).alias("share"),
    )
