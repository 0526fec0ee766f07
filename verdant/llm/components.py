"""Connected components of a table of links, by rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant.session import settle



def _hung_on_least(links: DataFrame, own: bool) -> DataFrame:
    """Links (a, b), a's neighbours, hung on the least of a and its neighbours. ``own`` hangs a itself too."""
    least = links.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    moved = links.filter("b > a" if not own else "b < a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", F.col("least").alias("b"))) if own else moved


def components(links: DataFrame) -> DataFrame:
    """For each node in ``links`` (a, b), except the least of its component: (node, root), the root being the least.

    Rounds alternate between hanging a node's larger and its smaller neighbours on its least
    neighbour, until every component is a star. Both steps take minima, which combine
    before the shuffle, so a node with very many links is no burden. Nulls are not links.
    """
    kept = settle(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct())
    state = None
    while True:
        seen = kept.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state or not seen[0]:
            return kept.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = seen
        both = kept.union(kept.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _hung_on_least(both, own=False).filter("a > b").distinct()
        kept = settle(_hung_on_least(large, own=True).filter("a > b").distinct())
