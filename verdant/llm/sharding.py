"""Shards of near equal bytes: records hash to fixed virtual slots, and a stored map deals the slots to shards."""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.llm.durable import number_within
from verdant.session import settle

SLOTS = 4096
MAP_SCHEMA = "version int, virtual_slot int, shard int, bytes long"


def virtual_slot(id: str, slots: int = SLOTS) -> F.Column:
    """The slot of a record, fixed for good by its id."""
    return F.pmod(F.xxhash64(F.col(id)), F.lit(slots)).cast("int")


def slot_bytes(sized: DataFrame) -> dict[int, int]:
    """Bytes in each virtual slot; at most as many numbers as there are slots."""
    return {r["virtual_slot"]: r["bytes"] for r in sized.groupBy("virtual_slot").agg(F.sum("size").alias("bytes")).collect()}


def new_map(bytes_of: dict[int, int], shards: int, slots: int = SLOTS) -> list[tuple[int, int, int, int]]:
    """First version of a map: the heaviest slots go first, each to the shard with the fewest bytes so far."""
    load = [(0, shard) for shard in range(shards)]
    rows = []
    for slot in sorted(range(slots), key=lambda s: (-bytes_of.get(s, 0), s)):
        total, shard = heapq.heappop(load)
        rows.append((1, slot, shard, bytes_of.get(slot, 0)))
        heapq.heappush(load, (total + bytes_of.get(slot, 0), shard))
    return sorted(rows)


def rebalanced(rows: list[tuple[int, int, int, int]], bytes_of: dict[int, int], shards: int) -> list[tuple[int, int, int, int]]:
    """Next version of a map for new sizes or more shards. Shards above the mean give up slots as long as they stay above it; these go to the emptiest shards."""
    version, slots = max(r[0] for r in rows) + 1, {r[1]: r[2] for r in rows}
    if shards < max(slots.values()) + 1:
        raise ValueError(f"the map already deals slots to more than {shards} shards")
    load = [0] * shards
    for slot, shard in slots.items():
        load[shard] += bytes_of.get(slot, 0)
    mean, moving = sum(load) / shards, []
    for slot in sorted(slots, key=lambda s: (-bytes_of.get(s, 0), s)):
        size = bytes_of.get(slot, 0)
        if size and load[slots[slot]] - size >= mean:
            load[slots[slot]] -= size
            moving.append(slot)
    for slot in moving:
        slots[slot] = load.index(min(load))
        load[slots[slot]] += bytes_of[slot]
    return [(version, slot, slots[slot], bytes_of.get(slot, 0)) for slot in sorted(slots)]


def store_map(spark: SparkSession, rows: list[tuple[int, int, int, int]], folder: str) -> None:
    """Add a version of the map to the Parquet table in ``folder``; earlier versions stay readable."""
    spark.createDataFrame(rows, MAP_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def load_map(spark: SparkSession, folder: str, version: int | None = None) -> list[tuple[int, int, int, int]]:
    """A stored version of the map, by default the newest."""
    table = spark.read.schema(MAP_SCHEMA).parquet(folder)
    version = version or table.agg(F.max("version")).first()[0]
    return sorted(tuple(r) for r in table.filter(F.col("version") == version).collect())


def sized_records(docs: DataFrame, id: str = "doc_id", text: str = "text", slots: int = SLOTS, overhead: int = 8) -> DataFrame:
    """Id, size, text_crc32 and virtual_slot of every record, computed once."""
    content = F.coalesce(F.col(text), F.lit("")).cast("binary")
    return settle(docs.select(F.col(id), (F.octet_length(content) + overhead).cast("long").alias("size"),
                              F.crc32(content).alias("text_crc32"), virtual_slot(id, slots).alias("virtual_slot")))


def assign_shards(sized: DataFrame, rows: list[tuple[int, int, int, int]]) -> DataFrame:
    """Add ``shard`` from a map, and ``slot``, the record's place in its shard, gapless from 0.

    One row per record of ``sized_records``. A record with a null id has the slot of null.
    Records that repeat an id share a virtual slot and so a shard. An empty table gives no rows.
    """
    shard_of = F.array(*[F.lit(r[2]) for r in sorted(rows, key=lambda r: r[1])])
    dealt = sized.withColumn("shard", F.element_at(shard_of, F.col("virtual_slot") + 1))
    return number_within(dealt, "shard", "slot")
