"""Near-duplicate documents: SimHash fingerprints that differ in a few bits, found with covering bit masks."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant.llm.components import components
from verdant.llm.text import flat_bytes, map_texts
from verdant.session import settle

SEED = 42
BUCKET_BLOCK = 50_000


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of the text's word shingles: a bit is set if it is set in over half of their hashes."""
    joined = b" ".join(text.lower().split())
    if not joined:
        return 0
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts, ends = [0, *(gaps + 1).tolist()], [*gaps.tolist(), len(joined)]
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[a:b], SEED) for a, b in zip(starts, ends[shingle - 1 :] or ends[-1:], strict=False)])
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
    return int.from_bytes(np.packbits(2 * bits.sum(0, dtype=np.int64) > len(bits)).tobytes())


def fingerprints(docs: DataFrame, shingle: int, id: str, text: str, carried: tuple[str, ...] = ()) -> DataFrame:
    """Id and fingerprint (as a signed long) of every text, with the carried columns."""
    columns = [id, *carried, text]

    def kernel(part: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = flat_bytes(part.columns[-1])
        whole = data.tobytes()
        found = np.array([fingerprint(whole[a:b], shingle) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)], np.uint64)
        return pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(found.view(np.int64))], names=[*columns[:-1], "fingerprint"])

    kinds = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in columns[:-1])
    return map_texts(docs, columns, kernel, f"{kinds}, fingerprint long")


def covering_masks(radius: int) -> list[int]:
    """Bit masks such that any two 64-bit numbers that differ in at most ``radius`` bits agree under one of them.

    Each bit position has a vector over {0, 1} of radius + 1 places. For each nonzero vector v,
    a mask keeps the positions whose vector has an odd overlap with v. Up to ``radius``
    differing positions leave some v that overlaps all their vectors evenly, and its mask
    hides every difference. With vectors dealt in turn, a mask keeps about 32 positions.
    """
    size = 1 << (radius + 1)
    vectors = [1 + position % (size - 1) for position in range(64)]
    return [sum(1 << position for position, own in enumerate(vectors) if (own & v).bit_count() & 1) for v in range(1, size)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _forest(members: np.ndarray, radius: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that join what lies within ``radius``, fewer than there are members.

    Each found member leaves the rest, so a dense bucket takes about linear time.
    """
    found, rest, todo = [], members, []
    while len(rest):
        if not todo:
            todo, rest = [rest[0]], rest[1:]
        own = todo.pop()
        near = np.bitwise_count(rest ^ own) <= radius
        if near.any():
            reached = rest[near]
            found.append((reached, np.full(len(reached), own)))
            todo.extend(reached)
            rest = rest[~near]
    return found


def _buckets(batches: Iterator[pa.RecordBatch], most: int | None) -> Iterator[tuple[np.ndarray, np.ndarray, int | None]]:
    """Sorted rows (bucket, fingerprint) as whole buckets, or as numbered blocks of a bucket of more than ``most`` members."""
    keys, members, split, block = np.zeros(0, np.int64), np.zeros(0, np.uint64), None, 0
    for batch in chain(batches, [None]):
        if batch is not None:
            keys = np.concatenate([keys, batch.column(0).to_numpy()])
            members = np.concatenate([members, batch.column(1).to_numpy().view(np.uint64)])
        if split is not None:
            own = int(np.searchsorted(keys, split, "right"))
            while own >= most or own and (batch is None or own < len(keys)):
                size = min(most, own)
                yield keys[:size], members[:size], block
                keys, members, own, block = keys[size:], members[size:], own - size, block + 1
            if own or not len(keys):
                continue
            split = None
        stop = len(keys) if batch is None or not len(keys) else int(np.searchsorted(keys, keys[-1]))
        if stop:
            yield keys[:stop], members[:stop], None
            keys, members = keys[stop:], members[stop:]
        if most and len(keys) > most:
            split, block = keys[0], 0


def _links(keys: np.ndarray, members: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the near members of each bucket."""
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    sizes = np.diff(np.append(starts, len(keys)))
    pairs = starts[sizes == 2]
    near = pairs[np.bitwise_count(members[pairs] ^ members[pairs + 1]) <= radius]
    found = [(members[near], members[near + 1])]
    for start, size in zip(starts[sizes > 2], sizes[sizes > 2], strict=True):
        found += _forest(members[start : start + size], radius)
    a, b = zip(*found, strict=True)
    return np.concatenate(a), np.concatenate(b)


def link_buckets(rows: DataFrame, radius: int, most: int | None = None) -> DataFrame:
    """Links (a, b, null) within each bucket of ``rows`` (bucket, fingerprint).

    A bucket of more than ``most`` members is not compared yet. Its members come back as
    (bucket, fingerprint, block), dealt into blocks of ``most``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, members, block in _buckets(batches, most):
            a, b = _links(keys, members, radius) if block is None else (keys, members)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64)), pa.array([block] * len(a), pa.int64())],
                                             names=["a", "b", "block"])

    return rows.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(run, "a long, b long, block long")


def near_links(distinct: DataFrame, radius: int, most: int = BUCKET_BLOCK) -> DataFrame:
    """Links (a, b) that join all fingerprints within ``radius`` bits, directly or over others.

    Every fingerprint stands in one bucket for each covering mask, so each near pair
    shares a bucket. Blocks of a very large bucket are compared two by two in tasks of their own.
    """
    buckets = F.array(*[F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(_signed(mask)))) for i, mask in enumerate(covering_masks(radius))])
    found = settle(link_buckets(distinct.select(F.explode(buckets).alias("bucket"), "fingerprint"), radius, most))
    links, blocks = found.filter("block is null").select("a", "b"), found.filter("block is not null")
    if blocks.isEmpty():
        return links
    last = blocks.groupBy("a").agg(F.max("block").alias("last"))
    other = blocks.join(last, "a").withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), "last")))
    two = other.select(F.xxhash64("a", F.least("block", "other"), F.greatest("block", "other")).alias("bucket"), F.col("b").alias("fingerprint"))
    return links.union(link_buckets(two, radius).select("a", "b"))


def _grouped(prints: DataFrame, first: str, radius: int) -> DataFrame:
    """For each fingerprint, the least ``first`` of all rows in its group: (fingerprint, least)."""
    distinct = settle(prints.groupBy("fingerprint").agg(F.min(first).alias("own")))
    roots = components(near_links(distinct.select("fingerprint"), radius)).withColumnRenamed("node", "fingerprint")
    rooted = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    return rooted.join(rooted.groupBy("root").agg(F.min("own").alias("least")), "root").select("fingerprint", "least")


def simhash_groups(docs: DataFrame, radius: int = 4, shingle: int = 4, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose SimHash fingerprints differ in at most ``radius`` bits, directly or over others.

    One row per input row: id, fingerprint (16 hex digits) and component_id, the smallest id
    in its group. A text of fewer than ``shingle`` words is one shingle. A text without
    words, or a null one, has fingerprint zero and is grouped like any other. Repeated
    rows share a group. A null id never names a group that has another. Other columns are not read.

    Equal fingerprints are one before any comparison, so thousands of exact copies cost no more than one text.
    """
    prints = settle(fingerprints(docs, shingle, id, text))
    groups = _grouped(prints.withColumnRenamed(id, "_id"), "_id", radius)
    return prints.join(groups, "fingerprint").select(
        id, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("least").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, radius: int = 4, shingle: int = 4, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Keep one document of each group of ``simhash_groups``, the one with the smallest id, with all its columns.

    Rows that repeat an id are told apart by a hash of the text; of equal ones, one stays.
    Ids that are null come last.
    """
    keys = {"_none": F.col(id).isNull(), "_id": F.coalesce(F.col(id), F.lit(0).cast(docs.schema[id].dataType)), "_text": F.xxhash64(text)}
    keyed = docs.select(*[value.alias(name) for name, value in keys.items()], F.col(text).alias("_body"))
    prints = settle(fingerprints(keyed, shingle, "_none", "_body", ("_id", "_text")))
    kept = _grouped(prints.select("fingerprint", F.struct(*keys).alias("own")), "own", radius).select("least.*").distinct()
    # The rows travel as one struct, so that no column of theirs can clash with the keys.
    rows = docs.select(F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("_row"), *[value.alias(name) for name, value in keys.items()])
    return rows.join(kept, list(keys), "left_semi").dropDuplicates(list(keys)).select("_row.*")
