"""Documents packed into training sequences of a fixed number of tokens, with as few sequences as possible."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verdant.llm.text import byte_slices
from verdant.llm.tokens import TokenizerFile, encoder
from verdant.session import ensure_checkpoint_dir


SLICE_BYTES = 1 << 20  # text encoded at once
PIECE_FIELDS = "piece int, start long, length long, ids array<int>, _task int, _nth long"


def token_pieces(docs: DataFrame, tokenizer: TokenizerFile, capacity: int, end_id: int, id: str, text: str) -> DataFrame:
    """Each document's tokens and the end id, cut from the end into pieces of ``capacity``; the first piece takes the rest.

    ``_nth`` is a piece's number among those of its length in its task, ``_task``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for part in byte_slices(batch, 1, SLICE_BYTES):
                yield pieces(part, task, seen)

    def pieces(part: pa.RecordBatch, task: int, seen: np.ndarray) -> pa.RecordBatch:
        ids, bounds = encoder(tokenizer).encode(part.column(1))
        total = np.diff(bounds) + 1
        count = (total - 1) // capacity + 1
        row = np.repeat(np.arange(len(total)), count)
        piece = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        first = (total[row] - 1) % capacity + 1
        length, start = np.where(piece == 0, first, capacity), np.where(piece == 0, 0, first + (piece - 1) * capacity)
        order = np.argsort(length, kind="stable")
        run_start = np.searchsorted(length[order], length[order])
        nth = np.empty_like(length)
        nth[order] = seen[length[order]] + np.arange(len(order)) - run_start
        seen += np.bincount(length, minlength=capacity + 1)
        ended = pa.array(np.insert(ids, bounds[1:], end_id).astype(np.int32))
        lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(length)), pa.int32()), ended)
        return pa.RecordBatch.from_arrays([part.column(0).take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length), lists,
                                           pa.array(np.full(len(row), task), pa.int32()), pa.array(nth)], names=[id, *(f.split()[0] for f in PIECE_FIELDS.split(", "))])

    return docs.select(id, text).mapInArrow(run, f"`{id}` {docs.schema[id].dataType.simpleString()}, {PIECE_FIELDS}")


def best_two_fit(counts: np.ndarray, capacity: int) -> Iterator[tuple[int, list[int]]]:
    """Fill sequences from ``counts[length]`` pieces: yields (number of sequences, lengths in each of them).

    A sequence takes the largest piece that fits, again and again. Its smallest piece then
    gives way to two unpacked pieces, if these leave a smaller gap. The same filling is
    used for as many sequences as the counts allow, so the work follows the number of
    different lengths, not the number of documents.
    """
    left = counts.copy()
    while left.any():
        free, filling, gap = left.copy(), [], capacity
        while gap and len(fitting := np.flatnonzero(free[: gap + 1])):
            length = int(fitting[-1])
            filling.append(length)
            free[length] -= 1
            gap -= length
        if gap and filling:
            room = gap + filling[-1]
            lengths = np.arange(room + 1)
            below = np.maximum.accumulate(np.where(free[: room + 1] > 0, lengths, 0))  # largest free length up to each
            larger = np.flatnonzero(free[: room + 1])
            partner = below[np.minimum(room - larger, larger)]
            single = (partner == larger) & (free[larger] < 2)
            partner[single] = below[larger[single] - 1]
            total = np.where(partner > 0, larger + partner, 0)
            if len(total) and total.max() > filling[-1]:
                best = int(total.argmax())
                filling[-1:] = [int(larger[best]), int(partner[best])]
        lengths, times = np.unique(filling, return_counts=True)
        copies = int((left[lengths] // times).min())
        left[lengths] -= times * copies
        yield copies, filling


def plan_places(counts: np.ndarray, capacity: int) -> np.ndarray:
    """Where the pieces of each length go, by their number within the length.

    Rows of (length, first number, first sequence, first offset, pieces of this length in
    each sequence), sorted. There are at most some tens for each different length.
    """
    used, sequence, places = np.zeros(capacity + 1, np.int64), 0, []
    for copies, filling in best_two_fit(counts, capacity):
        offset = 0
        for length, times in zip(*np.unique(filling, return_counts=True), strict=True):
            places.append((length, used[length], sequence, offset, times))
            used[length] += copies * times
            offset += length * times
        sequence += copies
    return np.array(sorted(places), np.int64).reshape(-1, 5)


def pack(docs: DataFrame, tokenizer: TokenizerFile, capacity: int = 2048, end_id: int = 0, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Pack all documents, each followed by ``end_id``, into sequences of at most ``capacity`` tokens.

    Only documents longer than a sequence are cut. One row for each piece: id, piece
    (from 0), start (tokens of its document before it), length, ids (its tokens),
    sequence_id, and offset in the sequence. A sequence is the ids of its pieces by offset.

    A null or empty text is a piece of one token, the end id. Repeated rows are packed as
    often as they occur. An empty table gives no rows. Other columns are not read.

    Which lengths share a sequence is planned from the number of pieces of each length,
    at most ``capacity`` numbers. Pieces of one length are alike, so each finds its
    place from its number within its length. Tasks number their own pieces, and learn from the
    counts of all tasks where their numbers begin. The tokens are stored once, in the
    checkpoint folder, and not shuffled unless the tasks are too many to send them these beginnings.
    """
    spark, store = docs.sparkSession, f"{ensure_checkpoint_dir(docs.sparkSession)}/pieces-{uuid.uuid4().hex}"
    token_pieces(docs, tokenizer, capacity, end_id, id, text).write.parquet(f"{store}/tokens")
    pieces = spark.read.parquet(f"{store}/tokens")
    earlier = Window.partitionBy("length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    counted = pieces.groupBy("_task", "length").count().withColumn("first", F.coalesce(F.sum("count").over(earlier), F.lit(0)))
    # As a table with a known size, this is broadcast only while it is small.
    counted.groupBy("_task").agg(F.map_from_entries(F.collect_list(F.struct("length", "first"))).alias("_first"), F.map_from_entries(F.collect_list(F.struct("length", "count"))).alias("_count")).write.parquet(f"{store}/tasks")
    tasks = spark.read.parquet(f"{store}/tasks")
    counts = np.zeros(capacity + 1, np.int64)
    for row in tasks.select(F.explode("_count").alias("length", "n")).groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[row["length"]] = row["n"]
    plan = plan_places(counts, capacity)
    keys = (plan[:, 0] << 44) + plan[:, 1]

    @F.arrow_udf("sequence_id long, offset long")
    def place(length: pa.Array, number: pa.Array) -> pa.Array:
        length, number = length.to_numpy(), number.to_numpy()
        _, first, sequence, offset, times = plan[np.searchsorted(keys, (length << 44) + number, "right") - 1].T
        copy, nth = np.divmod(number - first, times)
        return pa.StructArray.from_arrays([pa.array(sequence + copy), pa.array(offset + nth * length)], names=["sequence_id", "offset"])

    numbered = pieces.join(tasks.select("_task", "_first"), "_task").withColumn("_number", F.try_element_at("_first", F.col("length")) + F.col("_nth"))
    return numbered.select(id, "piece", "start", "length", "ids", place("length", "_number").alias("_place")).select(id, "piece", "start", "length", "ids", "_place.*")
