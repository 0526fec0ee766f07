"""Phrases whose words occur together more often than apart, counted by Rabin-Karp fingerprints."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verdant.llm.text import byte_slices, find_words, flat_bytes, sums
from verdant.session import settle

# Sentence marks and line breaks end a piece of text; spaces and tabs part its words.
BREAK = np.zeros(256, bool)
BREAK[[*b".,;:!?", *range(10, 14)]] = True
PHRASE_WORD = ~BREAK
PHRASE_WORD[[9, 32]] = False

BASES = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93  # odd numbers have an inverse modulo 2^64
CHECK_BITS = 16
FILTER_BITS = 27
BLOCK_BITS = 20
SHARES = 16
GRAMS = "fingerprint long, count long, checksum long, source long"
FOUND = "lang string, phrase string, size int, fingerprint long, count long, whole boolean"


class Grams(NamedTuple):
    """All runs of n words of a batch of texts, with the batch's words to spell them."""

    prints: np.ndarray  # a fingerprint for each run, different for each language and length
    checks: np.ndarray  # further bits of hash
    first: np.ndarray  # the first word of each run
    text: np.ndarray  # the text of each run
    shorter: tuple[np.ndarray, ...]  # fingerprints of the run without its last and without its first word
    words: list[bytes]
    codes: np.ndarray

    def spell(self, run: int, n: int) -> str:
        at = self.first[run]
        return b" ".join([self.words[c] for c in self.codes[at : at + n]]).decode()


def _polynomials(hashes: np.ndarray, base: int) -> tuple[np.ndarray, np.ndarray]:
    """Prefix sums of (hash x base^place), and base^-place, all modulo 2^64."""
    powers, back = (np.multiply.accumulate(np.append(np.uint64(1), np.full(len(hashes), b, np.uint64))) for b in (base, pow(base, -1, 1 << 64)))
    return np.append(np.uint64(0), np.cumsum(hashes * powers[:-1], dtype=np.uint64)), back


def word_runs(langs: pa.Array, texts: pa.Array, n: int, bits: int) -> Grams:
    """Fingerprint every run of n words within a piece of text.

    The polynomial of any run is the difference of two prefix sums, moved to the beginning by
    base^-place. ``bits`` is the width of a fingerprint. The check bits come from other hashes of the words.
    """
    data, offsets = flat_bytes(texts)
    words = find_words(data, offsets, PHRASE_WORD, lower=True)
    distinct, total = words.distinct.to_pylist(), len(words.codes)
    of_text = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    piece = np.append(0, np.cumsum(BREAK[data]))[words.starts] + of_text
    own = np.array([xxhash.xxh64_intdigest(v) for v in langs.to_pylist()], np.uint64)[of_text]
    sides = [_polynomials(np.array([xxhash.xxh64_intdigest(w, seed) for w in distinct], np.uint64)[words.codes], base) for seed, base in enumerate(BASES)]

    def runs(starts: np.ndarray, size: int, side: int, width: int) -> np.ndarray:
        prefix, back = sides[side]
        value = (prefix[starts + size] - prefix[starts]) * back[starts] + own[starts] * np.uint64(2 * size + 1)
        value = (value ^ (value >> np.uint64(32))) * np.uint64(BASES[1])
        return (value ^ (value >> np.uint64(29))) >> np.uint64(64 - width)

    first = np.arange(max(0, total - n + 1))
    first = first[piece[first] == piece[first + n - 1]]
    shorter = (runs(first, n - 1, 0, bits), runs(first + 1, n - 1, 0, bits)) if n > 1 else ()
    return Grams(runs(first, n, 0, bits), runs(first, n, 1, CHECK_BITS), first, of_text[first], shorter, distinct, words.codes)


def _batches(batches: Iterator[pa.RecordBatch], n: int, bits: int) -> Iterator[tuple[pa.RecordBatch, Grams]]:
    for batch in batches:
        for part in byte_slices(batch, 2):
            yield part, word_runs(part.column(1), part.column(2), n, bits)


def count_runs(texts: DataFrame, n: int, bits: int, common: np.ndarray | None) -> DataFrame:
    """Fingerprints of runs of n words with their counts, the sum of their check bits, and the hash of one text that holds them.

    ``common`` marks fingerprints of n - 1 words that are frequent; a run with a rarer part cannot be frequent and is left out.
    """
    shared = texts.sparkSession.sparkContext.broadcast(common)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, grams in _batches(batches, n, bits):
            keep = np.ones(len(grams.prints), bool)
            if shared.value is not None:
                for below in grams.shorter:
                    keep &= marked(shared.value, below)
            at = np.flatnonzero(keep)
            _, place, inverse, count = np.unique(grams.prints[at], return_index=True, return_inverse=True, return_counts=True)
            sums = np.bincount(inverse, grams.checks[at], len(place)).astype(np.int64)
            order = np.argsort(place)  # neighbours come from one text, so their sources repeat and compress well
            at = at[place[order]]
            source = part.column(0).to_numpy()[grams.text[at]]
            yield pa.RecordBatch.from_arrays([pa.array(grams.prints[at].view(np.int64)), pa.array(count[order]), pa.array(sums[order]), pa.array(source)],
                                             names=["fingerprint", "count", "checksum", "source"])

    found = texts.mapInArrow(run, GRAMS)
    return found.groupBy("fingerprint").agg(F.sum("count").alias("count"), F.sum("checksum").alias("checksum"), F.max("source").alias("source"))


def marked(marks: np.ndarray, prints: np.ndarray) -> np.ndarray:
    """Whether the bit of each fingerprint is set."""
    bit = prints & np.uint64((len(marks) << 6) - 1)
    return (marks[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63))) & np.uint64(1) == 1


def marks_of(frequent: DataFrame, width: int = FILTER_BITS) -> np.ndarray:
    """A table of 2^width bits, with those of the given fingerprints set. Its size does not follow the data's.

    Tasks set the bits, each of its own blocks, so that the driver only puts finished blocks in their places.
    """
    words = 1 << (BLOCK_BITS - 6)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks: dict[int, np.ndarray] = {}
        for batch in batches:
            bits = np.unique(batch.column(0).to_numpy())
            for block in np.unique(bits >> BLOCK_BITS).tolist():
                own = bits[bits >> BLOCK_BITS == block].view(np.uint64)
                np.bitwise_or.at(blocks.setdefault(block, np.zeros(words, np.uint64)), ((own >> np.uint64(6)) % np.uint64(words)).astype(np.int64), np.uint64(1) << (own & np.uint64(63)))
        for block, own in blocks.items():
            yield pa.RecordBatch.from_arrays([pa.array([block], pa.int64()), pa.array([own.tobytes()], pa.binary())], names=["block", "bits"])

    bits = frequent.select(F.col("fingerprint").bitwiseAND(F.lit((1 << width) - 1)).alias("bit")).repartition(F.shiftright("bit", BLOCK_BITS))
    marks = np.zeros(1 << (width - 6), np.uint64)
    for row in bits.mapInArrow(run, "block long, bits binary").collect():
        first = row["block"] * words
        marks[first : first + words] = np.frombuffer(row["bits"], np.uint64)
    return marks


def spelt_runs(texts: DataFrame, frequent: DataFrame, longest: int, bits: int) -> DataFrame:
    """The phrase behind each frequent fingerprint, read from the text it points to.

    ``whole`` is false where the check bits of all occurrences do not add up to those of this
    phrase, that is, where different phrases share the fingerprint.
    """
    wanted = frequent.groupBy("source").agg(F.collect_list(F.struct("size", "fingerprint", "count", "checksum")).alias("wanted"))
    held = texts.join(wanted, "source").select("source", "lang", "text", "wanted")
    kinds = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("size", pa.int32()), ("fingerprint", pa.int64()), ("count", pa.int64()), ("whole", pa.bool_())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in byte_slices(batch, 2):
                wishes = part.column(3).flatten()
                row = np.repeat(np.arange(part.num_rows), pc.list_value_length(part.column(3)).to_numpy())
                size, prints, count, checksum = (pc.struct_field(wishes, name).to_numpy() for name in ("size", "fingerprint", "count", "checksum"))
                for n in range(1, longest + 1):
                    own = np.flatnonzero(size == n)
                    grams = word_runs(part.column(1), part.column(2), n, bits)
                    runs = {key: at for at, key in enumerate(zip(grams.text.tolist(), grams.prints.view(np.int64).tolist(), strict=True))}
                    at = np.array([runs[key] for key in zip(row[own].tolist(), prints[own].tolist(), strict=True)], np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [part.column(1).take(pa.array(row[own])), pa.array([grams.spell(i, n) for i in at], pa.string()), pa.array(size[own]), pa.array(prints[own]),
                         pa.array(count[own]), pa.array(checksum[own] == count[own] * grams.checks[at].astype(np.int64))], schema=kinds)

    return held.mapInArrow(run, FOUND)


def recounted_runs(texts: DataFrame, prints: np.ndarray, n: int, bits: int) -> DataFrame:
    """Count by their text the phrases that have one of the given fingerprints: (lang, phrase, count)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, grams in _batches(batches, n, bits):
            seen = Counter((part.column(1)[int(grams.text[i])].as_py(), grams.spell(i, n)) for i in np.flatnonzero(np.isin(grams.prints, prints)))
            yield pa.RecordBatch.from_arrays([pa.array([k[0] for k in seen], pa.string()), pa.array([k[1] for k in seen], pa.string()), pa.array(list(seen.values()), pa.int64())],
                                             names=["lang", "phrase", "count"])

    return texts.mapInArrow(run, "lang string, phrase string, count long").groupBy("lang", "phrase").agg(F.sum("count").alias("count"))


def frequent_phrases(texts: DataFrame, longest: int, least: int, bits: int = 64) -> DataFrame:
    """Every phrase of up to ``longest`` words that occurs at least ``least`` times in its language: (lang, phrase, size, count).

    Only fingerprints are counted. A phrase is spelt once it is known to be frequent.
    """
    common, counted = None, []
    for n in range(1, longest + 1):
        frequent = settle(count_runs(texts, n, bits, common).filter(F.col("count") >= least).withColumn("size", F.lit(n)))
        common = marks_of(frequent) if n < longest else None
        counted.append(frequent)
    spelt = settle(spelt_runs(texts, reduce(DataFrame.union, counted), longest, bits))
    found = [spelt.filter("whole").select("lang", "phrase", "size", "count")]
    # Different phrases under one fingerprint are rare: with 64 bits, a handful among 10^11 phrases.
    shared = spelt.filter("not whole").select("size", "fingerprint").toPandas()
    for n, own in shared.groupby("size"):
        again = recounted_runs(texts, own["fingerprint"].to_numpy(np.int64).view(np.uint64), int(n), bits)
        found.append(again.filter(F.col("count") >= least).select("lang", "phrase", F.lit(int(n)).alias("size"), "count"))
    return settle(reduce(DataFrame.union, found))


def word_totals(texts: DataFrame) -> DataFrame:
    """The number of words of each language: (lang, n)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in byte_slices(batch, 2):
                data, offsets = flat_bytes(part.column(2))
                inside = PHRASE_WORD[data]
                begins = inside & ~np.append(False, inside[:-1])
                firsts = offsets[:-1][np.diff(offsets) > 0]
                begins[firsts] = inside[firsts]
                yield pa.RecordBatch.from_arrays([part.column(1), pa.array(sums(begins, offsets))], names=["lang", "n"])

    return texts.mapInArrow(run, "lang string, n long").groupBy("lang").agg(F.sum("n").alias("n"))


def _part(first: Column | int, size: Column) -> Column:
    """Some of the words of a phrase, as a phrase."""
    return F.array_join(F.slice(F.split("phrase", " "), first, size), " ")


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, top: int = 2000, covered_percent: int = 50, bits: int = 64,
                 id: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words of each language that hold together best.

    Words are in lower case and phrases never cross a sentence mark or a line break. A phrase that
    occurs a times, of parts that occur l and r times, scores floor(1000000 a a / (l r)) at its
    weakest cut. It is left out when a longer frequent phrase holds it in ``covered_percent`` of its occurrences.

    One row per phrase: lang, rank from 1, phrase, a, l, r, n (all words of the language) and
    score. Ranks go by score, then a, then the phrase. A null language is ``und``, a null text
    empty. Repeated rows count each time. Other columns are not read.
    """
    texts = docs.select(F.xxhash64(id, lang, text).alias("source"), F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    known = frequent_phrases(texts, longest, least, bits)
    candidates = known.filter("size > 1").withColumnRenamed("count", "a")
    cuts = candidates.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).withColumns(
        {"head": _part(1, F.col("cut")), "tail": _part(F.col("cut") + 1, F.col("size") - F.col("cut"))})
    for side, name in (("head", "l"), ("tail", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(side), F.col("count").alias(name)), ["lang", side])
    exact = {name: F.col(name).cast("decimal(19,0)") for name in "alr"}
    score = F.call_function("div", exact["a"] * exact["a"] * F.lit(1000000).cast("decimal(7,0)"), exact["l"] * exact["r"])
    scored = cuts.groupBy("lang", "phrase", "size", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("weakest")).select("lang", "phrase", "a", "weakest.*")
    longer = candidates.filter("size > 2").withColumn("inner", F.explode(F.sequence(F.lit(2), F.col("size") - 1)))
    longer = longer.withColumn("first", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("inner") + 1)))
    held = longer.select("lang", "a", _part(F.col("first"), F.col("inner")).alias("phrase")).groupBy("lang", "phrase").agg(F.max("a").alias("within"))
    free = scored.join(held, ["lang", "phrase"], "left").filter(F.coalesce(100 * F.col("within") < covered_percent * F.col("a"), F.lit(True)))
    # Each share of a language is cut to its best first, so that few rows of it meet in one task.
    order = [F.desc("score"), F.desc("a"), "phrase"]
    share = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(SHARES))).orderBy(*order)
    leading = free.withColumn("rank", F.row_number().over(share)).filter(F.col("rank") <= top)
    ranked = leading.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).filter(F.col("rank") <= top)
    return ranked.join(F.broadcast(word_totals(texts)), "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
