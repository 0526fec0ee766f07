"""Document fingerprints whose likeness estimates the generalised Jaccard similarity of weighted words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\f\r"
SLOTS = 64
SHARE = 4  # a word's weight is drawn in shares of at most this
EMPTY = "0000"
FRACTION = 40  # bits below a slot's number that order the samples in it


def _uniform(bits: Column, low: int, width: int) -> Column:
    """A number strictly between 0 and 1 from some bits of a hash."""
    return (F.shiftrightunsigned(bits, low).bitwiseAND(F.lit((1 << width) - 1)) + 0.5) * 2.0**-width


def weighted_sample(term: Column, weight: Column) -> Column:
    """Consistent weighted sampling: over any set of weighted terms, the least value is a fair draw by weight.

    r and c are Gamma(2, 1) and b is uniform, all from hashes of the term. The weight is rounded
    down to a step exp(r (t - b)), the same for weights that are nearly alike, and the value is
    ln c - r (t - b + 1). Equal values therefore mean the same term at the same step.
    """
    first = F.xxhash64(term)
    second = F.xxhash64(first)
    r, b = -F.ln(_uniform(first, 0, 21) * _uniform(first, 21, 21)), _uniform(first, 42, 22)
    c = -F.ln(_uniform(second, 0, 32) * _uniform(second, 32, 32))
    return F.ln(c) - r * (F.when(weight == 1, F.lit(0)).otherwise(F.floor(F.ln(weight) / r + b)) - b + 1)


def _slot_and_sample(term: Column, weight: Column) -> Column:
    """One number that sorts by slot, then by sample. Samples lie between -250 and 4 for any number of words that fits in memory."""
    sample = (weighted_sample(term, weight) + 2048) * 2.0 ** (FRACTION - 12)
    return F.shiftleft(term.bitwiseAND(F.lit(SLOTS - 1)), FRACTION) + sample.cast("long")


def _slot(drawn: Column) -> Column:
    return F.shiftright(drawn, FRACTION)


def _digits() -> Column:
    """Four hex digits for each slot, from the sorted array ``drawn``, which holds one number for each filled slot."""
    digits = lambda v: F.lower(F.lpad(F.hex(F.pmod(F.xxhash64(v), F.lit(65535)) + 1), 4, "0"))
    gap = lambda v, i: (_slot(v) - F.coalesce(_slot(F.get("drawn", i - 1)), F.lit(-1)) - 1).cast("int")
    filled = F.transform("drawn", lambda v, i: F.concat(F.repeat(F.lit(EMPTY), gap(v, i)), digits(v)))
    return F.rpad(F.array_join(filled, ""), 4 * SLOTS, EMPTY)


def fingerprints(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The kept columns and ``fingerprint`` of every row: 64 slots of four hex digits each.

    A word weighs as much as it occurs. Its weight is cut into shares of at most 4, so that no slot
    carries much more than another. A hash deals the shares to the slots, and a slot holds the
    consistent weighted sample of its shares, or 0000 without any.
    ``likeness`` compares two fingerprints. All work stays within the row, so no data moves.

    One row per input row. Equal texts have equal fingerprints. A null text is an empty one,
    and a text without words counts as a single empty word. Other columns are not read.
    """
    names = [f"_keep{i}" for i in range(len(keep))]
    words = F.split(F.btrim(F.coalesce(F.col(text), F.lit("")), F.lit(SPACE)), f"[{SPACE}]+")
    rows = docs.select(*[F.col(f"`{k}`").alias(n) for k, n in zip(keep, names, strict=True)], F.sort_array(F.transform(words, lambda w: F.xxhash64(w))).alias("words"))
    # The last place of each run of equal words gives the word and, less the place before the run, its number.
    ends = F.filter(F.sequence(F.lit(0), F.size("words") - 1), lambda i: ~F.get("words", i).eqNullSafe(F.get("words", i + 1)))
    rows = rows.select(*names, "words", ends.alias("ends"))
    weight = lambda end, i: end - F.coalesce(F.get("ends", i - 1), F.lit(-1))
    shares = lambda end, i: F.transform(F.sequence(F.lit(0), F.floor((weight(end, i) - 1) / SHARE).cast("int")), lambda share: _slot_and_sample(
        F.xxhash64(F.get("words", end), share), F.least(F.lit(SHARE), weight(end, i) - SHARE * share)))
    draws = F.flatten(F.transform("ends", shares))
    rows = rows.select(*names, F.sort_array(draws).alias("drawn"))
    rows = rows.select(*names, F.filter("drawn", lambda v, i: (i == 0) | (_slot(v) != _slot(F.get("drawn", i - 1)))).alias("drawn"))
    return rows.select(*[F.col(n).alias(k) for k, n in zip(keep, names, strict=True)], _digits().alias("fingerprint"))


def likeness(one: Column, other: Column) -> Column:
    """The share of equal slots among those that either fingerprint fills: about the texts' generalised Jaccard similarity."""
    places = F.sequence(F.lit(1), F.lit(4 * SLOTS - 3), F.lit(4))
    part = lambda of, at: F.substring(of, at, F.lit(4))
    filled = F.filter(places, lambda p: (part(one, p) != EMPTY) | (part(other, p) != EMPTY))
    return F.size(F.filter(filled, lambda p: part(one, p) == part(other, p))) / F.size(filled)
