"""Quality rules for texts, with repeated passages found by a suffix array over each text's words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from verdant.llm.text import PLAIN_WORD, byte_slices, find_words, flat_bytes, map_texts, sums

FIGURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
           "n_covered long, longest_repeat long, base_failed boolean, kept boolean")
SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True


def suffix_array(codes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes of all texts in sorted order, those of one text together, and the common prefix of each with the one before.

    Prefixes are doubled in length, and only suffixes that still have an equal are sorted
    again. Common prefixes of fewer than 4 words count as 0.
    """
    n = len(codes)
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    end = bounds[owner + 1]
    rank, levels, active, key, length = np.zeros(n, np.int64), [], np.arange(n), owner * (int(codes.max(initial=0)) + 1) + codes, 1
    while len(active):
        order = np.lexsort((key, rank[active])) if levels else np.argsort(key, kind="stable")
        active, key, old = active[order], key[order], rank[active[order]]
        place = np.arange(len(active))
        first_old, first_new = np.ones(len(active), bool), np.ones(len(active), bool)
        first_old[1:] = old[1:] != old[:-1]
        first_new[1:] = first_old[1:] | (key[1:] != key[:-1])
        rank[active] = old + np.maximum.accumulate(place * first_new) - np.maximum.accumulate(place * first_old)
        levels.append(rank.copy())
        alone = first_new & np.append(first_new[1:], True)
        active = active[~alone]
        following = active + length
        key = np.where(following < end[active], rank[np.minimum(following, n - 1)], -1)
        length *= 2
    suffixes = np.empty(n, np.int64)
    suffixes[rank] = np.arange(n)
    common = np.zeros(n, np.int64)
    if len(levels) > 2:
        pairs = np.flatnonzero(levels[2][suffixes[1:]] == levels[2][suffixes[:-1]]) + 1
        a, b, shared = suffixes[pairs - 1], suffixes[pairs], np.zeros(len(pairs), np.int64)
        for k in range(len(levels) - 1, -1, -1):
            at, to = a + shared, b + shared
            inside = (at < end[a]) & (to < end[b])
            same = inside & (levels[k][np.minimum(at, n - 1)] == levels[k][np.minimum(to, n - 1)])
            shared += same * (1 << k)
        common[pairs] = shared
    return suffixes, common


def longest_repeats(codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each word, the length of the longest passage from there that its text holds again; 0 below 4 words.

    A suffix shares its longest repeat with a neighbour in the suffix array.
    """
    suffixes, common = suffix_array(codes, bounds)
    longest = np.zeros(len(codes), np.int64)
    longest[suffixes] = np.maximum(common, np.append(common[1:], 0))
    return longest


def covered_by(longest: np.ndarray, least: int) -> np.ndarray:
    """Which words lie in the union of all maximal repeated passages of ``least`` words or more."""
    starts = np.flatnonzero(longest >= least)
    depth = np.zeros(len(longest) + 1, np.int64)
    np.add.at(depth, starts, 1)
    np.add.at(depth, starts + longest[starts], -1)
    return np.cumsum(depth[:-1]) > 0


def _duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def quality_figures(column: pa.Array, min_words: int, max_repeat_percent: float, min_passage: int,
                    max_covered: float, max_passage: int, max_passage_share: float) -> list[np.ndarray]:
    """The columns of ``FIGURES`` for a batch of texts."""
    data, offsets = flat_bytes(column)
    words = find_words(data, offsets, PLAIN_WORD)
    n_words = np.diff(words.bounds)
    longest = longest_repeats(words.codes, words.bounds)
    n_repeat, covered = (sums(covered_by(longest, least), words.bounds) for least in (5, min_passage))
    passages = np.where(longest >= min_passage, longest, 0)
    top = np.zeros(len(n_words), np.int64)
    some = n_words > 0
    top[some] = np.maximum.reduceat(passages, words.bounds[:-1][some]) if some.any() else 0
    characters = PLAIN_WORD[data] & ((data & 0xC0) != 0x80)
    several = sums(data == 10, offsets) > 0
    lines = np.array([_duplicate_lines(data[offsets[i] : offsets[i + 1]].tobytes()) if several[i] else 0 for i in range(len(n_words))], np.int64)
    failed = (n_words < min_words) | (100 * n_repeat > max_repeat_percent * n_words)
    kept = ~failed & (covered <= max_covered * n_words) & (top <= np.maximum(max_passage, max_passage_share * n_words))
    return [n_words, sums(characters, offsets), sums(SYMBOLS[data], offsets), lines, n_repeat, covered, top, failed, kept]


def quality_rules(docs: DataFrame, id: str = "doc_id", text: str = "text", min_words: int = 10, max_repeat_percent: float = 20,
                  min_passage: int = 5, max_covered: float = 0.2, max_passage: int = 100, max_passage_share: float = 0.01) -> DataFrame:
    """Measure every text and say whether it is good enough to keep.

    A text fails when it has fewer than ``min_words`` words or when more than
    ``max_repeat_percent`` of its words lie in five-word windows that occur twice. Of the
    rest, it is kept when repeated passages of ``min_passage`` words or more (at least 4) cover at most
    ``max_covered`` of its words and none is longer than ``max_passage`` words or, in long
    texts, ``max_passage_share`` of all words.

    One row per input row: the id and the figures. A null text is an empty one, which
    fails. Repeated rows are judged alike. Other columns are not read.
    """
    names = [id, *(f.split()[0] for f in FIGURES.split(", "))]

    def kernel(part: pa.RecordBatch) -> pa.RecordBatch:
        figures = quality_figures(part.column(1), min_words, max_repeat_percent, min_passage, max_covered, max_passage, max_passage_share)
        return pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, figures)], names=names)

    return map_texts(docs, [id, text], kernel, f"`{id}` {docs.schema[id].dataType.simpleString()}, {FIGURES}")


def keep_good(docs: DataFrame, text: str = "text", min_words: int = 10, max_repeat_percent: float = 20,
              min_passage: int = 5, max_covered: float = 0.2, max_passage: int = 100, max_passage_share: float = 0.01) -> DataFrame:
    """Keep the rows whose text passes ``quality_rules``, with all their columns. No row is moved between tasks."""
    at = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in byte_slices(batch, at):
                kept = quality_figures(part.column(at), min_words, max_repeat_percent, min_passage, max_covered, max_passage, max_passage_share)[-1]
                yield part.filter(pa.array(kept))

    return docs.mapInArrow(run, docs.schema)
