"""Benchmark passages in training texts, found with a suffix automaton over the benchmark's words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant.llm.text import LETTER_WORD, Words, byte_slices, find_words, flat_bytes, place_of, with_texts
from verdant.session import settle

BLOCK_BYTES = 4 << 20
FOUND = "hits array<long>, items array<string>"


class Automaton:
    """Generalised suffix automaton of items, each a list of word codes.

    A state stands for passages that end at the same places. ``link`` leads to the state of
    the longest shorter ending, ``length`` is that of the state's longest passage.
    """

    def __init__(self, items: list[tuple[str, list[int]]], window: int):
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        ends = [self._add(words) for _, words in items]
        self.names: list[set[str]] = [set() for _ in self.next]  # items that hold a state's passages
        self.whole: list[dict[int, set[str]]] = [{} for _ in self.next]  # short items that end in a state, by length
        for (name, words), last in zip(items, ends, strict=True):
            state = 0
            for word in words:
                state = self.next[state][word]
                up = state
                while up > 0 and self.length[up] >= window and name not in self.names[up]:
                    self.names[up].add(name)
                    up = self.link[up]
            if len(words) < window:
                self.whole[last].setdefault(len(words), set()).add(name)

    def _add(self, words: list[int]) -> int:
        last = 0
        for word in words:
            last = self._extend(last, word)
        return last

    def _state(self, following: dict[int, int], link: int, length: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, state: int, word: int) -> int:
        """The state for ``state``'s longest passage followed by ``word``, made its own if it is not yet."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(dict(self.next[target]), self.link[target], self.length[state] + 1)
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._state({}, 0, self.length[last] + 1)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def matches(self, words: list[int]) -> Iterator[tuple[int, int, set[str]]]:
        """Stream words through the automaton: (first, end, items) of each passage that reaches a window or a whole short item."""
        state, length = 0, 0
        for at, word in enumerate(words):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                length += 1
            up, longest, found = state, 0, set()
            while up > 0:
                if min(length, self.length[up]) >= self.window:
                    longest = length
                    found = self.names[up]  # the last one up holds the shortest window, and so the most items
                for size, names in self.whole[up].items():
                    if size <= length:
                        longest = max(longest, size)
                        found = found | names
                up = self.link[up]
            if longest:
                yield at + 1 - longest, at + 1, found


class Benchmark:
    """A block of benchmark items, ready to be looked for in batches of texts."""

    def __init__(self, names: list[str], texts: list[str | None], window: int):
        words = find_words(*flat_bytes(pa.array(texts, pa.string())), LETTER_WORD, lower=True)
        own = [(name, words.codes[a:b].tolist()) for name, a, b in zip(names, words.bounds[:-1], words.bounds[1:], strict=True) if b > a]
        self.vocabulary = words.distinct
        self.least = min([window, *(len(w) for _, w in own)])
        self.automaton = Automaton(own, window)

    def find(self, words: Words) -> dict[int, tuple[np.ndarray, set[str]]]:
        """For each text with a match: its hit words, by their place in the batch, and the items."""
        known = pc.index_in(words.distinct, self.vocabulary).fill_null(-1).to_numpy()
        codes = known[words.codes] if len(known) else words.codes
        # Only runs of benchmark words, cut at the ends of texts, can hold a match.
        edge = np.zeros(len(codes) + 1, bool)
        edge[words.bounds] = True
        inside = np.concatenate([[False], codes >= 0, [False]])
        starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
        ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1
        long = ends - starts >= self.least
        found: dict[int, tuple[list, set[str]]] = {}
        for start, end in zip(starts[long].tolist(), ends[long].tolist(), strict=True):
            for a, b, items in self.automaton.matches(codes[start:end].tolist()):
                hits, names = found.setdefault(int(np.searchsorted(words.bounds, start, "right")) - 1, ([], set()))
                hits.append((start + a, start + b))
                names |= items
        return {text: (np.unique(np.concatenate([np.arange(a, b) for a, b in hits])), names) for text, (hits, names) in found.items()}


def benchmark_blocks(benchmark: DataFrame, id: str, text: str) -> Iterator[tuple[list[str], list[str | None]]]:
    """The benchmark's different items, ids and texts, in blocks of about BLOCK_BYTES, one at a time."""
    items = settle(benchmark.select(F.col(id).cast("string").alias("id"), F.col(text).alias("text")).distinct())
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        yield [r[0] or "" for r in rows], [r[1] for r in rows]


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, window: int = 10, id: str = "doc_id", text: str = "text",
                      item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Words of each text that lie in a passage of a benchmark item.

    A passage counts when it has ``window`` words of an item in a row, or the whole of a
    shorter item. Words are runs of letters and digits, in lower case.

    One row per input row: id, n_words, hits (places of the hit words, from 0) and items
    (ids of the items met, sorted as strings). Null texts and items have no words, a null item id is an empty
    string, and repeated items count once. Other columns are not read.

    A benchmark of more than a few megabytes is worked off in blocks, each in a pass of its own.
    """
    kind = docs.schema[id].dataType.simpleString()
    found = docs.select(F.col(id).alias("id"), F.array().cast("array<long>").alias("hits"), F.array().cast("array<string>").alias("items"), F.col(text).alias("text"))
    names = ["id", "n_words", "hits", "items", "text"]
    for number, (ids, texts) in enumerate(benchmark_blocks(benchmark, item_id, item_text)):

        def run(batches: Iterator[pa.RecordBatch], ids: list[str] = ids, texts: list[str | None] = texts) -> Iterator[pa.RecordBatch]:
            own = Benchmark(ids, texts, window)
            for batch in batches:
                for part in byte_slices(batch, batch.num_columns - 1):
                    words = find_words(*flat_bytes(part.columns[-1]), LETTER_WORD, lower=True)
                    hits, items = part.column("hits").to_pylist(), part.column("items").to_pylist()
                    for row, (places, names_) in own.find(words).items():
                        hits[row] = sorted({*hits[row], *(places - words.bounds[row]).tolist()})
                        items[row] = sorted({*items[row], *names_})
                    yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(np.diff(words.bounds)), pa.array(hits, pa.list_(pa.int64())),
                                                      pa.array(items, pa.list_(pa.string())), part.columns[-1]], names=names)

        found = found if not number else settle(found)
        found = found.mapInArrow(run, f"id {kind}, n_words long, {FOUND}, text string")
    return found.select(F.col("id").alias(id), "n_words", "hits", "items")


def remove_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = 10, text: str = "text", length: str | None = "n_chars",
                     item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Cut all passages that ``benchmark_overlap`` would find out of the texts and keep everything else, with all columns.

    Texts without a match stay as they are, to the byte. Where a cut brings a new match
    together, that is cut too. The column ``length`` is set to the new number of characters,
    if the table has it.
    """
    at, length_at = place_of(docs, text), place_of(docs, length)
    for ids, texts in benchmark_blocks(benchmark, item_id, item_text):

        def run(batches: Iterator[pa.RecordBatch], ids: list[str] = ids, texts: list[str | None] = texts) -> Iterator[pa.RecordBatch]:
            own = Benchmark(ids, texts, window)
            for batch in batches:
                for part in byte_slices(batch, at):
                    yield with_texts(part, _cut_texts(own, part.column(at)), at, length_at)

        docs = docs.mapInArrow(run, docs.schema)
    return docs


def _cut_texts(own: Benchmark, column: pa.Array) -> dict[int, str]:
    """New texts of the rows that hold benchmark passages."""
    changed, rows = {}, np.arange(len(column))
    while len(rows):
        data, offsets = flat_bytes(column)
        words = find_words(data, offsets, LETTER_WORD, lower=True)
        again = []
        for row, (places, _) in own.find(words).items():
            cut = np.zeros(int(offsets[row + 1] - offsets[row]), bool)
            for first, last in _runs(places):
                cut[words.starts[first] - offsets[row] : words.ends[last] - offsets[row]] = True
            changed[int(rows[row])] = data[offsets[row] : offsets[row + 1]][~cut].tobytes().decode()
            again.append(int(rows[row]))
        rows = np.array(again, int)
        column = pa.array([changed[r] for r in again], pa.string())
    return changed


def _runs(places: np.ndarray) -> Iterator[tuple[int, int]]:
    """First and last of each run of neighbouring places."""
    gaps = np.flatnonzero(np.diff(places) > 1)
    return zip(places[np.append(0, gaps + 1)].tolist(), places[np.append(gaps, len(places) - 1)].tolist(), strict=True)
