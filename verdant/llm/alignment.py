"""Tokens of two tokenizers aligned over each text, with corpus-wide counts of which tokens end together."""

from __future__ import annotations

import hashlib
import json
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant.llm.text import byte_array, flat_bytes, map_texts, sums
from verdant.llm.tokens import Encoder, TokenizerFile, byte_of_symbols, safe_cuts
from verdant.session import settle

SHIFT = 32  # a pair of ids is one number: the first id above the second
SPACE_MARK = "▁"
CHUNKS = 20_000
SLICE_BYTES = 1 << 20  # of text that is aligned at once


class Vocabulary:
    """Encodes chunks of text that begin with a space, and knows each token's bytes."""

    def __init__(self, file: TokenizerFile):
        self.pieces = self.encoder = None
        self.lists: dict[str, list[pa.Array]] = {}
        if file.name.endswith(".model"):
            self.pieces = sentencepiece.SentencePieceProcessor(model_proto=file.content)
            ids = range(self.pieces.get_piece_size())
            names = [self.pieces.id_to_piece(i) for i in ids]
            own = [bytes([int(n[3:5], 16)]) if self.pieces.is_byte(i) else n.replace(SPACE_MARK, " ").encode() for i, n in zip(ids, names, strict=True)]
            self.space = self.pieces.piece_to_id(SPACE_MARK)
        else:
            self.encoder = Encoder(file, special=False)
            byte_of, names = byte_of_symbols(), {i: n for n, i in json.loads(file.content)["model"]["vocab"].items()}
            own = [bytes(byte_of.get(c, 63) for c in names.get(i, "")) for i in range(max(names) + 1)]
        self.bytes = pa.array(own, pa.large_binary())
        self.width = np.array([len(b) for b in own], np.int64)
        # Where no token has a space after another character, tokens never span a safe cut.
        self.cuttable = not any(b" " in b.lstrip(b" ") for b in own)

    def listed(self, end: str) -> list[pa.Array]:
        """All ids in decimal, first with a comma and then with ``end``."""
        if end not in self.lists:
            self.lists[end] = [pa.array([f"{i}{mark}".encode() for i in range(len(self.width))], pa.large_binary()) for mark in (",", end)]
        return self.lists[end]

    def encode(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and the bounds between chunks. A sentence-piece model adds the leading space itself."""
        if self.encoder:
            ids, bounds = self.encoder.encode_chunks(chunks)
            return ids.astype(np.int64), bounds
        ids, counts = [np.zeros(0, np.int64)], [0]
        for first in range(0, len(chunks), CHUNKS):  # few at a time, since lists of numbers take much memory
            plain = chunks.slice(first, CHUNKS).to_pylist()
            found = [own if chunk != " " else [self.space] for own, chunk in zip(self.pieces.encode([c[1:] for c in plain], num_threads=1), plain, strict=True)]
            counts += map(len, found)
            ids.append(np.fromiter(chain.from_iterable(found), np.int64))
        return np.concatenate(ids), np.cumsum(counts)


@lru_cache(maxsize=4)
def vocabulary(file: TokenizerFile) -> Vocabulary:
    """The vocabulary of a file, built once in each worker process."""
    return Vocabulary(file)


def group_ends(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """For every token of both sides, its group: the number, among all tokens, of the group's last token.

    ``one`` and ``other`` hold the end of each token, and both cover the same bytes. A token
    points to the overlapping token that reaches farthest right. Replacing each pointer
    by the pointer it leads to doubles the distance, until every token points to its group's end.
    """
    ends = np.concatenate([one, other])
    to_other, to_one = len(one) + np.searchsorted(other, one), np.searchsorted(one, other)
    itself = len(one) + np.arange(len(other))
    point = np.concatenate([to_other, np.where(one[to_one] > other, to_one, itself)]) if len(one) else ends
    while True:
        further = point[point]
        if np.array_equal(further, point):
            return point
        point = further


def _shown(one: Vocabulary, other: Vocabulary, ids: list[np.ndarray], group: np.ndarray, chunk_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The groups of each chunk as ``a1,a2|b1;`` one after the other, in bytes, with their bounds.

    Every id is followed by its mark, which depends on whether it ends its side of the group.
    """
    side = np.repeat([0, 1], [len(i) for i in ids])
    order = np.argsort(2 * group + side, kind="stable")
    place = (2 * group + side)[order]
    ends = np.append(place[1:] != place[:-1], True)[: len(place)]
    number = np.concatenate([ids[0], ids[1] + 2 * len(one.width)])[order]
    written = pa.concat_arrays([*one.listed("|"), *other.listed(";")])
    parts = written.take(pa.array(number + ends * np.where(side[order] == 0, len(one.width), len(other.width))))
    data, bounds = flat_bytes(parts)
    return data, bounds[np.searchsorted(group[order], chunk_ends)]


def aligned_texts(column: pa.Array, one: Vocabulary, other: Vocabulary) -> dict[str, pa.Array]:
    """Token counts, groups and links of each text with a space before it.

    Chunks between safe cuts are aligned once each, however often they occur in the batch.
    """
    texts = pa.array([" " + t if t else "" for t in column.to_pylist()], pa.large_string())
    data, offsets = flat_bytes(texts)
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    if one.cuttable and other.cuttable:
        cut[safe_cuts(data)] = True
    cuts = np.flatnonzero(cut)
    coded = byte_array(data, np.diff(cuts)).dictionary_encode()
    chunks, code = coded.dictionary, coded.indices.to_numpy()
    sizes = np.diff(flat_bytes(chunks)[1])
    ids, bounds = zip(*(v.encode(chunks.cast(pa.large_string())) for v in (one, other)), strict=True)
    whole = np.ones(len(chunks), bool)
    for v, own, at in zip((one, other), ids, bounds, strict=True):
        spelt = v.bytes.take(pa.array(own))
        lengths = sums(v.width[own], at)
        whole &= lengths == sizes
        back = byte_array(flat_bytes(spelt)[0], lengths)
        whole &= np.array(pc.equal(back, chunks.cast(pa.large_binary())), bool)
    # Only chunks that both sides spell in full take part; a text with any other chunk has no tokens.
    counts = [np.diff(at) for at in bounds]
    kept = [own[np.repeat(whole, n)] for own, n in zip(ids, counts, strict=True)]
    ends = [np.cumsum(v.width[own]) for v, own in zip((one, other), kept, strict=True)]
    group = group_ends(*ends)
    last = np.unique(group)
    number = np.searchsorted(last, group)
    n_one = len(ends[0])
    end = ends[1][last - n_one]
    pairs = (kept[0][np.searchsorted(ends[0], end)] << SHIFT) + kept[1][last - n_one]
    group_bounds = np.searchsorted(end, np.cumsum(np.append(0, sizes * whole)), "right")  # groups of each chunk
    written, written_bounds = _shown(one, other, kept, number, group_bounds)
    written, written_bounds = written.tobytes(), written_bounds.tolist()

    own = np.searchsorted(cuts, offsets)  # the chunks of each text
    good = (np.diff(own) > 0) & (sums(~whole[code], own) == 0)
    groups = np.diff(group_bounds)[code]
    used = np.flatnonzero(np.repeat(good, np.diff(own)))
    before = np.append(0, np.cumsum(groups[used]))
    links = pairs[np.repeat(group_bounds[code[used]] - before[:-1], groups[used]) + np.arange(before[-1])]
    tokens = [sums(n[code], own) * good for n in counts]
    code = code.tolist()
    digests = [hashlib.sha256(b"".join([written[written_bounds[c] : written_bounds[c + 1]] for c in code[a:b]])[:-1]).hexdigest() if ok else ""
               for a, b, ok in zip(own[:-1].tolist(), own[1:].tolist(), good.tolist(), strict=True)]
    n_links = sums(groups, own) * good
    return {"n_a": pa.array(tokens[0]), "n_b": pa.array(tokens[1]), "n_groups": pa.array(n_links),
            "groups_sha256": pa.array(digests), "links": pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(n_links)), pa.int32()), pa.array(links))}


def align_tokens(docs: DataFrame, one: TokenizerFile, other: TokenizerFile, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Align the tokens of a byte-level and a sentence-piece tokenizer over every text, and rate each link by the corpus.

    Both encode a space and the text. Places where tokens of both end cut them into groups. The
    last two tokens of a group are a link, and the count of a pair of ids is its number of links in all texts.

    One row per input row: id, n_a and n_b (tokens), n_groups, groups_sha256 (of the groups as
    ``a1,a2|b1;a3|b2``), n_links, n_best (links whose pair is the most frequent of its second
    id, ties included) and count_sum (over all links). Null and empty texts, and texts that a
    tokenizer does not spell byte by byte, have no tokens. Other columns are not read.

    Tokens that end together end in the same bytes, so there are at most as many different pairs as
    both vocabularies have bytes. This table alone is collected and sent to all tasks.
    """
    figures = "n_a long, n_b long, n_groups long, groups_sha256 string, links array<long>"
    names = [f.split()[0] for f in figures.split(", ")]

    def align(part: pa.RecordBatch) -> pa.RecordBatch:
        found = aligned_texts(part.column(1), vocabulary(one), vocabulary(other))
        return pa.RecordBatch.from_arrays([part.column(0), *(found[n] for n in names)], names=[id, *names])

    kind = f"`{id}` {docs.schema[id].dataType.simpleString()}"
    aligned = settle(map_texts(docs, [id, text], align, f"{kind}, {figures}", SLICE_BYTES))
    totals = aligned.select(F.explode("links").alias("pair")).groupBy("pair").count().toPandas().sort_values("pair")
    pairs, count = totals["pair"].to_numpy(np.int64), totals["count"].to_numpy(np.int64)
    second = pairs & ((1 << SHIFT) - 1)
    best = np.zeros(int(second.max(initial=0)) + 1, np.int64)
    np.maximum.at(best, second, count)
    table = docs.sparkSession.sparkContext.broadcast((pairs, count, count == best[second]))

    def rate(batches):
        pairs, count, top = table.value
        for batch in batches:
            links = batch.column("links")
            at, bounds = np.searchsorted(pairs, links.flatten().to_numpy()), np.append(0, np.cumsum(pc.list_value_length(links).to_numpy()))
            rated = [pa.array(np.diff(bounds)), pa.array(sums(top[at].astype(np.int64), bounds)), pa.array(sums(count[at], bounds))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *rated], names=[*batch.schema.names[:-1], "n_links", "n_best", "count_sum"])

    return aligned.mapInArrow(rate, f"{kind}, {figures.removesuffix(', links array<long>')}, n_links long, n_best long, count_sum long")
