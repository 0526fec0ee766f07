"""Token ids of many texts at once, from a tokenizer's own file."""

from __future__ import annotations

import json
import os
from functools import cached_property, lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

from verdant.llm.text import byte_array, flat_bytes

# The split pattern that byte-level tokenizers use when their file has "use_regex".
BYTE_LEVEL_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class TokenizerFile(NamedTuple):
    """A tokenizer's file, read where the job starts, so that executors need no copy of it."""

    name: str
    content: bytes

    @classmethod
    def read(cls, name: str, folder: str | None = None) -> TokenizerFile:
        """``name`` is a path, or a file in ``folder``, by default the one that TOKENIZER_DIR names."""
        with open(os.path.join(folder or os.environ.get("TOKENIZER_DIR", ""), name), "rb") as file:
            return cls(name, file.read())


def byte_of_symbols() -> dict[str, int]:
    """Byte-level vocabularies write printable Latin-1 characters as themselves and the other bytes from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


def _fast_encoding(spec: dict) -> tiktoken.Encoding | None:
    """The same tokenizer with the faster merge loop, if the file describes a plain byte-level BPE whose ids follow its merges."""
    split = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    model = spec["model"]
    if spec.get("normalizer") or spec.get("truncation") or spec.get("padding") or model["type"] != "BPE" or model.get("ignore_merges") or model.get("dropout"):
        return None
    if {k: v for k, v in (spec.get("pre_tokenizer") or {}).items() if k != "trim_offsets"} != split:
        return None
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    if any(t["lstrip"] or t["rstrip"] or t["single_word"] or any(c.isspace() for c in t["content"]) for t in spec["added_tokens"]):
        return None
    merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    vocab = model["vocab"]
    if any(vocab.get(a + b) != 256 + i for i, (a, b) in enumerate(merges)):
        return None
    byte_of = byte_of_symbols()
    ranks = {bytes(byte_of[c] for c in token): id for token, id in vocab.items() if token not in special}
    return tiktoken.Encoding("fast", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens=special)


class Encoder:
    """Encodes batches of texts without begin, end or padding tokens and without truncation.

    Special strings inside a text are taken as the tokenizer's library takes them by default, or
    as ordinary text without ``special``.
    """

    def __init__(self, file: TokenizerFile, special: bool = True):
        self.fast = self.pieces = None
        self.special = special
        self.content = file.content
        if file.name.endswith(".model"):
            self.pieces = sentencepiece.SentencePieceProcessor(model_proto=file.content)
            return
        spec = json.loads(file.content)
        self.fast = _fast_encoding(spec)
        if self.fast:
            self.width = np.zeros(self.fast.n_vocab, np.int64)  # bytes of each token
            for id in [*spec["model"]["vocab"].values(), *(t["id"] for t in spec["added_tokens"])]:
                self.width[id] = len(self.fast.decode_single_token_bytes(id))

    @cached_property
    def plain(self) -> Tokenizer:
        """The tokenizer's own library. Most texts never need it, and it takes some tens of megabytes."""
        own = Tokenizer.from_str(self.content.decode())
        own.no_truncation()
        own.no_padding()
        own.encode_special_tokens = not self.special
        return own

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, one after the other, and the bounds between texts. A null is an empty text."""
        if self.fast:
            return self._encode_by_chunks(*flat_bytes(texts))
        texts = texts.fill_null("").to_pylist()
        if self.pieces:
            ids = self.pieces.encode(texts, num_threads=1) if texts else []
        else:
            ids = [e.ids for e in self.plain.encode_batch_fast(texts, add_special_tokens=False)]
        return np.array([i for own in ids for i in own], np.uint32), np.cumsum([0, *map(len, ids)])

    def _encode_by_chunks(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Cut texts where no token can span, encode each different chunk once, and put the ids together."""
        cut = np.zeros(len(data) + 1, bool)
        cut[safe_cuts(data)] = cut[offsets] = True
        cuts = np.flatnonzero(cut)
        chunks = byte_array(data, np.diff(cuts)).dictionary_encode()
        ids, first, count = self._encode_chunks(*flat_bytes(chunks.dictionary))
        codes = chunks.indices.to_numpy()
        bounds = np.zeros(len(codes) + 1, np.int64)
        np.cumsum(count[codes], out=bounds[1:])
        at = np.repeat(first[codes] - bounds[:-1], count[codes]) + np.arange(bounds[-1])
        return ids[at], bounds[np.searchsorted(cuts, offsets)]

    def encode_chunks(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of chunks that lie between safe cuts, and the bounds between chunks."""
        if not self.fast:
            return self.encode(chunks)
        ids, first, count = self._encode_chunks(*flat_bytes(chunks))
        bounds = np.append(0, np.cumsum(count))
        return ids[np.repeat(first - bounds[:-1], count) + np.arange(bounds[-1])], bounds

    def _encode_chunks(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all chunks, with the first place and the number of each chunk's ids."""
        lengths = np.diff(offsets)
        # Chunks that begin with a space and end in a visible character can stand in one text.
        joined = (data[offsets[:-1]] == 32) & visible_end(data, offsets[1:])
        first, count = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        ids = self._ids(data[np.repeat(joined, lengths)])
        bounds = np.searchsorted(np.cumsum(self.width[ids]), np.cumsum(np.append(0, lengths[joined])), "right")
        first[joined], count[joined] = bounds[:-1], np.diff(bounds)
        found, total = [ids], len(ids)
        for i in np.flatnonzero(~joined):
            own = self._ids(data[offsets[i] : offsets[i + 1]])
            first[i], count[i] = total, len(own)
            found.append(own)
            total += len(own)
        return np.concatenate(found), first, count

    def _ids(self, data: np.ndarray) -> np.ndarray:
        text = data.tobytes().decode()
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all" if self.special else set(), disallowed_special=())
        except ValueError:  # its pattern search gives up on very long white space
            return np.array(self.plain.encode(text, add_special_tokens=False).ids, np.uint32)


def visible_end(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Whether the character before each place is surely no white space.

    Beyond ASCII, white space has the lead bytes C2, E1, E2 and E3 only; characters with these count as unsure.
    """
    last = np.where(ends > 0, data[ends - 1], 0)
    sure = (last > 32) & (last < 127)
    wide = np.flatnonzero(last >= 0x80)
    second, third, fourth = (np.where(ends[wide] >= k, data[np.maximum(ends[wide] - k, 0)], 0) for k in (2, 3, 4))
    sure[wide] = ((second >= 0xC3) & (second < 0xE0)) | ((second < 0xC0) & (
        (third == 0xE0) | ((third > 0xE3) & (third < 0xF0)) | ((third >= 0x80) & (third < 0xC0) & (fourth >= 0xF0))))
    return sure


def safe_cuts(data: np.ndarray) -> np.ndarray:
    """Places of spaces after a visible character: a byte-level token never spans the place before such a space."""
    spaces = np.flatnonzero(data == 32)
    return spaces[visible_end(data, spaces)]


@lru_cache(maxsize=2)
def encoder(file: TokenizerFile) -> Encoder:
    """The encoder of a file, built once in each worker process."""
    return Encoder(file)
