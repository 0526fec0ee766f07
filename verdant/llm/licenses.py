"""Licences in texts: set phrases, and blocks of text that contain most words of a notice or of a paragraph of a licence."""

from __future__ import annotations

import re
from collections.abc import Iterator
from importlib.resources import files
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant.llm.text import LETTER_WORD, Words, byte_slices, find_words, flat_bytes, map_texts

PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

# Opening or telling sentences of common licence notices, each followed by the whole licences in license_texts.
NOTICES = {
    "apache": "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "cc": "This work is licensed under a Creative Commons Attribution International License",
    "gpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction",
    "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License",
}
for _file in sorted(files("verdant.llm").joinpath("license_texts").iterdir(), key=lambda f: f.name):
    _label = _file.name.removesuffix(".txt").split("-")[0]
    NOTICES[_label] = f"{NOTICES.get(_label, '')}\n\n{_file.read_text('utf-8')}".strip()
HALF_BLOCK = 100  # words; longer templates take this times a power of two
LEAST_WORDS = 15  # different words that a paragraph needs to tell a licence


def words_of(column: pa.Array) -> Words:
    return find_words(*flat_bytes(column), LETTER_WORD, lower=True)


def block_starts(bounds: np.ndarray, half: int) -> np.ndarray:
    """Where half blocks of ``half`` words begin; a text's last one may be shorter."""
    return np.concatenate([np.arange(a, b, half) for a, b in zip(bounds[:-1], bounds[1:], strict=True)] or [np.zeros(0, np.int64)]).astype(np.int64)


class Template(NamedTuple):
    """A paragraph's words in order, the different ones, and the half block that holds all of it."""

    label: str
    text: list[bytes]
    words: set[bytes]
    half: int


def templates_of(notices: dict[str, str]) -> list[Template]:
    """The paragraphs of all notices. Headings and other short ones tell no licence, unless they open a notice."""
    found = []
    for label, own in notices.items():
        for place, paragraph in enumerate(re.split(r"\n\s*\n", own)):
            words = words_of(pa.array([paragraph]))
            half = HALF_BLOCK
            while half < len(words.codes):
                half *= 2
            if len(words.distinct) >= LEAST_WORDS or not place and len(words.distinct):
                own_text = words.distinct.take(pa.array(words.codes)).to_pylist()
                found.append(Template(label, own_text, set(own_text), half))
    return found


def notice_word_counts(docs: DataFrame, vocabulary: list[bytes], text: str) -> dict[bytes, int]:
    """How often each word of the notices occurs in all texts; one number for each word of the notices."""
    known = pa.array(vocabulary, pa.large_binary())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for part in byte_slices(batch, 0):
                words = words_of(part.column(0))
                at = pc.index_in(words.distinct, known).fill_null(-1).to_numpy()
                np.add.at(total, at[at >= 0], np.bincount(words.codes, minlength=len(at))[at >= 0])
        yield pa.RecordBatch.from_arrays([pa.array(range(len(vocabulary)), pa.int32()), pa.array(total)], names=["word", "n"])

    counts = docs.select(text).mapInArrow(run, "word int, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    return dict.fromkeys(vocabulary, 0) | {vocabulary[r["word"]]: r["n"] for r in counts}


class Notices(NamedTuple):
    """Templates of one half block as columns over word ranks, rare words first, with the number of words that a matching block must hold."""

    half: int
    labels: list[str]
    member: np.ndarray  # rank x template: whether the template has the word
    sizes: np.ndarray
    needed: np.ndarray
    pairs: list[np.ndarray]  # neighbouring words of each template, as numbers made of two ranks
    vocabulary: pa.Array
    prefix: np.ndarray  # rank x template: whether the word is one of the template's rarest, of which every match holds one
    place: np.ndarray  # rank x template: how many of the template's words are rarer


def neighbours(ranks: np.ndarray) -> np.ndarray:
    """All different pairs of neighbouring words, without those that have no rank."""
    first, second = ranks[:-1].astype(np.int64), ranks[1:]
    return np.unique(((first << 32) + second)[(first >= 0) & (second >= 0)])


def ranked_notices(templates: list[Template], counts: dict[bytes, int], threshold: float) -> list[Notices]:
    found = []
    for half in sorted({t.half for t in templates}):
        own = [t for t in templates if t.half == half]
        order = sorted(set().union(*(t.words for t in own)), key=lambda w: (counts[w], w))
        member = np.array([[w in t.words for t in own] for w in order])
        sizes = member.sum(0)
        needed = np.ceil(threshold * sizes - 1e-9).astype(np.int64)
        place = member.cumsum(0) - member
        prefix = member & (place <= sizes - needed)
        rank = {w: i for i, w in enumerate(order)}
        pairs = [neighbours(np.array([rank[w] for w in t.text])) for t in own]
        found.append(Notices(half, [t.label for t in own], member, sizes, needed, pairs, pa.array(order, pa.large_binary()), prefix, place))
    return found


class Match(NamedTuple):
    """A block of a text that contains a template: the shares of its different words and of its neighbouring pairs of words."""

    text: int
    label: str
    share: float
    in_order: float


def contained(words: Words, notices: Notices) -> Iterator[Match]:
    """A match for each block of two neighbouring half blocks that holds enough of a template's different words.

    A block must hold one of a template's rarest words (prefix filter) and enough template
    words at all (length filter). From the first common word on, both must have enough words
    left (positional filter). Only then is the overlap counted, and it alone decides.
    """
    at = pc.index_in(words.distinct, notices.vocabulary).fill_null(-1).to_numpy()
    if not len(words.codes):
        return
    ranks, starts = at[words.codes], block_starts(words.bounds, notices.half)
    owner = np.searchsorted(words.bounds, starts, "right") - 1
    telling = np.flatnonzero(ranks >= 0)
    telling = telling[notices.prefix.any(1)[ranks[telling]]]
    half = np.unique(np.searchsorted(starts, telling, "right") - 1)
    stops, least, every = np.append(starts[1:], len(ranks)), notices.needed.min(), np.arange(len(notices.labels))
    for first in np.unique(np.concatenate([half, half - 1])):
        if first < 0:
            continue
        joined = first + 1 < len(starts) and owner[first + 1] == owner[first]
        block = ranks[starts[first] : stops[first + joined]]
        own = np.unique(block)
        own = own[own >= 0]
        if len(own) < least:
            continue
        rare = notices.prefix[own]
        common = rare.argmax(0)  # place in the block of the first word shared with each template
        left = np.minimum(len(own) - common, notices.sizes - notices.place[own[common], every])
        likely = np.flatnonzero(rare.any(0) & (left >= notices.needed))
        overlap = notices.member[np.ix_(own, likely)].sum(0)
        reached = overlap >= notices.needed[likely]
        pairs = neighbours(block) if reached.any() else None
        for template, n in zip(likely[reached].tolist(), overlap[reached].tolist(), strict=True):
            wanted = notices.pairs[template]
            in_order = np.isin(wanted, pairs, assume_unique=True).mean() if len(wanted) else 1.0
            yield Match(int(owner[first]), notices.labels[template], float(n / notices.sizes[template]), float(in_order))


def follows(match: Match, threshold: float) -> bool:
    """Whether the block has the template's words mostly in order. A missing word breaks two pairs of neighbours.

    This tells a licence from another one with much the same words.
    """
    return match.in_order >= 2 * threshold - 1 - 1e-9


def without_shared(templates: list[Template], notices: dict[str, str], threshold: float) -> list[Template]:
    """Leave out later paragraphs that another notice contains as well, since they tell neither."""
    words, labels, openings, kept = words_of(pa.array(list(notices.values()), pa.string())), list(notices), set(), []
    for own in templates:
        alone = ranked_notices([own], dict.fromkeys(own.words, 0), threshold)[0]
        if own.label not in openings or {labels[m.text] for m in contained(words, alone) if follows(m, threshold)} <= {own.label}:
            kept.append(own)
        openings.add(own.label)
    return kept


def phrase_places(words: Words, phrase: str) -> np.ndarray:
    """First words of all places where the phrase's words stand in a row within a text."""
    wanted = pc.index_in(pa.array([w.encode() for w in phrase.split()], pa.large_binary()), words.distinct)
    if wanted.null_count or len(words.codes) < len(wanted):
        return np.zeros(0, np.int64)
    wanted = wanted.to_numpy()
    places = np.flatnonzero(words.codes[: len(words.codes) - len(wanted) + 1] == wanted[0])
    for k, code in enumerate(wanted):
        places = places[words.codes[places + k] == code]
    ends = words.bounds[np.searchsorted(words.bounds, places, "right")]
    return places[places + len(wanted) <= ends]


def license_labels(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES, threshold: float = 0.8,
                   id: str = "doc_id", text: str = "text") -> DataFrame:
    """Licences that each text names or carries.

    ``phrases`` (words to label) are found word for word. ``notices`` (label to text of any length)
    are found by their paragraphs: in every block of 200 neighbouring words, a new one starting each
    100 words, that contains at least ``threshold`` of a paragraph's different words. Blocks are doubled
    for paragraphs of more than 100 words until half a block holds them. The words are ordered
    by how rare they are in all texts, so that few blocks need a closer look.

    One row per input row: id, n_words, phrase_starts (word places from 0), phrase_labels,
    contained_labels (of every paragraph that some block contains), notice_labels (those of them whose words
    stand mostly in order, as licences share many words), all sorted, and score, 1 for a phrase, else the largest share of a notice in order, else 0.
    A null text has no words. Other columns are not read.
    """
    templates = without_shared(templates_of(notices), notices, threshold)
    ranked = ranked_notices(templates, notice_word_counts(docs, sorted(set().union(*(t.words for t in templates))), text), threshold)

    def kernel(part: pa.RecordBatch) -> pa.RecordBatch:
        words, n = words_of(part.column(1)), part.num_rows
        starts, score = [[] for _ in range(n)], [0.0] * n
        named, held, noted = ([set() for _ in range(n)] for _ in range(3))
        for phrase, label in phrases.items():
            places = phrase_places(words, phrase)
            for row, place in zip((np.searchsorted(words.bounds, places, "right") - 1).tolist(), places.tolist(), strict=True):
                starts[row].append(place - int(words.bounds[row]))
                named[row].add(label)
                score[row] = 1.0
        for match in (match for own in ranked for match in contained(words, own)):
            held[match.text].add(match.label)
            if follows(match, threshold):
                noted[match.text].add(match.label)
                score[match.text] = max(score[match.text], match.share)
        return pa.RecordBatch.from_arrays(
            [part.column(0), pa.array(np.diff(words.bounds)), pa.array([sorted(s) for s in starts], pa.list_(pa.int64())),
             *(pa.array([sorted(s) for s in labels], pa.list_(pa.string())) for labels in (named, held, noted)), pa.array(score, pa.float64())],
            names=[id, "n_words", "phrase_starts", "phrase_labels", "contained_labels", "notice_labels", "score"])

    return map_texts(docs, [id, text], kernel, f"`{id}` {docs.schema[id].dataType.simpleString()}, n_words long, phrase_starts array<long>, "
                     "phrase_labels array<string>, contained_labels array<string>, notice_labels array<string>, score double")
