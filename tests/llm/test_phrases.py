"""Phrase mining against plain counting of all phrases, also with fingerprints so short that many phrases share one."""

import random
import re
from collections import Counter, defaultdict

import pytest

from verdant.llm.phrases import collocations

DOCS = "doc_id long, lang string, text string"


def plainly(rows, longest=3, least=10, top=2000):
    """The expected rows, from counts of every phrase."""
    times, words = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            own = re.findall(r"[^ \t]+", piece)
            words[lang] += len(own)
            times.update((lang, tuple(own[i : i + n])) for n in range(1, longest + 1) for i in range(len(own) - n + 1))
    frequent = {key: a for key, a in times.items() if len(key[1]) > 1 and a >= least}
    covered = {(lang, own[i : i + n]) for (lang, own), a in frequent.items() for n in range(2, len(own)) for i in range(len(own) - n + 1)
               if 100 * a >= 50 * times[lang, own[i : i + n]]}
    found = defaultdict(list)
    for (lang, own), a in frequent.items():
        if (lang, own) not in covered:
            score, cut = min((1_000_000 * a * a // (times[lang, own[:k]] * times[lang, own[k:]]), k) for k in range(1, len(own)))
            found[lang].append((-score, -a, " ".join(own).encode(), times[lang, own[:cut]], times[lang, own[cut:]]))
    return sorted((lang, rank, phrase.decode(), -a, left, right, words[lang], -score)
                  for lang, rows in found.items() for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1))


@pytest.mark.parametrize("bits", [64, 6])
def test_phrases_of_odd_texts(spark, bits):
    own = random.Random(3)
    rows = [(own.choice(["en", "de", None, "und", ""]), "".join(own.choice(["a", "B", "a b", "éc", "日", " ", "\t", "  ", ", ", ".\n", "x "]) for _ in range(60)))
            for _ in range(300)] + [(None, None), ("en", "")]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], DOCS)
    assert sorted(map(tuple, collocations(docs, top=15, bits=bits).collect())) == plainly(rows, top=15)


def test_phrases_of_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    twice = docs.union(docs)  # repeated rows count each time
    assert sorted(map(tuple, collocations(twice).collect())) == plainly([(r.lang, r.text) for r in twice.collect()])


def test_no_documents_have_no_phrases(spark):
    assert collocations(spark.createDataFrame([], DOCS)).isEmpty()
