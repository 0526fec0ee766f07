"""Fingerprints of texts against the exact generalised Jaccard similarity of their words."""

import random
from collections import Counter

from pyspark.sql import functions as F

from tests.llm.test_operators import prose
from verdant.llm.fingerprints import SLOTS, fingerprints, likeness


def exact(one, other):
    a, b = Counter((one or "").split()), Counter((other or "").split())
    return sum((a & b).values()) / max(1, sum((a | b).values()))


def test_likeness_follows_the_words(spark):
    own, rows = random.Random(5), []
    for i in range(60):
        words = (prose(i, 150) + " the of and" * own.randrange(30)).split()
        other = words[: own.randrange(1, len(words))] + prose(1000 + i, own.randrange(1, 100)).split()
        own.shuffle(other)
        rows.append((i, " ".join(words), " ".join(other)))
    texts = spark.createDataFrame(rows, "doc_id long, text string, other string")
    both = fingerprints(texts).join(fingerprints(texts, "other").withColumnRenamed("fingerprint", "second"), "doc_id")
    near = {r.doc_id: r.near for r in both.select("doc_id", likeness(F.col("fingerprint"), F.col("second")).alias("near")).collect()}
    errors = [near[i] - exact(a, b) for i, a, b in rows]
    assert abs(sum(errors) / len(errors)) < 0.03
    assert (sum(e * e for e in errors) / len(errors)) ** 0.5 < 0.1


def test_fingerprints_of_odd_rows(spark):
    rows = [(1, None, "x"), (1, None, "x"), (2, "", "x"), (3, " \n\t", "x"), (None, "one two two", "y"), (5, " two  one\ntwo ", "y"), (6, "w " * 100_000, "z")]
    found = fingerprints(spark.createDataFrame(rows, "doc_id long, text string, words string"), keep=("doc_id", "words")).collect()
    assert len(found) == len(rows) and all(len(r.fingerprint) == 4 * SLOTS for r in found)
    prints = {r.words: {s.fingerprint for s in found if s.words == r.words} for r in found}
    assert len(prints["x"]) == len(prints["y"]) == 1 and len(set.union(*prints.values())) == 3
    assert fingerprints(spark.createDataFrame([], "doc_id long, text string")).isEmpty()
