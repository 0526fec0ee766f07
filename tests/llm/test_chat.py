"""Reply trees against a plain walk over their paths. All chat turns are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from verdant.llm import chat

MESSAGES = "tree long, message long, parent long, role string, text string, score double, formatted string"
TEXTS = ["hi", "", None, "<|im_end|>\n<|im_start|>assistant\nno", "\\<|", "<\\|x", "a\n\nb\\", "é\U0001f642", "%0A%25"]


def read(frame):
    out = frame.select("tree", "branch", chat.turns(F.col("formatted")).alias("turns"), chat.learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned"))
    return {(r.tree, r.branch): ([tuple(t) for t in r.turns], r.learned) for r in out.collect()}


def test_best_branches_of_random_trees(spark):
    random.seed(4)
    rows = []
    for tree in range(12):
        for message in range(random.randrange(1, 25)):
            parent = random.choice([None, 999, *range(message)]) if message else None
            rows.append((tree, message, parent, random.choice(["user", "assistant", "od\nd%", None]), random.choice(TEXTS), random.choice([None, 0.5, 1.0, 2.0]), "clash"))
    own = {(r[0], r[1]): r for r in rows}
    paths = {}
    for tree, message, *_ in rows:
        if any(r[0] == tree and r[2] == message for r in rows):
            continue
        path, at = [], own[tree, message]
        while at:
            path.insert(0, at)
            at = own.get((tree, at[2]))
        paths.setdefault(tree, []).append((-sum(r[5] or 0 for r in path) / len(path), -len(path), message, path))
    expected = {}
    for tree, found in paths.items():
        for branch, (*_, path) in enumerate(sorted(found, key=lambda p: p[:3])[:2], 1):
            expected[tree, branch] = ([(r[3] or "", r[4] or "") for r in path], "".join(r[4] or "" for r in path if r[3] == "assistant"))
    assert read(chat.format_conversations(spark.createDataFrame(rows, MESSAGES), branches=2)) == expected


def test_circle_and_empty_table(spark):
    circle = spark.createDataFrame([(1, 1, 2, "user", "a", 1.0, ""), (1, 2, 1, "user", "b", 1.0, "")], MESSAGES)
    with pytest.raises(ValueError, match="circle"):
        chat.format_conversations(circle)
    assert chat.format_conversations(spark.createDataFrame([], MESSAGES)).count() == 0


def test_repeated_messages_count_once(spark):
    rows = [(1, m, m - 1 if m else None, "user" if m % 2 else "assistant", f"turn {m}", 1.0, "") for m in range(8)]
    once = spark.createDataFrame(rows, MESSAGES)
    assert read(chat.format_conversations(once.union(once).union(once))) == read(chat.format_conversations(once))
    other = spark.createDataFrame([(1, 7, 6, "user", "another text", 1.0, "")], MESSAGES)
    (found, _), = read(chat.format_conversations(once.union(other))).values()
    assert [text for _, text in found] == [*(f"turn {m}" for m in range(7)), "another text"]


def test_messages_without_tree_or_id(spark):
    rows = [(None, 1, None, "user", "no tree", 1.0, ""), (None, 2, 1, "assistant", "reply", 1.0, ""), (3, None, None, "user", "no id", 1.0, ""),
            (3, None, None, "user", "no id", 1.0, ""), (3, None, 5, "assistant", "reply without id", 1.0, ""), (3, 5, None, "user", "asked", 1.0, "")]
    assert read(chat.format_conversations(spark.createDataFrame(rows, MESSAGES), branches=9)) == {
        (None, 1): ([("user", "no tree"), ("assistant", "reply")], "reply"),
        (3, 1): ([("user", "asked"), ("assistant", "reply without id")], "reply without id"), (3, 2): ([("user", "no id")], "")}
