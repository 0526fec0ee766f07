"""Reply trees as conversations: the best paths from a tree's first message to its last replies, in a chat template."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verdant.session import settle


START, END = "<|im_start|>", "<|im_end|>\n"


def escaped(text: Column) -> Column:
    """Text in which no control string of the template can occur: a backslash goes before ``|`` after ``<`` and before a backslash."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def escaped_role(role: Column) -> Column:
    """A role stands on a line of its own, so its line breaks are written as %0A."""
    return escaped(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def unescaped_role(role: Column) -> Column:
    return F.replace(F.replace(unescaped(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def _jumps(messages: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """The score and length of each message's path from its root, and tables that lead 1, 2, 4, ... messages up.

    Each round joins the table with itself and so doubles the distance. Messages whose path has reached its root rest.
    """
    known = messages.select("tree", F.col("message").alias("parent"), F.col("message").alias("up"))
    up = settle(messages.join(known, ["tree", "parent"], "left").select(
        "tree", "message", "up", F.coalesce("score", F.lit(0.0)).alias("total"), F.lit(1).cast("long").alias("depth")))
    jumps, most = [], up.count()
    while not (open_ := up.filter("up is not null")).isEmpty():
        if 1 << len(jumps) > most:
            raise ValueError("messages reply to each other in a circle")
        jumps.append(open_.select("tree", "message", "up"))
        above = up.select("tree", F.col("message").alias("up"), F.col("up").alias("further"), F.col("total").alias("more"), F.col("depth").alias("steps"))
        moved = open_.join(above, ["tree", "up"]).select(
            "tree", "message", F.col("further").alias("up"), (F.col("total") + F.col("more")).alias("total"), (F.col("depth") + F.col("steps")).alias("depth"))
        up = settle(up.filter("up is null").union(moved))
    return up.drop("up"), jumps


def best_paths(messages: DataFrame, branches: int) -> DataFrame:
    """Messages on the ``branches`` best paths of each tree: (tree, branch from 1, message, back), back being the steps to the path's end.

    Paths run from a message without a parent to one without a reply, and the mean score of
    their messages ranks them; ties go to the longer path, then to the smaller last message.
    """
    reached, jumps = _jumps(messages)
    replied = messages.select("tree", F.col("parent").alias("message")).filter("message is not null").distinct()
    ends = reached.join(replied, ["tree", "message"], "left_anti")
    order = Window.partitionBy("tree").orderBy(F.desc(F.col("total") / F.col("depth")), F.desc("depth"), "message")
    paths = ends.withColumn("branch", F.row_number().over(order)).filter(F.col("branch") <= branches).select("tree", "branch", "message", F.lit(0).cast("long").alias("back"))
    for k, jump in enumerate(jumps):
        paths = settle(paths)
        paths = paths.union(paths.join(jump, ["tree", "message"]).select("tree", "branch", F.col("up").alias("message"), F.col("back") + (1 << k)))
    return paths


def _distinct_messages(messages: DataFrame, tree: str, message: str, parent: str, role: str, text: str, score: str) -> DataFrame:
    """One row for each message. Keys are structs, which join on nulls as well; a message without an id is told by its contents."""
    kind = messages.schema[message].dataType
    body = F.struct(F.col(parent).cast(kind).alias("parent"), F.coalesce(F.col(role), F.lit("")).alias("role"),
                    F.coalesce(F.col(text), F.lit("")).alias("text"), F.coalesce(F.col(score).cast("double"), F.lit(0.0)).alias("score"))
    key = lambda id, contents: F.struct(id.cast(kind).alias("id"), contents.cast("string").alias("contents"))
    rows = messages.select(F.struct(F.col(tree).alias("id")).alias("tree"), body.alias("body"), F.col(message).alias("id"))
    named = rows.select("tree", "body", key(F.col("id"), F.when(F.col("id").isNull(), F.sha2(F.to_json("body"), 256))).alias("message"))
    once = named.groupBy("tree", "message").agg(F.min("body").alias("body"))
    return once.select("tree", "message", F.when(F.col("body.parent").isNotNull(), key(F.col("body.parent"), F.lit(None))).alias("parent"), "body.role", "body.text", "body.score")


def format_conversations(messages: DataFrame, branches: int = 1, learned_role: str = "assistant", tree: str = "tree", message: str = "message",
                         parent: str = "parent", role: str = "role", text: str = "text", score: str = "score") -> DataFrame:
    """Each tree's best paths as formatted conversations.

    One row per path: tree, branch, formatted, and loss_spans, an array of (start, length) in
    characters of the formatted text, in order, for the texts of ``learned_role``. A turn is
    ``<|im_start|>role``, a line break, the text, ``<|im_end|>`` and a line break. Texts and
    roles are escaped, so control strings inside them stay plain text; ``turns`` reads them back.

    ``message`` identifies a message in its tree. A null or unknown parent makes a message
    a root. Null texts and roles are empty, null scores 0. Messages that reply to each other in a
    circle are an error. An empty table gives no rows. Other columns are not read.

    A message that is stored several times counts once; of different rows with one id, the
    smallest by parent, role, text and score counts. Messages with a null tree form one tree. A
    message with a null id has no replies, and is told from others of its tree by its contents.
    """
    own = settle(_distinct_messages(messages, tree, message, parent, role, text, score))
    texts = own.select("tree", "message", "role", escaped(F.col("text")).alias("body"))
    head = F.concat(F.lit(START), escaped_role(F.col("role")), F.lit("\n"))
    turns = best_paths(own.select("tree", "message", "parent", "score"), branches).join(texts, ["tree", "message"]).select(
        "tree", "branch", "back", "role", F.char_length(head).alias("before"), F.char_length("body").alias("length"), F.concat(head, "body", F.lit(END)).alias("turn"))
    earlier = Window.partitionBy("tree", "branch").orderBy(F.desc("back")).rowsBetween(Window.unboundedPreceding, -1)
    placed = turns.withColumn("at", F.coalesce(F.sum(F.char_length("turn")).over(earlier), F.lit(0)))
    span = F.when(F.col("role") == learned_role, F.struct((F.col("at") + F.col("before")).alias("start"), F.col("length").cast("long").alias("length")))
    found = placed.groupBy("tree", "branch").agg(F.array_sort(F.collect_list(F.struct(-F.col("back"), "turn"))).alias("turns"), F.array_sort(F.collect_list(span)).alias("loss_spans"))
    return found.select(F.col("tree.id").alias(tree), "branch", F.array_join("turns.turn", "").alias("formatted"), "loss_spans")


def turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, read back: an array of (role, text)."""
    parts = F.split(formatted, r"<\|im_end\|>\n")
    body = lambda turn: F.substr(turn, F.lit(len(START) + 1))
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda turn: F.struct(
        unescaped_role(F.substring_index(body(turn), "\n", 1)).alias("role"),
        unescaped(F.substr(body(turn), F.char_length(F.substring_index(body(turn), "\n", 1)) + 2)).alias("text")))


def learned_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss spans, read back, with nothing in between."""
    return F.array_join(F.transform(loss_spans, lambda s: unescaped(F.substr(formatted, (s.start + 1).cast("int"), s.length.cast("int")))), "")
