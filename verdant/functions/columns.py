"""Column expressions shared by the operators. All are Spark built-ins, so they
stay inside whole-stage code generation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Probability floor used by log loss, as in -ln(max(p, 1e-16)).
LOG_LOSS_FLOOR = 1e-16

# Leading/trailing white space, the no-break space U+00A0 included.
_EDGE_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"


def col(c: str | Column) -> Column:
    """A column from a name or an existing column."""
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes null; every other value, null included, passes through."""
    return F.nanvl(col(c), F.lit(None).cast("double"))


def is_missing(c: str | Column) -> Column:
    """True where a value is null or NaN."""
    return col(c).isNull() | F.isnan(col(c))


def clean_label(c: str | Column) -> Column:
    """Lower-case, strip surrounding white space (U+00A0 too); blank becomes null."""
    stripped = F.regexp_replace(col(c), _EDGE_SPACE, "")
    return F.when(F.length(stripped) > 0, F.lower(stripped))


def softmax(margins: Sequence[Column]) -> list[Column]:
    """Soft-max of K margin columns, stable: the largest margin is subtracted first."""
    top = F.greatest(*margins) if len(margins) > 1 else margins[0]
    exps = [F.exp(m - top) for m in margins]
    total = exps[0]
    for e in exps[1:]:
        total = total + e
    return [e / total for e in exps]


def argmax_level(scores: Sequence[Column], levels: Sequence[str]) -> Column:
    """Name of the level with the largest score, the earliest level on a tie.

    Null and NaN scores are ignored; a row with none left gives null.
    """
    arr = F.array(*[nan_to_null(s) for s in scores])
    top = F.array_max(arr)
    pos = F.array_position(arr, top)
    names = F.array(*[F.lit(v) for v in levels])
    return F.when(top.isNotNull(), F.get(names, (pos - 1).cast("int")))


def true_class_probability(label: Column, probs: Sequence[Column], levels: Sequence[str]) -> Column:
    """The probability column named by the label, null when the label names none."""
    expr = None
    for lv, p in zip(levels, probs):
        expr = F.when(label == F.lit(lv), p) if expr is None else expr.when(label == F.lit(lv), p)
    return expr


def neg_log(p: Column) -> Column:
    """-ln(max(p, 1e-16)): a row's log-loss term."""
    return -F.ln(F.greatest(p, F.lit(LOG_LOSS_FLOOR)))


def hash_order_key(key: str | Column, seed: int | str) -> Column:
    """Lower-case hex md5 of '<seed>:<key in decimal>', the seeded row order."""
    return F.md5(F.concat(F.lit(f"{seed}:"), col(key).cast("string")))


def hash_unit(parts: Sequence[Column | str]) -> Column:
    """First 8 hex digits of md5(parts joined by ':') over 2^32: a seeded uniform draw."""
    text = F.concat_ws(":", *[p if isinstance(p, Column) else F.lit(p) for p in parts])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)
