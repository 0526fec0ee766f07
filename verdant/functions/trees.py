"""Boosted-tree ensembles as Spark column expressions.

A tree is a dict ``node_id -> Node``; node i has children 2i and 2i+1.
Rows with ``x < threshold`` go left; a null (or NaN, which callers turn into
null first) feature goes left exactly when ``missing_left``. Scoring compiles
each tree into nested ``CASE WHEN`` expressions, so it runs inside whole-stage
code generation next to the scan, with no Python in the data path.

Stored node rows may have null cells. Scoring then follows SQL semantics: a
node with both children stored is a split, an unknown split feature counts as
a missing value, a null threshold or missing_left is "not true", and a null
leaf value adds nothing. ``validate_tree`` is the strict check for loading.
"""

from __future__ import annotations

import math

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Node:
    node_id: int
    feature: str | None
    threshold: float | None
    missing_left: bool | None
    leaf_value: float | None
    gain: float | None = None
    cover: float | None = None

    @property
    def is_split(self) -> bool:
        return self.feature is not None


def validate_tree(nodes: Mapping[int, Node], label: str = "tree") -> None:
    """A split must have both children; a leaf must carry a value; node 1 must exist.

    A split with a null threshold is kept: no value compares below it, so
    only rows routed by missing_left go left there.
    """
    if 1 not in nodes:
        raise ValueError(f"{label}: no root node")
    for i, n in nodes.items():
        if n.is_split:
            if 2 * i not in nodes or 2 * i + 1 not in nodes:
                raise ValueError(f"{label}: split node {i} lacks a child")
        elif n.leaf_value is None:
            raise ValueError(f"{label}: leaf node {i} lacks a value")


def sql_double(v: float | None) -> str:
    """A double literal that parses back to exactly this value."""
    if v is None:
        return "CAST(NULL AS DOUBLE)"
    if not math.isfinite(v):
        return f"CAST('{v}' AS DOUBLE)"
    return f"{float(v)!r}D"


def has_children(nodes: Mapping[int, Node], node_id: int) -> bool:
    """Scoring treats a node as a split exactly when both of its children are stored."""
    return 2 * node_id in nodes and 2 * node_id + 1 in nodes


def _goes_left_sql(n: Node, features: Mapping[str, str]) -> str:
    # A null missing_left sends missing values right; an unknown feature counts as missing.
    missing_left = bool(n.missing_left)
    if n.feature is None:
        return "true" if missing_left else "false"
    x = features[n.feature]
    cond = f"({x} < {sql_double(n.threshold)})"
    if missing_left:
        cond = f"({cond} OR {x} IS NULL)"
    return cond


def _tree_sql(nodes: Mapping[int, Node], features: Mapping[str, str], node_id: int) -> str:
    if not has_children(nodes, node_id):
        n = nodes.get(node_id)
        # A missing leaf value adds nothing to the margin, as a SQL sum would.
        return sql_double(n.leaf_value if n is not None and n.leaf_value is not None else 0.0)
    n = nodes[node_id]
    return (f"CASE WHEN {_goes_left_sql(n, features)} THEN {_tree_sql(nodes, features, 2 * node_id)} "
            f"ELSE {_tree_sql(nodes, features, 2 * node_id + 1)} END")


def tree_expr(nodes: Mapping[int, Node], features: Mapping[str, str]) -> Column:
    """Leaf value reached by a row, as one nested expression.

    ``features`` maps a feature name to SQL text for its value with NaN
    already turned into null. The tree is rendered as SQL text and parsed
    once, which keeps building a large ensemble cheap on the driver.
    """
    return F.expr(_tree_sql(nodes, features, 1))


def feature_sql(name: str) -> str:
    """SQL text for a feature column as a double, NaN as null."""
    return f"nanvl(CAST(`{name}` AS DOUBLE), CAST(NULL AS DOUBLE))"


def sum_exprs(exprs: list[Column]) -> Column:
    """Balanced sum, so deep ensembles do not build one very deep Add chain."""
    if not exprs:
        return F.lit(0.0)
    while len(exprs) > 1:
        exprs = [exprs[i] + exprs[i + 1] if i + 1 < len(exprs) else exprs[i] for i in range(0, len(exprs), 2)]
    return exprs[0]
