"""Vectorised scoring of large tree ensembles inside Arrow batches.

Nested ``CASE WHEN`` expressions (``verdant.functions.trees``) suit a handful
of trees; past that, generated code grows beyond what the JIT compiles well.
Here the ensemble is packed once on the driver into flat NumPy arrays (its
size is bounded by the model, not the data) and broadcast; each Arrow batch
walks all trees at once, one depth level per vectorised step.
"""

from __future__ import annotations

import numpy as np

# Trees walked together; bounds the (rows x trees) index matrix of a batch.
TREE_CHUNK = 256


def pack(trees: dict, class_positions: dict, features: list[str]) -> dict:
    """Flatten ``{(round, class_code): {node_id: Node}}`` into a dict of arrays.

    Keys: feature, threshold, missing_left, left and right (child positions;
    a leaf points to itself), value (leaf value), roots, tree_class, depth and
    n_classes. Plain arrays, so the broadcast needs no class of this package.
    """
    fidx = {f: i for i, f in enumerate(features)}
    feat, thr, ml, left, right, val, roots, tcls = [], [], [], [], [], [], [], []
    depth = 0
    for (rnd, code), nodes in sorted(trees.items()):
        base = len(feat)
        order = sorted(nodes)
        pos = {nid: base + i for i, nid in enumerate(order)}
        for nid in order:
            n = nodes[nid]
            me = pos[nid]
            depth = max(depth, int(nid).bit_length() - 1)
            if 2 * nid in pos and 2 * nid + 1 in pos:
                # An unknown feature reads the all-missing column at index len(features).
                feat.append(fidx.get(n.feature, len(features)))
                thr.append(float("nan") if n.threshold is None else float(n.threshold))
                ml.append(bool(n.missing_left))  # a null flag sends missing values right
                left.append(pos[2 * nid])
                right.append(pos[2 * nid + 1])
                val.append(0.0)
            else:
                feat.append(0)
                thr.append(0.0)
                ml.append(False)
                left.append(me)
                right.append(me)
                val.append(0.0 if n.leaf_value is None else float(n.leaf_value))
        roots.append(pos[1])
        tcls.append(class_positions[code])
    return {
        "feature": np.asarray(feat, np.int32), "threshold": np.asarray(thr, np.float64),
        "missing_left": np.asarray(ml, bool), "left": np.asarray(left, np.int64),
        "right": np.asarray(right, np.int64), "value": np.asarray(val, np.float64),
        "roots": np.asarray(roots, np.int64), "tree_class": np.asarray(tcls, np.int32),
        "depth": depth, "n_classes": len(class_positions),
    }


def margins(pe: dict, x: np.ndarray) -> np.ndarray:
    """(rows x classes) sums of the leaf values reached; NaN features are missing."""
    n = x.shape[0]
    x = np.column_stack([x, np.full(n, np.nan)])  # the all-missing column for unknown features
    k_classes = pe["n_classes"]
    roots = pe["roots"]
    out = np.zeros((n, k_classes), np.float64)
    rows = np.arange(n)[:, None]
    for start in range(0, len(roots), TREE_CHUNK):
        chunk = roots[start : start + TREE_CHUNK]
        idx = np.broadcast_to(chunk, (n, len(chunk))).copy()
        for _ in range(pe["depth"]):
            xv = x[rows, pe["feature"][idx]]
            go_left = (xv < pe["threshold"][idx]) | (np.isnan(xv) & pe["missing_left"][idx])
            idx = np.where(go_left, pe["left"][idx], pe["right"][idx])
        vals = pe["value"][idx]
        cls = pe["tree_class"][start : start + TREE_CHUNK]
        for k in range(k_classes):
            sel = cls == k
            if sel.any():
                out[:, k] += vals[:, sel].sum(axis=1)
    return out


def softmax_rows(m: np.ndarray) -> np.ndarray:
    """Row-wise soft-max of a (rows x classes) margin matrix, the largest margin subtracted first."""
    z = m - m.max(axis=1, keepdims=True)
    e = np.exp(z)
    return e / e.sum(axis=1, keepdims=True)
