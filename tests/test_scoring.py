import numpy as np
import pytest
from pyspark.sql import functions as F

from verdant.functions.trees import Node
from verdant.operators import scoring
from verdant.operators.prepare import Signature
from verdant.sources.model_store import ModelTables, StoredModel, load_model, model_save


def _random_model(n_trees=20, depth=3, seed=0):
    rng = np.random.default_rng(seed)
    trees = {}
    for rnd in range(n_trees // 2):
        for c in range(2):
            nodes = {}

            def grow(i, d):
                if d == depth or rng.random() < 0.2:
                    nodes[i] = Node(i, None, None, None, float(rng.normal()))
                    return
                nodes[i] = Node(i, f"f{rng.integers(0, 2)}", float(rng.integers(0, 6)), bool(rng.random() < 0.5), None)
                grow(2 * i, d + 1)
                grow(2 * i + 1, d + 1)

            grow(1, 0)
            trees[(rnd, c)] = nodes
    sig = Signature((("f0", "double"), ("f1", "double")))
    return StoredModel("run", "boosted_trees", "m", None, sig, ["no", "yes"], [0, 1], trees=trees)


def _walk(model, x):
    m = np.zeros(2)
    for (rnd, c), nodes in model.trees.items():
        i = 1
        while nodes[i].is_split:
            n = nodes[i]
            v = x[int(n.feature[1])]
            i = 2 * i if (v is not None and not np.isnan(v) and v < n.threshold) or (
                (v is None or np.isnan(v)) and n.missing_left) else 2 * i + 1
        m[c] += nodes[i].leaf_value
    e = np.exp(m - m.max())
    return e / e.sum()


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(1)
    data = []
    for i in range(400):
        a, b = float(rng.integers(0, 7)), float(rng.integers(0, 7))
        if i % 17 == 0:
            a = None
        if i % 23 == 0:
            b = float("nan")
        data.append((i, a, b))
    return spark.createDataFrame(data, "id bigint, f0 double, f1 double")


def test_scores_match_a_row_walk(spark, rows):
    model = _random_model()
    want = {r.id: _walk(model, [r.f0, r.f1]) for r in rows.collect()}
    for r in scoring.score(model, rows, ["id"]).collect():
        assert np.allclose([r.no, r.yes], want[r.id], atol=1e-12)
        assert r.prediction == ("yes" if want[r.id][1] > want[r.id][0] else "no")


def test_save_load_round_trip(spark, rows, tmp_path):
    model = _random_model(seed=3)
    path = str(tmp_path / "model")
    model_save(spark, model, path)
    model_save(spark, model, path)
    back = load_model(ModelTables.from_saved(spark, path), "run")
    assert back.levels == model.levels and back.features == ["f0", "f1"]
    assert spark.read.parquet(f"{path}/nodes").count() == sum(len(t) for t in model.trees.values())
    a = scoring.score(model, rows, ["id"]).orderBy("id").collect()
    b = scoring.score(back, rows, ["id"]).orderBy("id").collect()
    assert a == b


def test_malformed_tree_fails_to_load(spark, tmp_path):
    model = _random_model(seed=4)
    key = next(iter(model.trees))
    model.trees[key] = {1: Node(1, "f0", 1.0, True, None), 2: Node(2, None, None, None, 0.5)}
    path = str(tmp_path / "bad")
    model_save(spark, model, path)
    with pytest.raises(ValueError):
        load_model(ModelTables.from_saved(spark, path), "run")
    with pytest.raises(ValueError):
        load_model(ModelTables.from_saved(spark, path), "unknown-run")


def test_argmax_first_wins_ties(spark):
    df = spark.createDataFrame([(0.4, 0.4, 0.2), (None, float("nan"), 0.1), (None, None, None)], "a double, b double, c double")
    from verdant.functions.columns import argmax_level

    got = [r.p for r in df.select(argmax_level([F.col("a"), F.col("b"), F.col("c")], ["a", "b", "c"]).alias("p")).collect()]
    assert got == ["a", "c", None]


def test_null_cells_follow_sql_rules(spark):
    # Made-up node rows with null cells, as a damaged node table may hold.
    tree_a = {1: Node(1, None, 2.0, True, None), 2: Node(2, None, None, None, 1.0), 3: Node(3, None, None, None, 5.0)}
    tree_b = {1: Node(1, "f0", None, None, None), 2: Node(2, None, None, None, 7.0), 3: Node(3, None, None, None, None)}
    sig = Signature((("f0", "double"), ("f1", "double")))
    model = StoredModel("run", "boosted_trees", "m", None, sig, ["no", "yes"], [0, 1],
                        trees={(0, 0): tree_a, (0, 1): tree_b})
    df = spark.createDataFrame([(1, 1.0, 1.0), (2, None, 1.0)], "id bigint, f0 double, f1 double")
    # Unknown feature with missing_left: every row goes left (1.0). Null threshold and flag: right,
    # to a leaf without value (adds 0).
    e = np.exp([1.0, 0.0])
    want = e / e.sum()
    for r in scoring.score(model, df, ["id"]).collect():
        assert np.allclose([r.no, r.yes], want, atol=1e-12)
