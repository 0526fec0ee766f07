import hashlib

import pytest
from pyspark.sql import functions as F

from verdant.operators import split


def _ids(spark, n):
    return spark.createDataFrame([(i,) for i in range(1, n + 1)], "id bigint")


def test_twelve_rows_seed_123(spark):
    df = _ids(spark, 12)
    order = sorted(range(1, 13), key=lambda i: (hashlib.md5(f"123:{i}".encode()).hexdigest(), i))
    assert order == [6, 5, 1, 8, 7, 2, 9, 11, 4, 3, 10, 12]
    test = sorted(r.id for r in split.split_test(df, "id").collect())
    train = sorted(r.id for r in split.split_train(df, "id").collect())
    assert test == [3, 10, 12]
    assert len(train) == 9 and set(train) | set(test) == set(range(1, 13))


def test_exact_disjoint_and_partition_independent(spark, monkeypatch):
    # Small groups force the prefix refinement to run several passes.
    monkeypatch.setattr(split, "SMALL_GROUP", 3)
    monkeypatch.setattr(split, "PREFIX_DIGITS", 1)
    df = _ids(spark, 1000)
    expected = sorted(range(1, 1001), key=lambda i: (hashlib.md5(f"7:{i}".encode()).hexdigest(), i))[:666]
    for frame in (df, df.repartition(13), df.orderBy(F.desc("id")).coalesce(1)):
        train = sorted(r.id for r in split.split_train(frame, "id", fraction=2 / 3, seed=7).collect())
        assert train == sorted(expected)
    test = split.split_test(df, "id", fraction=2 / 3, seed=7)
    assert test.count() == 334
    assert test.join(split.split_train(df, "id", 2 / 3, 7), "id").count() == 0


def test_counts_and_edges(spark):
    df = _ids(spark, 1)
    rows = {r.is_train: r.rows for r in split.split_counts(df, "id").collect()}
    assert rows == {True: 0, False: 1}
    assert split.split_train(df, "id").count() == 0


@pytest.mark.parametrize("rows", [[(1,), (1,), (2,)], [(1,), (None,)]])
def test_bad_keys_fail(spark, rows):
    df = spark.createDataFrame(rows, "id bigint")
    with pytest.raises(ValueError):
        split.split_train(df, "id")


from hypothesis import given, settings
from hypothesis import strategies as st


@settings(max_examples=6, deadline=None)
@given(n=st.integers(min_value=0, max_value=300), fraction=st.sampled_from([0.0, 0.1, 0.5, 0.75, 1.0]),
       seed=st.integers(min_value=0, max_value=10_000), parts=st.integers(min_value=1, max_value=7))
def test_split_properties(spark, n, fraction, seed, parts):
    ids = [i * 7919 % 100_003 for i in range(1, n + 1)]
    df = spark.createDataFrame([(i,) for i in ids], "id bigint").repartition(parts)
    train = sorted(r.id for r in split.split_train(df, "id", fraction, seed).collect())
    test = sorted(r.id for r in split.split_test(df, "id", fraction, seed).collect())
    import math

    want = sorted(sorted(ids, key=lambda i: (hashlib.md5(f"{seed}:{i}".encode()).hexdigest(), i))[:math.floor(fraction * n)])
    assert train == want
    assert sorted(train + test) == sorted(ids)
