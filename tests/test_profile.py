import numpy as np

from verdant.functions.quantiles import in_ranges
from verdant.operators import profile


def test_twelve_values(spark):
    df = spark.createDataFrame([(i,) for i in range(1, 13)], "id bigint")
    r = profile.column_summary(df).collect()[0]
    assert (r.column, r.type, r.rows, r.missing) == ("id", "bigint", 12, 0)
    assert (r.min, r.q1, r.median, r.mean, r.q3, r.max) == (1.0, 3.75, 6.5, 6.5, 9.25, 12.0)


def test_nan_null_and_text(spark):
    rows = [(1.0, "a"), (float("nan"), None), (None, "b"), (3.0, "c"), (-1.0, "d")]
    df = spark.createDataFrame(rows, "x double, t string")
    out = {r.column: r for r in profile.column_summary(df).collect()}
    assert out["x"].missing == 2 and out["x"].min == -1.0 and out["x"].median == 1.0
    assert out["t"].missing == 1 and out["t"].q1 is None


def test_exact_quantiles_match_numpy(spark):
    # Dense values, heavy ties and far outliers, so that ranges are narrowed several times.
    rng = np.random.default_rng(3)
    vals = np.concatenate([rng.normal(size=3000), np.full(2000, 0.25), rng.integers(0, 5, 1000), [-1e300, 1e300]])
    df = spark.createDataFrame([(float(v),) for v in vals], "x double")
    r = profile.column_summary(df).collect()[0]
    q = np.quantile(vals, [0.25, 0.5, 0.75])
    assert np.allclose([r.q1, r.median, r.q3], q, rtol=0, atol=1e-12)


def test_by_class_has_null_group(spark):
    rows = [("a", 1.0), ("a", 3.0), (None, 5.0), ("b", float("nan"))]
    df = spark.createDataFrame(rows, "species string, x double")
    out = {(r.species, r.column): r for r in profile.column_summary_by_class(df, "species", ["x"]).collect()}
    assert out[("a", "x")].median == 2.0
    assert out[(None, "x")].rows == 1
    assert out[("b", "x")].missing == 1 and out[("b", "x")].min is None


def test_approx_within_rank_bound(spark):
    rng = np.random.default_rng(5)
    vals = rng.normal(size=20000)
    df = spark.createDataFrame([(float(v),) for v in vals], "x double")
    r = profile.column_summary_approx(df, ["x"]).collect()[0]
    s = np.sort(vals)
    for q, got in zip([0.25, 0.5, 0.75], [r.q1, r.median, r.q3]):
        pos = np.searchsorted(s, got)
        assert abs(pos - (len(s) - 1) * q) <= max(1, 0.001 * len(s)) + 1


def test_approx_profile_within_bound_on_specimens(spark, data_dir):
    import math

    from verdant.plans import preparation
    from verdant.sources.tables import MEASUREMENTS, read_table

    folder = f"{data_dir}/sf0.01"
    got = {r.column: r for r in preparation.column_summary_approx(spark, folder).collect()}
    df = read_table(spark, folder, "specimens")
    for f in MEASUREMENTS:
        vals = sorted(v for (v,) in df.select(f).collect() if v is not None and not math.isnan(v))
        m = len(vals)
        assert got[f].rows == df.count() and got[f].missing == df.count() - m
        for q, approx in zip([0.25, 0.5, 0.75], [got[f].q1, got[f].median, got[f].q3]):
            target = (m - 1) * q  # 0-based position
            lo, hi = math.floor(target - max(1, 0.001 * m)), math.ceil(target + max(1, 0.001 * m))
            assert approx in vals[max(0, lo): min(m, hi + 1)]


def test_quartiles_of_two_heavily_tied_values(spark):
    df = spark.range(600_000).selectExpr("cast(id % 2 as double) AS x")
    r = profile.column_summary(df).collect()[0]
    assert (r.q1, r.median, r.q3) == (0.0, 0.5, 1.0)


def test_values_of_a_column_do_not_meet_in_one_task(spark):
    values = spark.createDataFrame([("a", float(i)) for i in range(100)], "column string, v double")
    bounds = spark.createDataFrame([("a", 0, 10.0, 19.0)], "column string, _range int, _lo double, _hi double")
    within = in_ranges(values, ["column"], "v", bounds)
    assert within.count() == 10
    plan = within._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
