import datetime as dt
from multiprocessing.pool import ThreadPool

from verdant.operators import runs as R
from verdant.sources.tables import RUNS_SCHEMA, VERSIONS_SCHEMA, table_append, table_scan

T0 = dt.datetime(2024, 1, 1)


def _runs(spark):
    rows = [
        ("r1", "/e", {"eta": "0.1"}, {"accuracy": 90.0}, "p1", T0),
        ("r2", "/e", {"eta": "0.2"}, {"accuracy": 95.0}, "p2", T0),
        ("r3", "/e", {"eta": "1e-04"}, {"accuracy": 95.0}, "p3", T0),
        ("r4", "/e", {"sample_weighting": "none"}, {"AIC": 10.0, "ResSS": 3.0}, "p4", T0),
        ("r5", "/e", {"eta": "x"}, {"accuracy": float("nan")}, None, T0),
        ("r2", "/e", {"eta": "0.2"}, {"accuracy": 95.0}, "p2", T0),  # a logging retry: exact copy
        ("r6", "/other", {}, {}, None, T0 + dt.timedelta(days=1)),
    ]
    return spark.createDataFrame(rows, RUNS_SCHEMA)


def _versions(spark, versions=(9, 10)):
    return spark.createDataFrame([("m", v, f"r{v}", f"path/{v}", T0) for v in versions], VERSIONS_SCHEMA)


def test_search_order_and_best(spark):
    order = [r.run_id for r in R.run_search(_runs(spark), "/e").orderBy("rank").collect()]
    assert order == ["r2", "r3", "r1", "r4", "r5"]
    best = {r.experiment: r for r in R.best_run(_runs(spark)).collect()}
    assert best["/e"].run_id == "r2" and "/other" not in best
    worst = {r.experiment: r for r in R.best_run(_runs(spark), maximize=False).collect()}
    assert worst["/e"].run_id == "r1"
    logit = R.best_logit_run(_runs(spark)).collect()
    assert [(r.run_id, r.aic, r.resss) for r in logit] == [("r4", 10.0, 3.0)]


def test_summary_and_reshaping(spark):
    s = {r.experiment: r for r in R.experiment_summary(_runs(spark)).collect()}
    assert (s["/e"].runs, s["/e"].failed, s["/e"].best_accuracy, s["/e"].min_aic) == (5, 0, 95.0, 10.0)
    assert s["/other"].failed == 1
    long = R.run_metrics_long(_runs(spark)).collect()
    assert len(long) == 6 and any(r.metric == "accuracy" and r.value is None for r in long)
    wide = {r.run_id: r for r in R.run_params_wide(_runs(spark)).collect()}
    assert wide["r3"].eta == 0.0001 and wide["r5"].eta is None and wide["r4"].sample_weighting == "none"


def test_registry(spark, tmp_path):
    versions = _versions(spark)
    latest = R.latest_version(versions).collect()[0]
    assert latest.version == 10
    target = str(tmp_path / "versions")
    versions.write.parquet(target)
    row = R.register_model(spark, spark.read.parquet(target), "r2", "m", versions_target=target).collect()[0]
    assert row.version == 11
    assert spark.read.parquet(target).count() == 3
    assert R.register_model(spark, spark.read.parquet(target), "", "m", versions_target=target).count() == 0
    assert spark.read.parquet(target).count() == 3
    orphans = R.orphan_versions(versions, _runs(spark)).collect()
    assert sorted(r.run_id for r in orphans) == ["r10", "r9"]


def test_registrations_at_the_same_time_get_versions_of_their_own(spark, tmp_path):
    for target in (str(tmp_path / "versions"), "shared_versions"):
        table_append(spark.createDataFrame([("a/b", 4, "r0", "p", None)], VERSIONS_SCHEMA), target)
        before = table_scan(spark, target)
        with ThreadPool(6) as pool:
            rows = pool.map(lambda k: R.register_model(spark, before, f"r{k}", "a/b", versions_target=target).first(), range(1, 7))
        assert sorted(r.version for r in rows) == list(range(5, 11))
        stored = {(r.version, r.run_id) for r in table_scan(spark, target).collect()}
        assert stored == {(4, "r0"), *((r.version, r.run_id) for r in rows)}
    new = str(tmp_path / "new")
    assert R.register_model(spark, before.limit(0), "r1", "m", versions_target=new).first().version == 1
    assert table_scan(spark, new).count() == 1


def test_ranks_of_many_tied_runs_are_gapless(spark):
    from verdant.operators.runs import run_search

    runs = spark.range(600_000).selectExpr("md5(cast(id AS string)) AS run_id", "'x' AS experiment",
                                           "map('accuracy', cast(id % 100 AS double)) AS metrics", "'p' AS model_path")
    ranked = run_search(runs, "x")
    got = ranked.selectExpr("count(distinct rank)", "min(rank)", "max(rank)").first()
    assert tuple(got) == (600_000, 1, 600_000)
    assert [r.value for r in ranked.filter("rank in (1, 6000, 6001)").orderBy("rank").collect()] == [99.0, 99.0, 98.0]
