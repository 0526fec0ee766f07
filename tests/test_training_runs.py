from verdant.plans import training


def _nodes(spark, ws):
    rows = spark.read.parquet(f"{ws}/model_tables/tree_nodes.parquet").drop("run_id").collect()
    return sorted(tuple(r) for r in rows)


def test_training_run_stores_logs_and_resumes(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.001"
    trials = [(0.5, 2, 0.0), (0.3, 3, 0.0)]
    fresh = str(tmp_path / "fresh")
    out = training.boosted_training_run(spark, folder, workspace=fresh, trials=trials, max_rounds=4).collect()
    assert len(out) == 2 and sum(r.chosen for r in out) == 1
    best = max(out, key=lambda r: (r.accuracy, [-ord(c) for c in r.run_id]))
    assert best.chosen
    runs = spark.read.parquet(f"{fresh}/runs").collect()
    assert {r.run_id for r in runs} == {r.run_id for r in out}
    assert all(set(r.params) == {"eta", "max_depth", "gamma"} for r in runs)

    # Interrupted after two rounds, then restarted with the same workspace.
    resumed = str(tmp_path / "resumed")
    training.boosted_training_run(spark, folder, workspace=resumed, trials=trials, max_rounds=2)
    again = training.boosted_training_run(spark, folder, workspace=resumed, trials=trials, max_rounds=4).collect()
    assert [(r.best_round, r.accuracy) for r in again] == [(r.best_round, r.accuracy) for r in out]
    state = spark.read.option("recursiveFileLookup", "true").parquet(f"{resumed}/state/eta_0.5_depth_2_gamma_0.0/nodes").collect()
    first = spark.read.option("recursiveFileLookup", "true").parquet(f"{fresh}/state/eta_0.5_depth_2_gamma_0.0/nodes").collect()
    assert sorted(map(tuple, state)) == sorted(map(tuple, first))


def test_sweep_ranks_by_accuracy_then_trial_order(spark, data_dir):
    from verdant.sources.tables import read_table

    df = read_table(spark, f"{data_dir}/sf0.001", "specimens")
    res = training.boost_sweep(spark, df, trials=[(0.5, 2, 0.0), (0.2, 1, 0.0), (0.5, 2, 0.0)], max_rounds=3, patience=2)
    assert sorted(r["rank"] for r in res) == [1, 2, 3]
    assert res[0]["accuracy"] == res[2]["accuracy"] and res[0]["rank"] < res[2]["rank"]
    for r in res:
        assert 0 <= r["best_round"] <= 2 and r["test_log_loss"] is not None


def test_deep_trees_do_not_depend_on_later_rounds(spark, data_dir):
    two, three = ({tuple(r) for r in training.boost_fit_deep(spark, f"{data_dir}/sf0.001", max_rounds=n).collect()} for n in (2, 3))
    assert {r[0] for r in two} == {0, 1} and two == {r for r in three if r[0] < 2}
    assert max(r[2] for r in three) <= 2047
