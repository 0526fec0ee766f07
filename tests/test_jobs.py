import pytest
from pyspark.sql import functions as F

from verdant.plans import registry, scoring, training
from verdant.sources.model_store import BOOSTED, LOGIT
from verdant.sources.tables import read_table, table_append, table_overwrite, target_exists, training_table_load


@pytest.fixture(scope="module")
def small(data_dir):
    return f"{data_dir}/sf0.001"


def test_baseline_append_follows_monitoring_mode(spark, small, tmp_path):
    target = str(tmp_path / "baseline")
    rows = scoring.baseline_table(spark, small, monitoring="ENABLED", target=target)
    n = read_table(spark, small, "specimens").count()
    assert rows.count() == n - int(0.75 * n)
    assert set(rows.columns) >= {"specimen_id", "prediction", "label", "model_version"}
    again = scoring.baseline_table(spark, small, monitoring="enabled", target=target)
    assert again.count() == rows.count()  # this run's rows only
    assert spark.read.parquet(target).count() == 2 * rows.count()  # appends are key-less
    assert scoring.baseline_table(spark, small, monitoring=" enabled ", target=target).count() == 0
    off = str(tmp_path / "off")
    assert scoring.baseline_table(spark, small, monitoring="disabled", target=off).count() == 0
    assert not target_exists(spark, off)


def test_intake_rerun_adds_nothing(spark, small, tmp_path):
    target = str(tmp_path / "scored")
    first = scoring.intake_batch_scoring(spark, small, target=target).count()
    second = scoring.intake_batch_scoring(spark, small, target=target).count()
    distinct = read_table(spark, small, "intake").select("intake_id").distinct().count()
    assert first == second == distinct


def test_register_model_appends_one_version(spark, small, tmp_path):
    target = str(tmp_path / "versions")
    registry.registry_copy(spark, small, str(tmp_path))
    before = spark.read.parquet(target).count()
    row = registry.register_model(spark, small, versions_target=target).collect()
    assert len(row) == 1
    top = read_table(spark, small, "versions").filter(F.col("name") == "specimen-classifier").agg(F.max("version")).first()[0]
    assert row[0].version == top + 1
    assert spark.read.parquet(target).count() == before + 1


def test_logit_training_run_logs_and_registers(spark, small, tmp_path):
    ws = str(tmp_path / "ws")
    out = training.logit_training_run(spark, small, workspace=ws).collect()
    assert len(out) == 3 * 5 and len({r.aic for r in out}) == 1
    runs = spark.read.parquet(f"{ws}/runs").collect()
    assert len(runs) == 1 and set(runs[0].metrics) == {"ResSS", "AIC"}
    assert runs[0].params == {"sample_weighting": "none"}
    assert abs(runs[0].metrics["AIC"] - out[0].aic) < 1e-9
    versions = spark.read.parquet(f"{ws}/versions")
    assert versions.filter(F.col("run_id") == runs[0].run_id).count() == 1


def test_training_runs_fail_on_repeated_key(spark, small, tmp_path):
    folder = str(tmp_path / "dup")
    spec = read_table(spark, small, "specimens")
    spec.unionByName(spec.limit(1)).write.parquet(f"{folder}/specimens.parquet")
    with pytest.raises(ValueError):
        training.logit_training_run(spark, folder, workspace=str(tmp_path / "ws"))
    with pytest.raises(ValueError):
        training.boosted_training_run(spark, folder, workspace=str(tmp_path / "ws2"), trials=[(0.5, 1, 0.0)],
                                      max_rounds=1)


def test_run_log_records_each_stored_boosted_model(spark, small, tmp_path):
    target = str(tmp_path / "runs")
    out = {r.run_id: r for r in registry.run_log(spark, small, runs_target=target).collect()}
    info = read_table(spark, small, "model_info").filter(F.col("kind") == "boosted_trees").collect()
    assert set(out) == {r.run_id for r in info}
    logged = {r.run_id: r for r in read_table(spark, small, "runs").collect()}
    for r in info:
        row = out[r.run_id]
        assert row.experiment == "/shared/evaluation"
        assert row.params == {k: r.params[k] for k in ("eta", "max_depth", "gamma")}
        acc = (logged[r.run_id].metrics or {}).get("accuracy") if r.run_id in logged else None
        assert row.metrics == ({} if acc is None or acc != acc else {"accuracy": acc})
        assert row.created_at == r.created_at
    assert spark.read.parquet(target).count() == len(info)


def test_two_registrations_in_one_workspace_get_two_versions(spark, small, tmp_path):
    first, second = (scoring.best_model_registration(spark, small, workspace=str(tmp_path / "ws")).first().model_version for _ in range(2))
    assert second == first + 1


def test_table_overwrite_replaces_all_rows(spark, small, tmp_path):
    target = str(tmp_path / "table")
    for n in (5, 3, 3):
        table_overwrite(spark.range(n), target)
        assert spark.read.parquet(target).count() == n


def test_append_of_other_column_names_fails(spark, tmp_path):
    target = str(tmp_path / "table")
    table_append(spark.createDataFrame([(1, 2)], "id int, a int"), target)
    with pytest.raises(ValueError):
        table_append(spark.createDataFrame([(1, 2)], "id int, b int"), target)


def test_training_files_are_each_checked(spark, small, tmp_path):
    files, target = str(tmp_path / "files"), str(tmp_path / "target")
    rows = read_table(spark, small, "specimens")
    rows.filter("specimen_id % 2 = 0").write.parquet(files)
    rows.filter("specimen_id % 2 = 1").drop("species").write.mode("append").parquet(files)
    with pytest.raises(ValueError, match="species"):
        training_table_load(spark, files, target)
    assert not target_exists(spark, target)


def test_trained_models_are_registered_and_scored(spark, small, tmp_path):
    ws = str(tmp_path / "ws")
    rows = []
    for depth in (1, 2):
        trained = training.boosted_training_run(spark, small, experiment="/own", workspace=ws, trials=[(0.5, depth, 0.0)], max_rounds=1).first()
        rows.append((trained, scoring.best_model_registration(spark, small, experiment="/own", workspace=ws)))
    (_, first), (trained, second) = rows
    version = second.first().model_version
    assert version == first.first().model_version + 1
    assert trained.accuracy > rows[0][0].accuracy
    scored = scoring.score_version(spark, small, ws, version)
    assert scored.select(second.drop("label", "model_version").columns).join(second.select("specimen_id"), "specimen_id", "left_semi").exceptAll(
        second.drop("label", "model_version")).isEmpty()


def test_only_boosted_versions_score_the_intake(spark, small):
    run, version = registry.registered_run(spark, small, BOOSTED)
    assert scoring.scorable_version(spark, small, version=version) == (run, version)
    for other in (registry.registered_run(spark, small, LOGIT)[1], 10_000):
        with pytest.raises(ValueError, match=f"no registered boosted_trees version {other}"):
            scoring.scorable_version(spark, small, version=other)
