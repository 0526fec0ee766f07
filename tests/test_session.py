"""Where jobs write on a cluster: the warehouse counts by whether executors share it, not by its name."""

import pytest

from verdant import session
from verdant.plans import registry, scoring, training
from verdant.streaming import jobs as streaming


@pytest.fixture
def on_cluster(spark, tmp_path, monkeypatch):
    """The session as a cluster's would look, with a warehouse folder of the default name."""
    settings = {"spark.sql.warehouse.dir": f"file:{tmp_path}/spark-warehouse"}
    plain = type(spark.conf).get
    monkeypatch.setattr(type(spark.conf), "get", lambda conf, key, *default: settings.get(key) or plain(conf, key, *default))
    monkeypatch.setattr(spark.sparkContext, "master", "spark://cluster:7077")
    return spark


def test_shared_warehouse_of_the_default_name_is_used(on_cluster, tmp_path):
    folder = session.fresh_folder(on_cluster, "baseline")
    assert folder.startswith(f"file:{tmp_path}/spark-warehouse/verdant-runs/baseline-")
    on_cluster.range(5).write.parquet(folder)
    assert on_cluster.read.parquet(folder).count() == 5
    assert [p.name for p in (tmp_path / "spark-warehouse").iterdir()] == ["verdant-runs"]  # the trial left nothing


def test_unshared_warehouse_gives_way_to_the_checkpoint_folder(on_cluster, tmp_path, monkeypatch):
    (tmp_path / "spark-warehouse").write_text("")  # a file: no executor can write below it
    assert session.workspace_root(on_cluster) == on_cluster.sparkContext.getCheckpointDir()
    monkeypatch.setattr(session, "executors_share", lambda spark, folder: False)
    with pytest.raises(ValueError, match="do not share"):
        session.workspace_root(on_cluster)


WRITING = [  # jobs that write under the workspace
    scoring.baseline_table,
    scoring.best_model_registration,
    scoring.intake_batch_scoring,
    streaming.intake_stream_scoring,
    training.logit_training_run,
    scoring.logit_baseline_append,
    scoring.model_save_job,
    training.own_table_training_run,
    registry.run_log,
    registry.register_model,
    streaming.stream_baseline_accuracy,
]


@pytest.mark.parametrize("job", WRITING, ids=lambda job: job.__name__)
def test_job_writes_to_a_warehouse_of_the_default_name(on_cluster, data_dir, tmp_path, job):
    assert job(on_cluster, f"{data_dir}/sf0.001").count() > 0
    assert list((tmp_path / "spark-warehouse" / "verdant-runs").iterdir())
