import os

from pyspark.sql import functions as F

from verdant.plans import monitoring
from verdant.sources.tables import read_table
from verdant.streaming import jobs


def test_baseline_stream_counts_copies_once_across_restarts(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.001"
    base = read_table(spark, folder, "baseline")
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    parts = base.randomSplit([0.5, 0.5], seed=7)
    work = str(tmp_path / "work")
    # First half arrives, the job runs and stops; the rest (and copies of the first half) arrive later.
    parts[0].coalesce(1).write.parquet(f"{landing}/a")
    os.rename(next(p for p in _files(f"{landing}/a")), f"{landing}/part-a.parquet")
    jobs.baseline_accuracy_stream(spark, f"{landing}/part-*.parquet", f"{work}/out", f"{work}/ckpt")
    base.coalesce(1).write.parquet(f"{landing}/b")
    os.rename(next(p for p in _files(f"{landing}/b")), f"{landing}/part-b.parquet")
    got = jobs.baseline_accuracy_stream(spark, f"{landing}/part-*.parquet", f"{work}/out", f"{work}/ckpt")
    want = monitoring.accuracy_by_version(spark, folder)
    assert sorted(got.collect()) == sorted(want.collect())


def _files(path):
    return [os.path.join(path, f) for f in os.listdir(path) if f.endswith(".parquet")]


def test_intake_stream_equals_batch_scoring(spark, data_dir, tmp_path):
    from verdant.plans import scoring

    folder = f"{data_dir}/sf0.001"
    work = str(tmp_path / "intake")
    first = jobs.intake_stream_scoring(spark, folder, work)
    again = jobs.intake_stream_scoring(spark, folder, work)
    batch = scoring.intake_batch_scoring(spark, folder, target=str(tmp_path / "batch"))
    assert first.count() == again.count() == batch.count()
    assert first.exceptAll(batch).count() == 0
    assert first.groupBy("intake_id").count().filter(F.col("count") > 1).count() == 0


def test_intake_repeats_in_later_files_are_scored_once(spark, data_dir, tmp_path):
    from verdant.plans import scoring

    folder = f"{data_dir}/sf0.001"
    intake = read_table(spark, folder, "intake")
    ids = sorted(r.intake_id for r in intake.select("intake_id").distinct().collect())
    cut = ids[len(ids) // 2]
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    work = str(tmp_path / "work")
    early = intake.filter(F.col("intake_id") <= cut)
    early.coalesce(1).write.parquet(f"{landing}/a")
    os.rename(_files(f"{landing}/a")[0], f"{landing}/intake-a.parquet")
    jobs.score_intake_stream(spark, folder, f"{landing}/intake-*.parquet", f"{work}/scored", f"{work}/ckpt")
    # The second delivery repeats every early row and adds the rest.
    intake.coalesce(1).write.parquet(f"{landing}/b")
    os.rename(_files(f"{landing}/b")[0], f"{landing}/intake-b.parquet")
    got = jobs.score_intake_stream(spark, folder, f"{landing}/intake-*.parquet", f"{work}/scored", f"{work}/ckpt")
    assert got.count() == len(ids)
    batch = scoring.intake_batch_scoring(spark, folder, target=str(tmp_path / "batch"))
    assert got.exceptAll(batch).count() == 0 and batch.exceptAll(got).count() == 0


def _three_files(df, target):
    df.repartition(3).write.parquet(target)
    return target


def test_streams_read_tables_of_several_files(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.001"
    baseline = _three_files(read_table(spark, folder, "baseline"), str(tmp_path / "data/baseline.parquet"))
    got = jobs.stream_baseline_accuracy(spark, os.path.dirname(baseline), str(tmp_path / "accuracy"))
    assert sorted(got.collect()) == sorted(monitoring.accuracy_by_version(spark, folder).collect())
    intake = read_table(spark, folder, "intake")
    scored = jobs.score_intake_stream(spark, folder, _three_files(intake, str(tmp_path / "data/intake.parquet")), str(tmp_path / "scored"), str(tmp_path / "progress"))
    assert scored.count() == intake.select("intake_id").distinct().count()


def test_older_half_delivered_later_is_scored_and_the_version_stays(spark, data_dir, tmp_path):
    folder, landing, work = f"{data_dir}/sf0.001", str(tmp_path / "landing"), str(tmp_path / "work")
    own = str(tmp_path / "tables")
    for table in ("versions", "tree_nodes", "coefficients", "model_levels", "model_info"):
        read_table(spark, folder, table).write.parquet(f"{own}/{table}.parquet")
    intake = read_table(spark, folder, "intake")
    middle = intake.selectExpr("percentile_approx(received_at, 0.5)").first()[0]
    intake.filter(F.col("received_at") >= middle).write.parquet(f"{landing}/a")
    first = jobs.score_intake_stream(spark, own, f"{landing}/*", f"{work}/scored", f"{work}/progress")
    version = first.first().model_version
    newest = read_table(spark, own, "versions").filter(F.col("version") == version).filter("name = 'specimen-classifier'")
    newest.withColumn("version", F.lit(version + 100)).write.mode("append").parquet(f"{own}/versions.parquet")
    intake.filter(F.col("received_at") < middle).write.parquet(f"{landing}/b")
    got = jobs.score_intake_stream(spark, own, f"{landing}/*", f"{work}/scored", f"{work}/progress")
    assert got.count() == intake.select("intake_id").distinct().count()
    assert [r.model_version for r in got.select("model_version").distinct().collect()] == [version]
