"""Structured Streaming jobs: score intake as it arrives, and keep per-version
held-out accuracy current as scored rows arrive.

Both jobs keep their progress in a checkpoint folder, so a stopped job
restarts where it left off: the file source records which files it has
read, the state store keeps the keys already seen, and the sinks are
exactly-once (the Parquet file sink commits through its metadata log; the
result table is rewritten whole for each micro-batch, which is idempotent).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.functions.columns import clean_label
from verdant.operators import prepare
from verdant.operators.scoring import score
from verdant.session import fresh_folder
from verdant.sources.model_store import ModelTables, load_model
from verdant.sources.tables import BASELINE_SCHEMA, INTAKE_SCHEMA, target_exists

# Files of one micro-batch. A large table is read in few batches, and a batch stays well below a cluster's memory.
FILES_PER_BATCH = 1000


def _run_available(query) -> None:
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err


def file_stream(spark: SparkSession, path: str, schema, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """A folder of Parquet files or a glob pattern, read as a stream with a declared schema."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(path)


def table_files(folder: str, name: str) -> str:
    """A pattern for ``<folder>/<name>.parquet``, which streams read whether it is one file or a folder of them."""
    return f"{folder.rstrip('/')}/{{{name}}}.parquet"


def fixed_version(spark: SparkSession, folder: str, name: str, version: int | None, checkpoint: str) -> tuple[str, int]:
    """(run_id, version) that a stream scores with: chosen at its first start, and kept beside its checkpoint for every later one."""
    from verdant.plans.scoring import scorable_version

    kept = f"{checkpoint.rstrip('/')}-version"
    if target_exists(spark, kept):
        own = spark.read.parquet(kept).first()["version"]
        if version not in (None, own):
            raise ValueError(f"the stream at {checkpoint} scores with version {own}, not {version}")
        version = own
    run_id, version = scorable_version(spark, folder, name, version)
    if not target_exists(spark, kept):
        spark.createDataFrame([(version,)], "version int").write.parquet(kept)
    return run_id, version


def score_intake_stream(spark: SparkSession, folder: str, source: str, target: str, checkpoint: str,
                        name: str = "specimen-classifier", version: int | None = None) -> DataFrame:
    """Score intake read as a stream with a model version fixed at its first start; append each intake_id once.

    A repeated delivery is dropped however late it comes, so the state holds every
    intake_id. On a cluster, use the RocksDB state store, which keeps it on disk.
    Returns the scored table read back (only committed files).
    """
    run_id, version = fixed_version(spark, folder, name, version, checkpoint)
    model = load_model(ModelTables.from_folder(spark, folder), run_id, validate=False)
    stream = file_stream(spark, source, INTAKE_SCHEMA)
    prepare.signature_project(stream, model.signature)  # the stream must carry every signature column
    once = stream.dropDuplicates(["intake_id"])
    names = [str(v) for v in model.levels]
    scored = score(model, once, ["intake_id", "received_at"], extra=[clean_label(F.col("species")).alias("label")])
    out = scored.select("intake_id", "received_at", *names, "prediction", "label",
                        F.lit(int(version)).alias("model_version"))
    query = (
        out.writeStream.format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    _run_available(query)
    return spark.read.schema(out.schema).parquet(target)


def intake_stream_scoring(spark: SparkSession, folder: str, workspace: str | None = None) -> DataFrame:
    """Stream the folder's intake table through the newest boosted model version."""
    workspace = workspace or fresh_folder(spark, "intake-stream")
    return score_intake_stream(spark, folder, table_files(folder, "intake"), f"{workspace}/scored",
                               f"{workspace}/checkpoint")


def baseline_accuracy_stream(spark: SparkSession, source: str, target: str, checkpoint: str) -> DataFrame:
    """Per-version accuracy over a stream of scored rows, a repeated (key, version) counted once.

    The de-duplication state holds the (specimen_id, model_version) keys seen;
    the per-version counts are a streaming aggregation whose whole result
    replaces the result table after each micro-batch.
    """
    rows = file_stream(spark, source, BASELINE_SCHEMA)
    once = rows.select("specimen_id", "model_version", "prediction", "label").dropDuplicates(
        ["specimen_id", "model_version"])
    counts = once.groupBy("model_version").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("label").alias("labelled"),
        F.count_if(F.col("prediction") == F.col("label")).alias("correct"),
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.select(
            "model_version", "rows", "labelled", "correct",
            F.when(F.col("labelled") > 0, F.lit(100.0) * F.col("correct") / F.col("labelled")).alias("accuracy"),
        ).write.mode("overwrite").parquet(target)

    query = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run_available(query)
    if not target_exists(spark, target):
        return spark.createDataFrame([], "model_version int, rows bigint, labelled bigint, correct bigint, accuracy double")
    return spark.read.parquet(target)


def stream_baseline_accuracy(spark: SparkSession, folder: str, workspace: str | None = None) -> DataFrame:
    """Stream the folder's baseline table into per-version accuracy."""
    workspace = workspace or fresh_folder(spark, "baseline-stream")
    return baseline_accuracy_stream(spark, table_files(folder, "baseline"), f"{workspace}/accuracy",
                                    f"{workspace}/checkpoint")
