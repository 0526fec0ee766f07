"""Scans and sinks: named catalog tables or Parquet folders, read and written whole.

A *target* is either a catalog table name (``db.table`` or ``table``) or a
folder path (anything containing ``/``). Every writer here works on both.
"""

from __future__ import annotations

import datetime
import uuid
from multiprocessing.pool import ThreadPool

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

# Declared schemas of the workload's tables, in stored column order.
SPECIMENS_SCHEMA = T.StructType(
    [
        T.StructField("specimen_id", T.LongType()),
        T.StructField("site_code", T.StringType()),
        T.StructField("collected_at", T.TimestampType()),
        T.StructField("recorded_at", T.TimestampType()),
        T.StructField("sepal_length", T.DoubleType()),
        T.StructField("sepal_width", T.DoubleType()),
        T.StructField("petal_length", T.DoubleType()),
        T.StructField("petal_width", T.DoubleType()),
        T.StructField("species", T.StringType()),
        T.StructField("notes", T.StringType()),
    ]
)

INTAKE_SCHEMA = T.StructType(
    [
        T.StructField("intake_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("site_code", T.StringType()),
        T.StructField("petal_width", T.DoubleType()),
        T.StructField("petal_length", T.DoubleType()),
        T.StructField("sepal_width", T.DoubleType()),
        T.StructField("sepal_length", T.DoubleType()),
        T.StructField("device", T.StringType()),
        T.StructField("species", T.StringType()),
        T.StructField("collected_at", T.TimestampType()),
    ]
)

BASELINE_SCHEMA = T.StructType(
    [
        T.StructField("specimen_id", T.LongType()),
        T.StructField("alpina", T.DoubleType()),
        T.StructField("glauca", T.DoubleType()),
        T.StructField("lutea", T.DoubleType()),
        T.StructField("maritima", T.DoubleType()),
        T.StructField("prediction", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("model_version", T.IntegerType()),
    ]
)

RUNS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("experiment", T.StringType()),
        T.StructField("params", T.MapType(T.StringType(), T.StringType())),
        T.StructField("metrics", T.MapType(T.StringType(), T.DoubleType())),
        T.StructField("model_path", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

VERSIONS_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("model_path", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

# The four measurement features in the stored (signature) order.
MEASUREMENTS = ["sepal_length", "sepal_width", "petal_length", "petal_width"]


def is_path(target: str) -> bool:
    """A target with a slash is a folder path; otherwise a catalog table name."""
    return "/" in target


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, the layout of an exported table folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def table_scan(spark: SparkSession, source: str, schema: T.StructType | None = None) -> DataFrame:
    """All rows and columns of a table, by catalog name or by Parquet path."""
    if is_path(source):
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(source)
    return spark.table(source)


def hadoop_path(spark: SparkSession, path: str) -> tuple:
    """The file system of a path, and the path as that file system takes it."""
    own = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return own.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), own


def table_folder(spark: SparkSession, target: str) -> str:
    """The folder that holds a table's files."""
    if is_path(target):
        return target.rstrip("/")
    return spark.sql(f"DESCRIBE TABLE EXTENDED {target}").filter("col_name = 'Location'").first()["data_type"]


def claim_file(spark: SparkSession, path: str) -> bool:
    """Create an empty file, or return False if it is there already. Of several callers at once, one succeeds."""
    fs, own = hadoop_path(spark, path)
    fs.mkdirs(own.getParent())
    if fs.getUri().getScheme() == "file":  # Hadoop's local file system looks first and creates later
        return bool(spark.sparkContext._jvm.java.io.File(own.toUri().getPath()).createNewFile())
    try:
        fs.create(own, False).close()
    except Py4JJavaError:
        if not fs.exists(own):
            raise
        return False
    return True


def target_exists(spark: SparkSession, target: str) -> bool:
    """Whether a catalog table or a folder already exists."""
    if not is_path(target):
        return spark.catalog.tableExists(target)
    fs, path = hadoop_path(spark, target)
    return bool(fs.exists(path))


def _check_same_shape(existing: T.StructType, incoming: T.StructType, target: str) -> None:
    left = [(f.name.lower(), f.dataType.simpleString()) for f in existing.fields]
    right = [(f.name.lower(), f.dataType.simpleString()) for f in incoming.fields]
    if left != right:
        raise ValueError(f"cannot append to {target}: table has {left}, rows have {right}")


def local_rows(spark: SparkSession, rows: list[tuple], schema: T.StructType) -> DataFrame:
    """A frame of rows made here, sent as an Arrow table: no executor starts Python to read them. Times without a zone are local."""

    def value(v):
        return list(v.items()) if isinstance(v, dict) else v.astimezone(datetime.timezone.utc) if isinstance(v, datetime.datetime) else v

    columns = zip(*rows, strict=True) if rows else [[]] * len(schema)
    arrays = [pa.array(map(value, column), to_arrow_type(field.dataType)) for column, field in zip(columns, schema, strict=True)]
    return spark.createDataFrame(pa.table(arrays, names=schema.names), schema)


def table_append(df: DataFrame, target: str) -> None:
    """Append rows, creating the table on first use; columns of other names, types or order fail first."""
    spark = df.sparkSession
    if target_exists(spark, target):
        _check_same_shape(table_scan(spark, target).schema, df.schema, target)
    if is_path(target):
        df.write.mode("append").parquet(target)
    else:
        df.write.mode("append").saveAsTable(target)


def table_append_shared(df: DataFrame, target: str) -> None:
    """Append a few rows to an existing table to which other sessions may append at the same time.

    Spark's own appends share a temporary folder, which the first to end removes. Here the rows
    are written to a folder of their own, and the finished files are then moved into the table.
    """
    spark = df.sparkSession
    _check_same_shape(table_scan(spark, target).schema, df.schema, target)
    folder = table_folder(spark, target)
    fs, staged = hadoop_path(spark, f"{folder}/_rows-{uuid.uuid4().hex}")
    df.write.parquet(staged.toString())
    for file in fs.listStatus(staged):
        name = file.getPath().getName()
        if name.startswith("part-") and not fs.rename(file.getPath(), hadoop_path(spark, f"{folder}/{name}")[1]):
            raise OSError(f"{name} could not be moved into {target}")
    fs.delete(staged, True)
    if not is_path(target):
        spark.catalog.refreshTable(target)


def table_overwrite(df: DataFrame, target: str) -> None:
    """Create or replace a table with exactly these rows."""
    if is_path(target):
        df.write.mode("overwrite").parquet(target)
    else:
        df.write.mode("overwrite").saveAsTable(target)


def view_replace(df: DataFrame, name: str) -> DataFrame:
    """Expose a frame under a session name, replacing any earlier view of that name."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def assert_unique_key(df: DataFrame, key: str | list[str]) -> None:
    """Fail when a key column is null or a key value occurs twice.

    One aggregation over the key columns only; partial aggregation keeps a
    hot key from reaching the reducers more than once per map task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    bad = (
        df.select(*keys)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_n"))
        .filter(any_null | (F.col("_n") > 1))
        .limit(1)
        .collect()
    )
    if bad:
        row = bad[0].asDict()
        raise ValueError(f"key {keys} is null or repeated: {row}")


def check_declared_schema(actual: T.StructType, declared: T.StructType, what: str) -> None:
    """Every declared column must be present with the declared type."""
    have = {f.name: f.dataType for f in actual.fields}
    for f in declared.fields:
        if f.name not in have:
            raise ValueError(f"{what}: column {f.name} is missing")
        if have[f.name] != f.dataType:
            raise ValueError(f"{what}: column {f.name} is {have[f.name].simpleString()}, declared {f.dataType.simpleString()}")


def check_files(spark: SparkSession, files: str, declared: T.StructType) -> None:
    """Check the schema of every file of a table, from the files' own footers."""
    with ThreadPool(16) as pool:
        for path, schema in pool.imap_unordered(lambda f: (f, spark.read.parquet(f).schema), spark.read.parquet(files).inputFiles()):
            check_declared_schema(schema, declared, path)


def training_table_load(spark: SparkSession, files: str, target: str, key: str = "specimen_id",
                        schema: T.StructType = SPECIMENS_SCHEMA) -> DataFrame:
    """Read raw specimen files with their declared schema, check the key, replace the table.

    Nothing is written when a file does not match the schema or the key is
    null or repeated. Returns the written table read back.
    """
    check_files(spark, files, schema)
    raw = spark.read.schema(schema).parquet(files)
    assert_unique_key(raw, key)
    table_overwrite(raw, target)
    return table_scan(spark, target)
