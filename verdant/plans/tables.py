"""Table jobs: scan, overwrite, append and load the training table by name or path."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from verdant.sources import tables as T


def _fresh_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every row and column of the training table, read by path."""
    return T.table_scan(spark, f"{folder.rstrip('/')}/specimens.parquet")


def table_overwrite(spark: SparkSession, folder: str, name: str | None = None) -> DataFrame:
    """Create or replace a named table with the intake rows (written twice: one copy remains)."""
    name = name or _fresh_name("intake_copy")
    rows = T.read_table(spark, folder, "intake")
    T.table_overwrite(rows, name)
    T.table_overwrite(rows, name)
    return T.table_scan(spark, name)


def table_append(spark: SparkSession, folder: str, name: str | None = None) -> DataFrame:
    """Append the baseline rows twice to a new named table and read it back."""
    name = name or _fresh_name("baseline_copy")
    rows = T.read_table(spark, folder, "baseline")
    T.table_append(rows, name)
    T.table_append(rows, name)
    return T.table_scan(spark, name)


def training_table_load(spark: SparkSession, folder: str, name: str | None = None) -> DataFrame:
    """Load the raw specimen files with their declared schema into a named training table."""
    name = name or _fresh_name("specimens_training")
    return T.training_table_load(spark, f"{folder.rstrip('/')}/specimens.parquet", name)


# Equivalent SQL (DuckDB, tables registered as views under their names).

TABLE_SCAN_SQL = "SELECT * FROM specimens"

TABLE_OVERWRITE_SQL = "SELECT * FROM intake"

TABLE_APPEND_SQL = "SELECT * FROM baseline UNION ALL SELECT * FROM baseline"

TRAINING_TABLE_LOAD_SQL = "SELECT * FROM specimens"
