"""Reading the registry's document exports and reference tables.

Exports arrive as one table per collection, with camelCase column names, arrays flattened to
``name_0 … name_n`` and times as epoch milliseconds. Reading is columnar (Parquet), so every job
selects only the columns it uses and Spark prunes the rest at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The seven document-store exports, by table name.
EXPORT_TABLES = (
    "patient_master",
    "patient_history",
    "patient_followups",
    "patient_latest",
    "staff_users",
    "staff_roles",
    "staff_prefs",
)

# Reference tables that ship with the migration: the organisation crosswalk and two lookups.
REFERENCE_TABLES = ("org_crosswalk", "measure_units", "lab_test_types")


def table_path(data_dir: str, name: str) -> str:
    """Location of one table under a data folder (a local path or any Hadoop-style URI)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one export or reference table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """``df`` over at least the cluster's default parallelism, for wide per-row work (unpivoting,
    hashing every cell). A table stored as one file is one task otherwise; a table that already has
    enough partitions is returned unchanged, so large inputs pay no extra shuffle."""
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
