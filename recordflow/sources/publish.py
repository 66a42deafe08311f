"""Publishing: full-replacement table writes, named views, JDBC targets, metadata and audit tables."""

from __future__ import annotations

import datetime as _dt
import re
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


class GateFailed(RuntimeError):
    """A write was refused because a key or reference check failed; nothing was written."""

    def __init__(self, table: str, violations: list[dict]):
        self.table = table
        self.violations = violations
        super().__init__(f"refusing to write {table}: {len(violations)} key violation(s), e.g. {violations[:3]}")


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> int:
    """Write ``df`` as Parquet into a new folder ``path``; returns the rows written.

    The write fails instead of replacing anything already at ``path``: this library never removes
    data it did not create in the same run. The row count is read back from the written files'
    footers, so the data is not computed twice.
    """
    writer = df.write.mode("errorifexists").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path).count()


def _version_name() -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"version={stamp}-{uuid.uuid4().hex[:8]}"


def write_version(df: DataFrame, path: str, check: Callable[[DataFrame], None] | None = None) -> int:
    """Publish ``df`` as the new current version of the table at ``path`` (a full replacement for
    readers of :func:`read_latest`); earlier versions stay untouched. Returns the rows written.

    With ``check``, the rows are first written to a folder that readers skip, and ``check`` gets them
    from there. They become the current version, by renaming the folder, only if it raises nothing; so a
    table is computed once however many checks read it.
    """
    spark = df.sparkSession
    name = _version_name()
    version = f"{path.rstrip('/')}/{name}"
    if check is None:
        return write_table(df, version)
    candidate = f"{path.rstrip('/')}/{name.replace('version=', '_candidate-')}"
    rows = write_table(df, candidate)
    check(spark.read.schema(df.schema).parquet(candidate))
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    store = folder(version).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not store.rename(folder(candidate), folder(version)):
        raise OSError(f"could not rename {candidate} to {version}")
    return rows


def nothing_written(error: AnalysisException) -> bool:
    """Whether a read failed because no finished write is there yet. Any other failure must stop a job: taking
    it for an empty table would lose what the table holds."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def is_published(spark: SparkSession, path: str) -> bool:
    """Whether the table at ``path`` has a current version."""
    try:
        latest_version(spark, path)
        return True
    except AnalysisException as error:
        if not nothing_written(error):
            raise
        return False


def latest_version(spark: SparkSession, path: str) -> str:
    """The folder of the current version of a table published with :func:`write_version`."""
    # Versions are read off the file listing, so an empty version (no rows) still counts.
    files = spark.read.parquet(path).inputFiles()
    found = {m.group(1) for f in files if (m := re.search(r"/version=([^/]+)/", f))}
    if not found:
        raise FileNotFoundError(f"no published version under {path}")
    return f"{path.rstrip('/')}/version={max(found)}"


def read_latest(spark: SparkSession, path: str) -> DataFrame:
    """The current version of a table published with :func:`write_version`."""
    return spark.read.parquet(latest_version(spark, path))


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` under ``name`` as a view with no stored data."""
    df.createOrReplaceTempView(name)
    return df


def namespace(layer: str | None, default: str = "default") -> str:
    """The catalog namespace for a layer: the trimmed layer name, or the default when there is none."""
    name = (layer or "").strip()
    return name or default


def publish_catalog_table(spark: SparkSession, df: DataFrame, layer: str | None, name: str, comment: str | None = None,
                          check: Callable[[DataFrame], None] | None = None) -> str:
    """Make ``<namespace>.<name>`` read exactly ``df``, replacing what the name read before in full.

    The rows become a new version beside the namespace's tables (see :func:`write_version`, also for
    ``check``) and the name a view of that version, so readers switch at once and no data is deleted. A
    stored table that has the name already is kept as ``<name>_before_<time>``.
    """
    ns = namespace(layer)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{ns}`")
    path = f"{spark.catalog.getDatabase(ns).locationUri.rstrip('/')}/{name}_versions"
    write_version(df, path, check)
    full = f"`{ns}`.`{name}`"
    if spark.catalog.tableExists(f"{ns}.{name}") and spark.catalog.getTable(f"{ns}.{name}").tableType != "VIEW":
        stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
        spark.sql(f"ALTER TABLE {full} RENAME TO `{ns}`.`{name}_before_{stamp}`")
    text = (comment or "").replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE OR REPLACE VIEW {full} COMMENT '{text}' AS SELECT * FROM parquet.`{latest_version(spark, path)}`")
    return f"{ns}.{name}"


def table_comment(spark: SparkSession, name: str) -> str | None:
    """The comment stored in the catalog with a table or view."""
    return spark.catalog.getTable(name).description or None


def publish_jdbc(df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None,
                 batch_size: int = 10_000, num_partitions: int = 8) -> None:
    """Write ``df`` into a relational database table in batches (full replace, keeping the target's
    DDL with ``truncate``). Parallel connections are capped by ``num_partitions``."""
    props = dict(properties or {})
    (
        df.write.mode("overwrite")
        .option("truncate", "true")
        .option("batchsize", str(batch_size))
        .option("numPartitions", str(num_partitions))
        .jdbc(url, table, properties=props)
    )


def with_column_metadata(df: DataFrame, descriptions: Mapping[str, str], pii: Sequence[str] = (), tags: Sequence[str] = ()) -> DataFrame:
    """Attach descriptions, personal-data markers and tags to columns as schema metadata, which Parquet
    and the catalog keep alongside the data."""
    out = df
    for field in df.schema.fields:
        meta = dict(field.metadata)
        if field.name in descriptions:
            meta["comment"] = descriptions[field.name]
        if field.name in pii:
            meta["pii"] = True
        if tags:
            meta["tags"] = list(tags)
        if meta != field.metadata:
            out = out.withMetadata(field.name, meta)
    return out


def store_failures(spark: SparkSession, failing: Mapping[str, DataFrame], failed: Collection[str], root: str) -> DataFrame:
    """Publish the failing rows of each rule named in ``failed`` as the current version of
    ``<root>/<rule name>`` and return ``audit_table, rows_stored`` for them.

    A rule that passes writes nothing, unless an earlier run stored rows for it: then an empty version
    takes their place.
    """
    rows = []
    for name, df in failing.items():
        path = f"{root.rstrip('/')}/{name}"
        if name in failed:
            rows.append((name, write_version(df, path)))
        elif is_published(spark, path):
            write_version(df.limit(0), path)
    return spark.createDataFrame(rows, "audit_table string, rows_stored bigint")


def empty_table(spark: SparkSession, schema) -> DataFrame:
    """A table with the given schema and no rows."""
    return spark.createDataFrame([], schema)


def rows_equal(a: DataFrame, b: DataFrame) -> bool:
    """True when two tables hold the same multiset of rows."""
    return a.exceptAll(b).limit(1).count() == 0 and b.exceptAll(a).limit(1).count() == 0
