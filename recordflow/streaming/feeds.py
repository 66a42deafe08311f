"""Structured Streaming jobs over the visit feeds.

The history and follow-up exports are read as append-only file streams, in arrival order. A batch takes all
files that have arrived, so that catching up costs as much as one pass over them and not a round of planning,
state and output for each file; ``files_per_batch`` sets a limit. Records may repeat and may arrive long after
the visit they describe, so:

* repeats are removed with streaming de-duplication on (feed, record id), whose state lives in the
  checkpoint - no watermark is set, because a record is never too late to count;
* results that change as records arrive are written per micro-batch through ``foreachBatch`` into
  a folder keyed by the batch id, so a retried batch replaces its own output instead of adding to it;
  state tables take the rows that a batch changes (see ``sources.state_table``) and are merged
  between runs, not by the batches;
* every job keeps its checkpoint and output under one folder: run it again with the same
  ``out_dir`` and it resumes where it stopped.

Each job runs until all available input is processed (``availableNow``) and returns its final
result read back from the sink.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from recordflow.functions import columns as C
from recordflow.plans.registry import SOURCE_FOLLOWUP, SOURCE_HISTORY, VERSION_COLUMNS, Registry
from recordflow.session import job_dir, use_utc
from recordflow.sources.exports import read_table, table_path
from recordflow.sources.publish import nothing_written
from recordflow.sources.state_table import StateTable

FEEDS = (("patient_history", SOURCE_HISTORY), ("patient_followups", SOURCE_FOLLOWUP))
DAY_MS = 86_400_000

# Partitions of a stream's state, at most. Every task of a stateful step reports a figure for each partition to the driver, so
# that what the driver receives grows with the square of their number.
STATE_PARTITIONS = 200
# Buckets by patient code of the records seen so far: a batch reads those of its own patients.
BUCKETS = 64
# Changes that a state table may hold after a run before they are merged.
CHANGES_PER_MERGE = 16


def _bucket(col: Column) -> Column:
    return F.pmod(F.xxhash64(col), F.lit(BUCKETS)).cast("int")


def stream_table(spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """An export table as an append-only file stream, oldest file first, of at most ``files_per_batch`` new files a batch.

    The schema comes from the table's own footer; the path is given as a glob so that it matches a
    table stored as one file or as a folder of files.
    """
    path = table_path(data_dir, name)
    schema = read_table(spark, data_dir, name).schema
    glob = path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(glob)


def visit_streams(spark: SparkSession, data_dir: str, columns: list[str], files_per_batch: int | None = None) -> DataFrame:
    """Both visit feeds as one stream of ``source_type`` plus ``columns`` (missing ones NULL)."""
    out = None
    kinds = {f.name: f.dataType for name, _ in FEEDS for f in read_table(spark, data_dir, name).schema}
    for name, source_type in FEEDS:
        s = stream_table(spark, data_dir, name, files_per_batch)
        picked = s.select(
            F.lit(source_type).alias("source_type"),
            *[(F.col(f"`{c}`") if c in s.columns else F.lit(None).cast(kinds[c])).alias(c) for c in columns],
        )
        out = picked if out is None else out.unionByName(picked)
    return out


def _run(spark: SparkSession, stream_writer: DataStreamWriter, checkpoint: str) -> None:
    """Process all input that has arrived. A new stream gets ``STATE_PARTITIONS`` at most, a resumed one keeps its own number."""
    writer = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", min(int(partitions), STATE_PARTITIONS))
    try:
        query = writer.start()  # takes a copy of the settings
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    query.awaitTermination()


def _folder(spark: SparkSession, job: str, out_dir: str | None) -> str:
    use_utc(spark)
    return (out_dir or job_dir(spark, job)).rstrip("/")


def _per_batch(path: str) -> Callable[[DataFrame, int], None]:
    """A batch writer that replaces the batch's own folder, so a retried batch is not counted twice."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    return write


def _read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.parquet(path).drop("batch")
    except AnalysisException as error:
        if not nothing_written(error):
            raise
        return spark.createDataFrame([], schema)


# --- counts per day -------------------------------------------------------------------------------


def stream_daily_visit_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Running distinct visits per feed and UTC day of the visit; a repeated record counts once and a
    late record counts in its own day, however late it is."""
    root = _folder(spark, "stream_daily_visit_counts", out_dir)
    visits = visit_streams(spark, data_dir, ["_id", "createdTime"], files_per_batch)
    counts = (
        visits.dropDuplicates(["source_type", "_id"])
        .groupBy("source_type", C.epoch_ms_to_date("createdTime").alias("day"))
        .agg(F.count(F.lit(1)).alias("visits"))
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/result")

    _run(spark, counts.writeStream.outputMode("complete").foreachBatch(write), f"{root}/checkpoint")
    return _read_batches(spark, f"{root}/result", "source_type string, day date, visits bigint").select(
        "source_type", "day", F.col("visits").cast("long")
    )


# --- late arrivals --------------------------------------------------------------------------------


def stream_late_arrivals(spark: SparkSession, data_dir: str, max_delay_days: int = 7, out_dir: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Records whose arrival (``updatedTime``) is more than ``max_delay_days`` after the visit
    (``createdTime``), emitted as they arrive, once per feed and record id."""
    root = _folder(spark, "stream_late_arrivals", out_dir)
    visits = visit_streams(spark, data_dir, ["_id", "code", "createdTime", "updatedTime"], files_per_batch)
    delay = F.col("updatedTime") - F.col("createdTime")
    late = (
        visits.where(F.col("createdTime").isNotNull() & (delay > F.lit(max_delay_days * DAY_MS)))
        .dropDuplicates(["source_type", "_id"])
        .select(
            "source_type",
            F.col("_id").alias("source_id"),
            C.null_text("code").alias("code"),
            C.epoch_ms_to_timestamp("createdTime").alias("visit_time"),
            C.epoch_ms_to_timestamp("updatedTime").alias("arrival_time"),
            F.floor(delay / F.lit(DAY_MS)).cast("long").alias("delay_days"),
        )
    )
    _run(spark, late.writeStream.outputMode("append").foreachBatch(_per_batch(f"{root}/late")), f"{root}/checkpoint")
    return _read_batches(
        spark, f"{root}/late",
        "source_type string, source_id string, code string, visit_time timestamp, arrival_time timestamp, delay_days bigint",
    )


# --- validation and quarantine --------------------------------------------------------------------


def stream_quarantine_invalid_records(spark: SparkSession, data_dir: str, out_dir: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Validate arriving records: a missing code, then a missing visit time, then a code that names no
    patient document sends a record to quarantine with that reason; valid records are written on
    unchanged. Returns the quarantine."""
    root = _folder(spark, "stream_quarantine_invalid_records", out_dir)
    known = (
        read_table(spark, data_dir, "patient_master").select(C.null_text("code").alias("_known_code"))
        .where(F.col("_known_code").isNotNull()).distinct()
    )
    columns = dict.fromkeys(c for name, _ in FEEDS for c in read_table(spark, data_dir, name).columns)
    visits = visit_streams(spark, data_dir, list(columns), files_per_batch)
    checked = visits.withColumn("code", C.null_text("code")).dropDuplicates(["source_type", "_id"])
    checked = checked.join(known, checked["code"] == known["_known_code"], "left")
    reason = (
        F.when(F.col("code").isNull(), F.lit("missing_code"))
        .when(F.col("createdTime").isNull(), F.lit("missing_time"))
        .when(F.col("_known_code").isNull(), F.lit("unknown_patient"))
    )
    checked = checked.withColumn("reason", reason).drop("_known_code")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # two writes, one computation
        batch.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(f"{root}/valid/batch={batch_id}")
        batch.where(F.col("reason").isNotNull()).select(
            "source_type", F.col("_id").alias("source_id"), "code", "reason"
        ).write.mode("overwrite").parquet(f"{root}/quarantine/batch={batch_id}")
        batch.unpersist()

    _run(spark, checked.writeStream.outputMode("append").foreachBatch(write), f"{root}/checkpoint")
    return _read_batches(spark, f"{root}/quarantine", "source_type string, source_id string, code string, reason string")


# --- current state per patient --------------------------------------------------------------------


def stream_current_patient_state(spark: SparkSession, data_dir: str, out_dir: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Each patient code's latest visit record (by visit time, NULL last, then record id), kept up to
    date as history records stream in in any order; repeats change nothing. Each batch writes only
    the codes whose latest record changed."""
    root = _folder(spark, "stream_current_patient_state", out_dir)
    hist = stream_table(spark, data_dir, "patient_history", files_per_batch)
    rows = hist.select(
        C.null_text("code").alias("code"), "_id", "createdTime", C.null_text("owner").alias("owner"), "hbalcValuePercent"
    ).where(F.col("code").isNotNull())
    # The greatest struct is the last record in order: a NULL time sorts after every time.
    latest = rows.groupBy("code").agg(
        F.max(F.struct(F.col("createdTime").isNull().alias("k0"), F.col("createdTime").alias("k1"), F.col("_id").alias("k2"),
                       "owner", "hbalcValuePercent")).alias("m")
    )

    schema = StructType.fromDDL("code string, source_id string, visit_time timestamp, owner string, hba1c double")
    table = StateTable(spark, f"{root}/current", ["code"], schema)

    def write(batch: DataFrame, batch_id: int) -> None:
        updates = batch.select(
            "code", F.col("m.k2").alias("source_id"), C.epoch_ms_to_timestamp("m.k1").alias("visit_time"),
            F.col("m.owner").alias("owner"), F.col("m.hbalcValuePercent").alias("hba1c"),
        )
        table.append(updates, batch_id)

    _run(spark, latest.writeStream.outputMode("update").foreachBatch(write), f"{root}/checkpoint")
    table.compact(CHANGES_PER_MERGE)
    return table.read()


# --- the version history --------------------------------------------------------------------------


def stream_patient_versions(spark: SparkSession, data_dir: str, out_dir: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Keep the patient version history current as visit records arrive.

    Each micro-batch is stored under its batch id, bucketed by patient code. The patients the batch
    names are rebuilt from all their records - read from their code buckets only - and the versions that
    come out differently than stored are written as changes. A retried batch finds the same
    changes, so the result after all input equals a full rebuild.
    """
    root = _folder(spark, "stream_patient_versions", out_dir)
    registry = Registry.for_session(spark, data_dir)
    hist_cols = read_table(spark, data_dir, "patient_history").columns
    fol_cols = read_table(spark, data_dir, "patient_followups").columns
    wanted = [c for c in hist_cols if c in set(_VISIT_SOURCE_COLUMNS) or c.startswith("macrovascularComplications_")]
    wanted += [c for c in fol_cols if c.startswith("macrovascularComplications_") and c not in wanted]
    visits = visit_streams(spark, data_dir, wanted, files_per_batch)
    nothing = read_table(spark, data_dir, "patient_history").limit(0), read_table(spark, data_dir, "patient_followups").limit(0)
    schema = registry.versions_from(registry.visits(*nothing)).schema
    table = StateTable(spark, f"{root}/versions", ["id"], schema)

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch_dir = f"{root}/seen/batch={batch_id}"
        batch.withColumn("_code_bucket", _bucket(C.null_text("code"))).write.mode("overwrite").partitionBy("_code_bucket").parquet(batch_dir)
        arrived = spark.read.parquet(batch_dir)
        codes = arrived.select(C.null_text("code").alias("_touched_code")).where(F.col("_touched_code").isNotNull()).distinct()
        code_buckets = [r[0] for r in arrived.select("_code_bucket").distinct().collect()]
        seen = spark.read.parquet(f"{root}/seen").where(F.col("_code_bucket").isin(code_buckets))
        mine = seen.join(codes, C.null_text("code") == F.col("_touched_code"), "left_semi").drop("batch", "_code_bucket")
        hist = mine.where(F.col("source_type") == SOURCE_HISTORY).drop("source_type")
        fol = mine.where(F.col("source_type") == SOURCE_FOLLOWUP).drop("source_type")
        rebuilt = registry.versions_from(registry.visits(hist, fol))
        touched = registry.patients.join(codes, F.col("code") == F.col("_touched_code"), "left_semi")
        current = table.read(among=touched.select(F.col("id").alias("patient_id")))
        version = F.struct(*VERSION_COLUMNS)
        changed = rebuilt.join(current.select("id", version.alias("_current")), "id", "left").where(~version.eqNullSafe(F.col("_current")))
        table.append(changed, batch_id)

    _run(spark, visits.writeStream.outputMode("append").foreachBatch(merge), f"{root}/checkpoint")
    table.compact(CHANGES_PER_MERGE)
    return table.read()


# Raw visit columns the version history reads.
_VISIT_SOURCE_COLUMNS = (
    "_id", "code", "owner", "diagnosis", "educationLevel", "specialNotes", "updatedBy", "createdTime", "updatedTime",
    "baselineIncomplete", "hbalcValuePercent", "hba1cDate", "weight", "height", "systolicBP", "diastolicBP",
    "retinopathy", "neuropathy", "nephropathy", "insulinRegimen", "currentDmTreatment",
)
