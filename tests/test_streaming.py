"""Streaming jobs over feeds split into several files must end where the batch jobs are."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from recordflow.functions import columns as C
from recordflow.plans.registry import Registry
from recordflow.sources.exports import EXPORT_TABLES, REFERENCE_TABLES
from recordflow.streaming import feeds


@pytest.fixture(scope="module")
def split_folder(spark, small_dir):
    """The small tables, with each visit feed written as several files (several micro-batches)."""
    folder = tempfile.mkdtemp(prefix="stream-input-")
    for name in (*EXPORT_TABLES, *REFERENCE_TABLES):
        df = spark.read.parquet(os.path.join(small_dir, f"{name}.parquet"))
        parts = 3 if name in ("patient_history", "patient_followups") else 1
        df.repartition(parts).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_versions_stream_equals_rebuild(spark, split_folder):
    streamed = feeds.stream_patient_versions(spark, split_folder, files_per_batch=1)
    assert _same(streamed, Registry(spark, split_folder).patient_versions)


def test_new_visits_write_only_the_versions_that_they_change(spark, small_dir, tmp_path):
    """A run resumed after the latest visits of two patients arrived, each of which closes the version before it."""
    for name in (*EXPORT_TABLES, *REFERENCE_TABLES):
        spark.read.parquet(os.path.join(small_dir, f"{name}.parquet")).write.parquet(str(tmp_path / "in" / f"{name}.parquet"))
    folder, out = str(tmp_path / "in"), str(tmp_path / "out")
    before = feeds.stream_patient_versions(spark, folder, out).collect()
    changes = set(os.listdir(os.path.join(out, "versions", "changes")))

    codes = {r.id: r.code for r in Registry.for_session(spark, folder).patients.collect()}
    counts = Counter(v.patient_id for v in before)
    ends = [v for v in before if v.is_current and v.visit_date and counts[v.patient_id] > 1][:2]
    path = os.path.join(folder, "patient_history.parquet")
    visit = spark.read.parquet(path).limit(1).drop("_id", "code", "createdTime").cache()
    arrived = [(f"new {v.source_id}", codes[v.patient_id], 4_000_000_000_000) for v in ends]
    arrived = spark.createDataFrame(arrived, "_id string, code string, createdTime long")
    columns = spark.read.parquet(path).columns
    arrived.crossJoin(visit).select(*columns).coalesce(1).write.mode("append").parquet(path)

    after = feeds.stream_patient_versions(spark, folder, out)
    written = set(os.listdir(os.path.join(out, "versions", "changes"))) - changes
    rows = spark.read.parquet(*[os.path.join(out, "versions", "changes", name) for name in written]).collect()
    assert sorted(r.source_id for r in rows) == sorted(new + v.source_id for v in ends for new in ("", "new "))
    assert _same(after, Registry(spark, folder).patient_versions)


def test_daily_counts_stream_equals_batch(spark, split_folder):
    streamed = feeds.stream_daily_visit_counts(spark, split_folder, files_per_batch=1)
    parts = []
    for name, source in feeds.FEEDS:
        df = spark.read.parquet(os.path.join(split_folder, f"{name}.parquet"))
        parts.append(df.select(F.lit(source).alias("source_type"), "_id", C.epoch_ms_to_date("createdTime").alias("day")))
    batch = parts[0].unionByName(parts[1]).groupBy("source_type", "day").agg(F.count_distinct("_id").alias("visits"))
    assert _same(streamed, batch)


def test_current_state_stream_equals_batch(spark, split_folder):
    streamed = feeds.stream_current_patient_state(spark, split_folder, files_per_batch=1)
    h = spark.read.parquet(os.path.join(split_folder, "patient_history.parquet")).withColumn("code", C.null_text("code"))
    w = Window.partitionBy("code").orderBy(F.col("createdTime").desc_nulls_first(), F.col("_id").desc())
    batch = (
        h.where(F.col("code").isNotNull()).withColumn("rn", F.row_number().over(w)).where("rn = 1")
        .select("code", F.col("_id").alias("source_id"), C.epoch_ms_to_timestamp("createdTime").alias("visit_time"),
                C.null_text("owner").alias("owner"), F.col("hbalcValuePercent").alias("hba1c"))
    )
    assert _same(streamed, batch)


def test_late_arrivals_stream_equals_batch(spark, split_folder):
    streamed = feeds.stream_late_arrivals(spark, split_folder, max_delay_days=7, files_per_batch=1)
    parts = []
    for name, source in feeds.FEEDS:
        df = spark.read.parquet(os.path.join(split_folder, f"{name}.parquet")).dropDuplicates(["_id"])
        delay = F.col("updatedTime") - F.col("createdTime")
        parts.append(df.where(F.col("createdTime").isNotNull() & (delay > 7 * 86_400_000)).select(
            F.lit(source).alias("source_type"), F.col("_id").alias("source_id"), C.null_text("code").alias("code"),
            C.epoch_ms_to_timestamp("createdTime").alias("visit_time"), C.epoch_ms_to_timestamp("updatedTime").alias("arrival_time"),
            F.floor(delay / 86_400_000).cast("long").alias("delay_days")))
    assert _same(streamed, parts[0].unionByName(parts[1]))


def test_quarantine_stream_equals_batch(spark, split_folder):
    streamed = feeds.stream_quarantine_invalid_records(spark, split_folder, files_per_batch=1)
    master = spark.read.parquet(os.path.join(split_folder, "patient_master.parquet"))
    known = master.select(C.null_text("code").alias("k")).where(F.col("k").isNotNull()).distinct()
    parts = []
    for name, source in feeds.FEEDS:
        df = spark.read.parquet(os.path.join(split_folder, f"{name}.parquet")).dropDuplicates(["_id"])
        df = df.withColumn("code", C.null_text("code")).join(known, F.col("code") == F.col("k"), "left")
        reason = (F.when(F.col("code").isNull(), "missing_code").when(F.col("createdTime").isNull(), "missing_time")
                  .when(F.col("k").isNull(), "unknown_patient"))
        parts.append(df.select(F.lit(source).alias("source_type"), F.col("_id").alias("source_id"), "code",
                               reason.alias("reason")).where(F.col("reason").isNotNull()))
    assert _same(streamed, parts[0].unionByName(parts[1]))


@pytest.mark.parametrize("job", [
    feeds.stream_patient_versions,
    feeds.stream_quarantine_invalid_records,
    feeds.stream_daily_visit_counts,
    feeds.stream_current_patient_state,
    feeds.stream_late_arrivals,
])
def test_one_batch_takes_all_files_that_have_arrived(spark, split_folder, tmp_path, job):
    job(spark, split_folder, out_dir=str(tmp_path))
    assert [name for name in os.listdir(tmp_path / "checkpoint" / "commits") if name.isdigit()] == ["0"]


@pytest.mark.parametrize("job", [
    feeds.stream_daily_visit_counts,
    feeds.stream_current_patient_state,
    feeds.stream_late_arrivals,
])
def test_state_has_a_bounded_number_of_partitions(spark, split_folder, tmp_path, monkeypatch, job):
    monkeypatch.setattr(feeds, "STATE_PARTITIONS", 2)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    job(spark, split_folder, out_dir=str(tmp_path))
    assert {len([name for name in os.listdir(step) if name.isdigit()]) for step in (tmp_path / "checkpoint" / "state").iterdir()} == {2}
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
