"""Point-in-time reads, lookups, history maintenance and layout jobs over the version history."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions import columns as C
from recordflow.operators import history as H
from recordflow.operators.layout import files_per_search, interleaved_layout
from recordflow.operators.scan import asc, ordered_scan
from recordflow.plans.registry import VERSION_COLUMNS, Registry, normalized
from recordflow.session import job_dir
from recordflow.sources.publish import write_table


def snapshot_at(spark: SparkSession, data_dir: str, t: _dt.datetime) -> DataFrame:
    """Each patient's version valid at instant ``t``."""
    v = Registry.for_session(spark, data_dir).stored_patient_versions
    return H.snapshot_at(v, t).select("patient_id", "version_number", "source_id", "facility_id", "valid_from", "valid_to")


def as_of_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each latest-state document with the patient version valid when the document was last updated."""
    r = Registry.for_session(spark, data_dir)
    latest = normalized(r.table("patient_latest"), ["_id", "code", "updatedTime"])
    pats = r.patients.select(F.col("id").alias("_pid"), F.col("code").alias("_pcode"))
    probes = latest.join(pats, latest["code"] == pats["_pcode"], "left").select(
        F.col("_id").alias("latest_id"), "code", C.epoch_ms_to_timestamp("updatedTime").alias("probe_time"), "_pid"
    )
    joined = H.as_of_join(
        probes, "latest_id", "_pid", "probe_time", r.stored_patient_versions, "patient_id",
        ["version_number", "source_id", "facility_id"],
    )
    return joined.select("latest_id", "code", "probe_time", "version_number", "source_id", "facility_id")


def flagged_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The commonly filtered slices as ``slice, member_id``: current and baseline versions, active
    and deceased patients. NULL flags are not members."""
    r = Registry.for_session(spark, data_dir)
    v, p = r.stored_patient_versions, r.patients
    parts = [
        v.where(F.col("is_current")).select(F.lit("current_version").alias("slice"), F.col("id").alias("member_id")),
        v.where(F.col("is_baseline")).select(F.lit("baseline_version").alias("slice"), F.col("id").alias("member_id")),
        p.where(F.col("is_active")).select(F.lit("active_patient").alias("slice"), F.col("id").alias("member_id")),
        p.where(F.col("is_deceased")).select(F.lit("deceased_patient").alias("slice"), F.col("id").alias("member_id")),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def name_lookup_frame(patients: DataFrame, probes: DataFrame) -> DataFrame:
    """Patients whose first and last names equal a probe's, ignoring letter case (no trimming or
    accent folding); NULL names never match. ``probes`` has columns ``first, last``."""
    pr = probes.select(
        F.col("first").alias("probe_first"), F.col("last").alias("probe_last"),
        F.lower("first").alias("_pf"), F.lower("last").alias("_pl"),
    ).where(F.col("_pf").isNotNull() & F.col("_pl").isNotNull()).dropDuplicates(["probe_first", "probe_last"])
    pa = patients.select(
        F.col("id").alias("patient_id"), "code", F.lower("first_name").alias("_af"), F.lower("last_name").alias("_al")
    ).where(F.col("_af").isNotNull() & F.col("_al").isNotNull())
    j = pr.join(pa, (pr["_pf"] == pa["_af"]) & (pr["_pl"] == pa["_al"]), "inner")
    return j.select("probe_first", "probe_last", "patient_id", "code")


def name_lookup(spark: SparkSession, data_dir: str, probes: DataFrame | Sequence[tuple[str, str]]) -> DataFrame:
    """Find patients by (first, last) names regardless of letter case."""
    if not isinstance(probes, DataFrame):
        probes = spark.createDataFrame(list(probes), "first string, last string")
    return name_lookup_frame(Registry.for_session(spark, data_dir).patients, probes)


def patient_timeline(spark: SparkSession, data_dir: str, code: str) -> DataFrame:
    """One patient's versions, found by exact code, in version order. They follow from the patient's own visits, so no others are numbered."""
    r = Registry.for_session(spark, data_dir)
    history, followups = (r.table(name).where(F.col("code") == F.lit(code)) for name in ("patient_history", "patient_followups"))
    return r.versions_from(r.visits(history, followups)).select(
        "version_number", "visit_date", "valid_from", "valid_to", "is_current", "source_type", "source_id",
        "facility_id", "hba1c_latest", "bmi",
    ).orderBy("version_number")


# Clinical state compared between consecutive versions when compacting history.
TRACKED_COLUMNS = (
    "facility_id", "is_baseline", "diagnosis_code", "hba1c_latest", "hba1c_date", "weight", "height", "bmi",
    "bp_systolic", "bp_diastolic", "has_retinopathy", "has_neuropathy", "has_nephropathy", "has_cvd",
    "on_insulin", "on_oral_meds", "education_level_code",
)


def compact_versions(versions: DataFrame, tracked: Sequence[str] = TRACKED_COLUMNS) -> DataFrame:
    """Collapse consecutive versions whose tracked state is unchanged into runs (change-only history).

    The previous version comes from an equi-join on ``(patient_id, version_number - 1)``; the runs
    are numbered and dated with a skew-proof ordered scan.
    """
    cur = versions.select("patient_id", "version_number", "valid_from", "source_type", "source_id", *tracked)
    prev = versions.select(
        F.col("patient_id").alias("_pp"), (F.col("version_number") + 1).alias("_pn"),
        *[F.col(c).alias(f"_prev_{c}") for c in tracked],
    )
    j = cur.join(prev, (cur["patient_id"] == prev["_pp"]) & (cur["version_number"] == prev["_pn"]), "left")
    same = F.lit(True)
    for c in tracked:
        same = same & F.col(c).eqNullSafe(F.col(f"_prev_{c}"))
    starts = j.where(F.col("_pp").isNull() | ~same).select(
        "patient_id", F.col("version_number").alias("start_version"), "valid_from",
        F.concat_ws(":", "source_type", "source_id").alias("first_source_id"),
    )
    totals = versions.groupBy(F.col("patient_id").alias("_tp")).agg(F.max("version_number").alias("_last_version"))
    runs = ordered_scan(
        starts, ["patient_id"], [asc("start_version")],
        number="version_number", lead={"valid_to": "valid_from", "_next_start": "start_version"},
    )
    runs = runs.join(totals, runs["patient_id"] == totals["_tp"], "left")
    merged = F.coalesce(F.col("_next_start"), F.col("_last_version") + 1) - F.col("start_version")
    return runs.select(
        "patient_id", "first_source_id", F.col("version_number").cast("long"), "valid_from", "valid_to",
        F.col("valid_to").isNull().alias("is_current"), merged.cast("long").alias("merged_count"),
    )


def compact_unchanged_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change-only history: one row per run of versions with unchanged clinical state."""
    return compact_versions(Registry.for_session(spark, data_dir).stored_patient_versions)


def upsert_patient_versions(spark: SparkSession, data_dir: str, cutoff: int) -> DataFrame:
    """Merge visit records that arrived after ``cutoff`` (epoch ms) into the version table built
    from the records up to it; the result equals a full rebuild.

    Only patients touched by the increment are rebuilt (from their own records); every other
    patient's versions are kept as they were. Records are identified by feed and ``_id``, so
    applying the same increment again changes nothing.
    """
    r = Registry.for_session(spark, data_dir)
    hist, fol = r.table("patient_history"), r.table("patient_followups")
    old_h, old_f = hist.where(F.col("updatedTime") <= cutoff), fol.where(F.col("updatedTime") <= cutoff)
    existing = r.versions_from(r.visits(old_h, old_f))
    return merge_increment(r, existing, hist.where(F.col("updatedTime") > cutoff), fol.where(F.col("updatedTime") > cutoff), hist, fol)


def merge_increment(r: Registry, existing: DataFrame, inc_history: DataFrame, inc_followups: DataFrame,
                    all_history: DataFrame, all_followups: DataFrame) -> DataFrame:
    """Rebuild the patients named by an increment from all their records and keep the rest."""
    codes = (
        normalized(inc_history, ["code"]).unionByName(normalized(inc_followups, ["code"]))
        .where(F.col("code").isNotNull()).distinct()
        .select(F.col("code").alias("_touched_code"))
    )
    touched = r.patients.join(codes, F.col("code") == F.col("_touched_code"), "left_semi").select(F.col("id").alias("patient_id"))
    h = all_history.join(codes, C.null_text("code") == F.col("_touched_code"), "left_semi")
    f = all_followups.join(codes, C.null_text("code") == F.col("_touched_code"), "left_semi")
    rebuilt = r.versions_from(r.visits(h, f))
    kept = existing.join(touched, "patient_id", "left_anti")
    return kept.unionByName(rebuilt).select(*VERSION_COLUMNS)


def clustered_version_write(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the version history range-partitioned by patient and sorted by ``valid_from`` inside
    each file, so per-patient and point-in-time reads skip files and row groups; returns
    ``rows_written``. Without ``path`` the table goes to a new folder under the shared work folder."""
    v = Registry.for_session(spark, data_dir).stored_patient_versions
    laid_out = v.repartitionByRange("patient_id", "valid_from").sortWithinPartitions("patient_id", "valid_from")
    target = path or job_dir(spark, "clustered_patient_versions")
    n = write_table(laid_out, target)
    return spark.createDataFrame([(n,)], "rows_written bigint")


SEARCH_COLUMNS = ("patient_id", "facility_id", "valid_from")
SEARCH_FILES = 96
ROWS_PER_FILE = 1_000_000


def layout_versions_for_search(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the version history so that a search by patient, by facility or by time reads only part of the files, and report how many
    files a search on each column reads. Without ``path`` the table goes to a new folder under the shared work folder."""
    versions = Registry.for_session(spark, data_dir).stored_patient_versions
    files = max(SEARCH_FILES, versions.count() // ROWS_PER_FILE)
    target = path or job_dir(spark, "searchable_patient_versions")
    write_table(interleaved_layout(versions, SEARCH_COLUMNS, files), target)
    return files_per_search(spark.read.parquet(target), SEARCH_COLUMNS)


def reconcile_latest_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Differences between latest-state documents and their patient's current version, per field
    (weight, height, HbA1c at three decimals; NULL equals NULL)."""
    r = Registry.for_session(spark, data_dir)
    latest = normalized(r.table("patient_latest"), ["code", "weight", "height", "hbalcValuePercent"]).where(F.col("code").isNotNull())
    once = latest.groupBy("code").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") == 1).select("code")
    latest = latest.join(once, "code", "left_semi").select(
        "code", F.col("weight").alias("_l_weight"), F.col("height").alias("_l_height"), F.col("hbalcValuePercent").alias("_l_hba1c")
    )
    pats = r.patients.select(F.col("id").alias("patient_id"), F.col("code").alias("_pcode"))
    cur = r.stored_patient_versions.where(F.col("is_current")).select("patient_id", "source_id", "weight", "height", "hba1c_latest")
    pairs = latest.join(pats, latest["code"] == pats["_pcode"], "inner").join(cur, "patient_id", "inner")
    fields = (("weight", "_l_weight", "weight"), ("height", "_l_height", "height"), ("hba1c", "_l_hba1c", "hba1c_latest"))
    diffs = F.array(*[
        F.struct(F.lit(name).alias("field"), C.to_measure(lv).alias("latest_value"), F.col(vc).cast("decimal(9,3)").alias("version_value"))
        for name, lv, vc in fields
    ])
    exploded = pairs.select("code", "source_id", F.explode(diffs).alias("d"))
    return exploded.where(~F.col("d.latest_value").eqNullSafe(F.col("d.version_value"))).select(
        "code", "source_id", "d.field", "d.latest_value", "d.version_value"
    )
