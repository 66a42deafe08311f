"""Registry reports over the built marts and the visit feeds.

All are aggregations that Spark computes with partial (map-side) aggregation, so a hot facility or a
busy account adds one partial row per task to the shuffle, never its full volume.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions import columns as C
from recordflow.plans.registry import Registry, normalized
from recordflow.session import utc_instant


def facility_visit_counts_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits and distinct patients per facility and UTC month of the visit (NULL month kept)."""
    v = Registry.for_session(spark, data_dir).stored_patient_versions
    return (
        v.groupBy("facility_id", C.utc_month("visit_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("visits"), F.count_distinct("patient_id").alias("patients"))
    )


def patients_with_many_visits(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Patients with at least ``k`` versions: heavy users or misused placeholder records."""
    r = Registry.for_session(spark, data_dir)
    counts = r.stored_patient_versions.groupBy("patient_id").agg(F.count(F.lit(1)).alias("versions")).where(F.col("versions") >= k)
    pats = r.patients.select(F.col("id").alias("patient_id"), "code")
    return counts.join(pats, "patient_id", "left").select("patient_id", "code", F.col("versions").cast("long"))


def complication_prevalence_by_facility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current patients per facility and how many have each recorded complication."""
    v = Registry.for_session(spark, data_dir).stored_patient_versions.where(F.col("is_current"))
    return v.groupBy("facility_id").agg(
        F.count(F.lit(1)).alias("n_current"),
        F.count_if(F.col("has_retinopathy")).alias("n_retinopathy"),
        F.count_if(F.col("has_neuropathy")).alias("n_neuropathy"),
        F.count_if(F.col("has_nephropathy")).alias("n_nephropathy"),
        F.count_if(F.col("has_cvd")).alias("n_cvd"),
    )


def glycemic_control_by_facility_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded HbA1c per facility and UTC year of visit: count, patients, mean, min and max."""
    v = Registry.for_session(spark, data_dir).stored_patient_versions.where(F.col("hba1c_latest").isNotNull() & F.col("visit_date").isNotNull())
    return v.groupBy("facility_id", F.year(C.utc_day("visit_date")).alias("year")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("patient_id").alias("patients"),
        F.avg(F.col("hba1c_latest").cast("double")).alias("mean_hba1c"),
        F.min("hba1c_latest").alias("min_hba1c"),
        F.max("hba1c_latest").alias("max_hba1c"),
    )


def lost_to_followup(spark: SparkSession, data_dir: str, as_of: _dt.datetime | None = None, gap_days: int = 365) -> DataFrame:
    """Active, living patients whose last dated visit is more than ``gap_days`` before ``as_of``
    (default: the end of the export period)."""
    r = Registry.for_session(spark, data_dir)
    as_of = as_of or _dt.datetime(2026, 8, 1)
    as_of_col = utc_instant(as_of)
    last = r.stored_patient_versions.where(F.col("visit_date").isNotNull()).groupBy("patient_id").agg(F.max("visit_date").alias("last_visit"))
    pats = r.patients.where(F.col("is_active") & ~F.col("is_deceased")).select(F.col("id").alias("patient_id"), "code")
    j = pats.join(last, "patient_id", "inner")
    cutoff = as_of_col - F.make_dt_interval(F.lit(gap_days))
    days = F.floor((F.unix_micros(as_of_col) - F.unix_micros(F.col("last_visit"))) / F.lit(86_400_000_000)).cast("long")
    return j.where(F.col("last_visit") < cutoff).select("patient_id", "code", "last_visit", days.alias("days_since"))


def derive_facility_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facility moves: consecutive versions of a patient at different facilities.

    The previous version is found by an equi-join on ``(patient_id, version_number - 1)``; the
    composite key spreads even one patient's many versions over all tasks.
    """
    v = Registry.for_session(spark, data_dir).stored_patient_versions.select("patient_id", "version_number", "facility_id", "valid_from")
    prev = v.select(
        F.col("patient_id").alias("_p"), (F.col("version_number") + 1).alias("_next"),
        F.col("facility_id").alias("from_facility_id"), F.col("version_number").alias("from_version"),
    )
    j = v.join(prev, (v["patient_id"] == prev["_p"]) & (v["version_number"] == prev["_next"]), "inner")
    return j.where(~F.col("from_facility_id").eqNullSafe(F.col("facility_id"))).select(
        "patient_id", "from_facility_id", F.col("facility_id").alias("to_facility_id"),
        F.col("valid_from").alias("transfer_time"), F.col("from_version").cast("long"),
        F.col("version_number").cast("long").alias("to_version"),
    )


def unmapped_owner_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Owners missing from the crosswalk with their row counts, patients and time range."""
    r = Registry.for_session(spark, data_dir)
    owners = r.unmapped_owners.select("owner")
    hist = normalized(r.table("patient_history"), ["owner", "code", "createdTime"]).where(F.col("owner").isNotNull())
    latest = normalized(r.table("patient_latest"), ["owner", "code"]).where(F.col("owner").isNotNull())
    h = hist.groupBy("owner").agg(
        F.count(F.lit(1)).alias("n_history"),
        F.min("createdTime").alias("_first"),
        F.max("createdTime").alias("_last"),
    )
    lt = latest.groupBy("owner").agg(F.count(F.lit(1)).alias("n_latest"))
    codes = (
        hist.select("owner", "code").unionByName(latest.select("owner", "code"))
        .where(F.col("code").isNotNull())
        .groupBy("owner").agg(F.count_distinct("code").alias("patients"))
    )
    j = owners.join(h, "owner", "left").join(lt, "owner", "left").join(codes, "owner", "left")
    return j.select(
        "owner",
        F.coalesce(F.col("n_history"), F.lit(0)).cast("long").alias("n_history"),
        F.coalesce(F.col("n_latest"), F.lit(0)).cast("long").alias("n_latest"),
        F.coalesce(F.col("patients"), F.lit(0)).cast("long").alias("patients"),
        C.epoch_ms_to_timestamp("_first").alias("first_seen"),
        C.epoch_ms_to_timestamp("_last").alias("last_seen"),
    )


def role_assignment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How role texts map to role ids and how many users each mapping covers."""
    u = Registry.for_session(spark, data_dir).user_roles
    return u.groupBy("role_text", "role_id").agg(F.count(F.lit(1)).cast("long").alias("n_users"))


def updater_activity_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records entered per editing user and UTC month of arrival, across both visit feeds."""
    r = Registry.for_session(spark, data_dir)
    cols = [F.col("updatedBy").alias("updated_by"), C.null_text("code").alias("code"), F.col("updatedTime")]
    rows = r.table("patient_history").select(*cols).unionByName(r.table("patient_followups").select(*cols))
    month = F.trunc(C.epoch_ms_to_date("updatedTime"), "month")
    return rows.groupBy("updated_by", month.alias("month")).agg(
        F.count(F.lit(1)).cast("long").alias("records"),
        F.count_distinct("code").cast("long").alias("patients"),
    )


def versions_per_patient_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many patients have each number of versions."""
    v = Registry.for_session(spark, data_dir).stored_patient_versions
    per = v.groupBy("patient_id").agg(F.count(F.lit(1)).alias("versions"))
    return per.groupBy(F.col("versions").cast("long").alias("versions")).agg(F.count(F.lit(1)).cast("long").alias("patients"))


def pseudonymized_patient_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """A research extract without direct identifiers: key, birth year, gender, facility, status and
    number of versions."""
    r = Registry.for_session(spark, data_dir)
    n = r.stored_patient_versions.groupBy("patient_id").agg(F.count(F.lit(1)).alias("n_versions"))
    p = r.patients.select(
        F.col("id").alias("patient_key"),
        F.year(C.utc_day("date_of_birth")).alias("birth_year"),
        "gender", "current_facility_id", "is_active", "is_deceased",
    )
    j = p.join(n, p["patient_key"] == n["patient_id"], "left")
    return j.select(
        "patient_key", "birth_year", "gender", "current_facility_id", "is_active", "is_deceased",
        F.coalesce(F.col("n_versions"), F.lit(0)).cast("long").alias("n_versions"),
    )


def facility_census_monthly(spark: SparkSession, data_dir: str, first_month: _dt.date | None = None,
                            last_month: _dt.date | None = None) -> DataFrame:
    """Distinct patients under each facility at the end of every month, by the version valid then.

    Each version is expanded to the month-ends its interval covers (a bounded range per version),
    so the work is a generate-and-aggregate, not a join of every version with every month.
    """
    first_month = first_month or _dt.date(2015, 1, 1)
    last_month = last_month or _dt.date(2026, 7, 1)
    v = Registry.for_session(spark, data_dir).stored_patient_versions.where(F.col("valid_from").isNotNull())
    lo = F.lit(first_month)
    hi = F.lit(last_month)
    # Month m counts a version when valid_from < t(m) <= valid_to (or open), t(m) = start of month m+1:
    # from the month of valid_from up to the month before the month of valid_to.
    start_m = C.utc_month("valid_from")
    end_m = F.when(F.col("valid_to").isNull(), hi).otherwise(F.add_months(C.utc_month("valid_to"), -1))
    lo_m = F.greatest(start_m, lo)
    hi_m = F.least(end_m, hi)
    months = v.select("patient_id", "facility_id", lo_m.alias("_lo"), hi_m.alias("_hi")).where(F.col("_lo") <= F.col("_hi"))
    expanded = months.select(
        "patient_id", "facility_id",
        F.explode(F.sequence(F.col("_lo"), F.col("_hi"), F.expr("INTERVAL 1 MONTH"))).alias("month"),
    )
    return expanded.groupBy("month", "facility_id").agg(F.count_distinct("patient_id").cast("long").alias("patients"))

