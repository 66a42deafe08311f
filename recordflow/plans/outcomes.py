"""How patients fare: free of complications for how long, seen by which facilities at once, and with which checks each year."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.operators.intervals import overlap_join
from recordflow.operators.scan import asc, ordered_scan
from recordflow.plans.registry import SOURCE_FOLLOWUP, SOURCE_HISTORY, Registry, normalized
from recordflow.session import stored

DAY_MICROS = 86_400_000_000
COMPLICATIONS = ("retinopathy", "neuropathy", "nephropathy", "cvd")


def survival_table(ends: DataFrame) -> DataFrame:
    """The Kaplan-Meier estimate per ``complication`` from one row per patient with ``days`` under observation and ``event``
    (whether they ended with one): ``at_risk``, ``events``, ``censored`` and ``survival`` per day on which anyone's ended.

    Patients are counted per day first, so the windows hold one row per day, whatever the number of patients.
    """
    per_day = ends.groupBy("complication", "days").agg(F.count_if("event").alias("events"), F.count_if(~F.col("event")).alias("censored"))
    by_day = Window.partitionBy("complication").orderBy("days")
    later = by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    at_risk = per_day.withColumn("at_risk", F.sum(F.col("events") + F.col("censored")).over(later))
    survival = F.product(1 - F.col("events") / F.col("at_risk")).over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return at_risk.select("complication", "days", "at_risk", "events", "censored", survival.alias("survival"))


def complication_free_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long patients stay free of each complication after their first visit.

    A patient counts for a complication that the first dated version does not have, until the first version that has it, or else
    the last one. One aggregation per patient finds the ends for all complications.
    """
    versions = Registry.for_session(spark, data_dir).stored_patient_versions.where("visit_date IS NOT NULL")
    order = F.col("version_number")
    has = {name: F.col(f"has_{name}") for name in COMPLICATIONS}
    patients = versions.groupBy("patient_id").agg(
        F.min_by(F.struct("visit_date", *[flag.alias(name) for name, flag in has.items()]), order).alias("first"),
        F.max_by("visit_date", order).alias("last"),
        *[F.min_by("visit_date", F.when(flag, order)).alias(name) for name, flag in has.items()],
    )
    each = F.array(*[
        F.when(~F.coalesce(f"first.{name}", F.lit(False)), F.struct(F.lit(name).alias("complication"), F.col(name).alias("event_date")))
        for name in COMPLICATIONS
    ])
    taken = patients.select(F.col("first.visit_date").alias("start"), "last", F.inline(F.array_compact(each)))
    length = F.unix_micros(F.coalesce("event_date", "last")) - F.unix_micros("start")
    return survival_table(taken.select("complication", F.floor(length / DAY_MICROS).alias("days"), F.col("event_date").isNotNull().alias("event")))


def care_periods(visits: DataFrame, gap_days: int) -> DataFrame:
    """The longest runs of a patient's visits at one facility whose neighbours lie at most ``gap_days`` apart, as ``patient_id,
    facility_id, start, end``. One patient code can hold a tenth of all visits, so runs are found by ordered scans."""
    group = ["patient_id", "facility_id"]
    visits = visits.select(*group, "visit_date").where("visit_date IS NOT NULL AND facility_id IS NOT NULL").distinct()
    gap = F.unix_micros("visit_date") - F.unix_micros("before")
    starts = ordered_scan(visits, group, [asc("visit_date")], carry={"before": "visit_date"}).where(
        F.col("before").isNull() | (gap > gap_days * DAY_MICROS)
    )
    # A run ends with the visit before the next run's first one, and the last run with the last visit.
    runs = ordered_scan(stored(starts, "care_periods"), group, [asc("visit_date")], lead={"end": "before"})
    last = visits.groupBy(*group).agg(F.max("visit_date").alias("last"))
    return runs.join(last, group).select(*group, F.col("visit_date").alias("start"), F.coalesce("end", "last").alias("end"))


def overlapping_facility_care(spark: SparkSession, data_dir: str, gap_days: int = 365) -> DataFrame:
    """Pairs of care periods of one patient at two facilities that overlap, with the time they share."""
    periods = stored(care_periods(Registry.for_session(spark, data_dir).stored_patient_versions, gap_days), "care_periods")
    pairs = overlap_join(periods, periods, ["patient_id"], bin_days=gap_days).where("left.facility_id < right.facility_id")
    shared = F.unix_micros("overlap_to") - F.unix_micros("overlap_from")
    return pairs.select(
        "patient_id", F.col("left.facility_id").alias("facility_a"), F.col("right.facility_id").alias("facility_b"),
        "overlap_from", "overlap_to", F.floor(shared / DAY_MICROS).alias("overlap_days"),
    )


# What a yearly review looks at: the columns that must all be filled at one visit.
REVIEW_ITEMS = {
    "hba1c": ("hbalcValuePercent",),
    "blood_pressure": ("systolicBP", "diastolicBP"),
    "bmi": ("height", "weight"),
    "creatinine": ("serumCreatinine",),
    "urine_albumin": ("urineAlbuminCreatinRatio",),
    "eyes": ("retinopathy",),
    "feet": ("diabeticFootDisease",),
    "smoking": ("smoking",),
}


def annual_review_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of each facility's patients of a year who had each check of the yearly review at one of their visits.

    Visits are reduced to one row per patient, facility and year before anything is counted, with a flag per check.
    """
    registry = Registry.for_session(spark, data_dir)
    columns = ["_id", *(column for needed in REVIEW_ITEMS.values() for column in needed)]
    checks = [reduce(and_, (F.col(column).isNotNull() for column in needed)).alias(item) for item, needed in REVIEW_ITEMS.items()]
    history, followups = (
        normalized(registry.table(table), columns).dropDuplicates(["_id"]).select(F.lit(source).alias("source_type"), F.col("_id").alias("source_id"), *checks)
        for table, source in (("patient_history", SOURCE_HISTORY), ("patient_followups", SOURCE_FOLLOWUP))
    )
    visits = registry.stored_patient_versions.where("visit_date IS NOT NULL")
    visits = visits.select("source_type", "source_id", "patient_id", "facility_id", F.year("visit_date").alias("year"))
    seen = visits.join(history.unionByName(followups), ["source_type", "source_id"]).groupBy("facility_id", "year", "patient_id")
    seen = seen.agg(*[F.bool_or(item).alias(item) for item in REVIEW_ITEMS])
    counts = seen.groupBy("facility_id", "year").agg(F.count("*").alias("patients"), *[F.count_if(item).alias(item) for item in REVIEW_ITEMS])
    rows = counts.unpivot(["facility_id", "year", "patients"], list(REVIEW_ITEMS), "review_item", "checked")
    return rows.select("facility_id", "year", "review_item", "patients", "checked", (F.col("checked") / F.col("patients")).alias("share"))
