"""Jobs that build the published registry marts, and the gated writes that publish them.

Each ``build_*`` job takes a Spark session and the folder of exports, publishes the mart as a new
version once its key and reference gates pass, and returns it as published. A refused mart keeps its
previous version current.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordflow.operators import quality as Q
from recordflow.plans.registry import Registry
from recordflow.session import job_dir
from recordflow.sources.landing import stable_id
from recordflow.sources.publish import GateFailed, read_latest, write_version

# Primary and unique keys of the published marts; a write is refused when any is NULL or repeated.
MART_KEYS = {
    "facilities": ("id", "code"),
    "users": ("id", "username"),
    "patients": ("id", "code"),
    "patient_versions": ("id",),
    "lookup_units": ("id", "code"),
    "lookup_test_types": ("id", "code"),
}


def mart_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Where the ``build_*`` jobs publish a mart of the exports in ``data_dir``; see ``read_latest``."""
    return f"{job_dir(spark, 'marts', stable_id(data_dir.rstrip('/')))}/{name}"


def _published(r: Registry, name: str, mart: DataFrame, parents: dict[str, DataFrame] | None = None) -> DataFrame:
    path = mart_path(r.spark, r.data_dir, name)
    publish_mart(mart, path, name, parents=parents)
    return read_latest(r.spark, path)


def build_facilities(spark: SparkSession, data_dir: str, run_ts: _dt.datetime | None = None) -> DataFrame:
    """The facility dimension: every crosswalk row plus a flagged placeholder per unknown owner."""
    r = Registry.for_session(spark, data_dir, run_ts)
    return _published(r, "facilities", r.facilities)


def build_users(spark: SparkSession, data_dir: str, run_ts: _dt.datetime | None = None) -> DataFrame:
    """The users mart: role from role text, primary facility by most edited facility, name fallbacks."""
    r = Registry.for_session(spark, data_dir, run_ts)
    return _published(r, "users", r.users)


def build_user_facilities(spark: SparkSession, data_dir: str, run_ts: _dt.datetime | None = None) -> DataFrame:
    """The user-to-facility bridge with role-derived permissions."""
    r = Registry.for_session(spark, data_dir, run_ts)
    return _published(r, "user_facilities", r.user_facilities)


def build_patients(spark: SparkSession, data_dir: str, run_ts: _dt.datetime | None = None) -> DataFrame:
    """The patients mart: current facility and owning user from ``owner``, status flags, name fallbacks.

    Documents without a code of their own are published beside it, as ``patient_quarantine``."""
    r = Registry.for_session(spark, data_dir, run_ts)
    write_version(r.patient_quarantine, mart_path(spark, data_dir, "patient_quarantine"))
    return _published(r, "patients", r.patients)


def patient_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patient documents kept out of the patients mart, with the reason (missing or shared code)."""
    return Registry.for_session(spark, data_dir).patient_quarantine


def build_patient_versions(spark: SparkSession, data_dir: str, run_ts: _dt.datetime | None = None) -> DataFrame:
    """The type-2 version history: both visit feeds merged, numbered and dated per patient."""
    r = Registry.for_session(spark, data_dir, run_ts)
    # Jobs that read the history many times use this version instead of storing their own.
    r.stored_patient_versions = _published(
        r, "patient_versions", r.patient_versions, {"patients": r.patients, "facilities": r.facilities}
    )
    return r.stored_patient_versions


def build_patient_versions_fanout(spark: SparkSession, data_dir: str, run_ts: _dt.datetime | None = None) -> DataFrame:
    """Versions with every visit repeated once per facility that owned the patient in history."""
    return Registry.for_session(spark, data_dir, run_ts).patient_versions_fanout


def primary_facility_distinct_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's primary facility when every distinct (username, owner) pair is one vote."""
    r = Registry.for_session(spark, data_dir)
    votes = r.facility_votes(distinct_owners=True)
    users = r.user_roles.select(F.col("username").alias("_user"))
    j = votes.join(users, votes["username"] == users["_user"], "inner")
    return j.select("username", F.col("facility_id").alias("primary_facility_id"), "facility_code")


# The transfers mart has a fixed layout and no source rows yet: (column, type), in order.
TRANSFER_COLUMNS = (
    ("id", "string"), ("patient_id", "string"), ("from_facility_id", "string"), ("to_facility_id", "string"),
    ("from_doctor_id", "string"), ("to_doctor_id", "string"), ("transfer_type", "string"), ("reason", "string"),
    ("clinical_summary", "string"), ("urgency_level", "string"), ("transport_required", "string"),
    ("medical_equipment_needed", "string"), ("documents_url", "string"), ("status", "string"),
    ("requested_at", "timestamp"), ("accepted_at", "timestamp"), ("rejected_at", "timestamp"),
    ("in_transit_at", "timestamp"), ("completed_at", "timestamp"), ("cancelled_at", "timestamp"),
    ("transferred_at", "timestamp"), ("requested_by_user_id", "string"), ("accepted_by_user_id", "string"),
    ("completed_by_user_id", "string"), ("rejection_reason", "string"), ("cancellation_reason", "string"),
    ("notes", "string"), ("created_at", "timestamp"), ("updated_at", "timestamp"),
)

# Foreign keys of the transfers mart: (column, parent mart).
TRANSFER_FOREIGN_KEYS = (
    ("patient_id", "patients"),
    ("from_facility_id", "facilities"),
    ("to_facility_id", "facilities"),
    ("from_doctor_id", "users"),
    ("to_doctor_id", "users"),
    ("requested_by_user_id", "users"),
)

# References that must hold before a mart is published, as (column, parent mart).
MART_REFERENCES = {
    "patient_versions": (("patient_id", "patients"), ("facility_id", "facilities")),
    "patient_transfers": TRANSFER_FOREIGN_KEYS,
}


def transfer_schema() -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType() if t == "string" else T.TimestampType()) for n, t in TRANSFER_COLUMNS])


def build_patient_transfers(spark: SparkSession) -> DataFrame:
    """The transfers mart: its schema with no rows (transfers are recorded after the migration)."""
    return spark.createDataFrame([], transfer_schema())


def transfer_foreign_key_failures(transfers: DataFrame, marts: dict[str, DataFrame]) -> DataFrame:
    """``transfer_id, column_name, value`` for each transfer reference to a missing parent row."""
    out = None
    for column, parent in TRANSFER_FOREIGN_KEYS:
        bad = Q.check_relationships(transfers, column, marts[parent], "id").select(
            F.col("id").alias("transfer_id"), F.lit(column).alias("column_name"), F.col(column).alias("value")
        )
        out = bad if out is None else out.unionByName(bad)
    return out


def enforce_transfer_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failing references of the transfers mart; the write is refused when this is non-empty."""
    r = Registry.for_session(spark, data_dir)
    marts = {"patients": r.patients, "facilities": r.facilities, "users": r.users}
    return transfer_foreign_key_failures(build_patient_transfers(spark), marts)


def publish_mart(df: DataFrame, path: str, table: str, keys=None, parents: dict[str, DataFrame] | None = None) -> int:
    """Publish a mart as the new current version at ``path`` after its key gate passes, and the gate of
    its references to those marts given in ``parents``; returns the rows written. Read it with
    :func:`recordflow.sources.publish.read_latest`.

    The previous version stays current when a gate fails (:class:`GateFailed` is raised).
    """
    return write_version(df, path, lambda written: check_gates(written, table, keys, parents))


def check_gates(df: DataFrame, table: str, keys=None, parents: dict[str, DataFrame] | None = None) -> None:
    """Raise :class:`GateFailed` if a key of the mart is NULL or repeated, or a reference to a mart in
    ``parents`` names no row there."""
    keys = MART_KEYS.get(table, ()) if keys is None else keys
    found = Q.enforce_keys({table: df}, {table: keys}).limit(20).collect() if keys else []
    for column, parent in MART_REFERENCES.get(table, ()):
        if parents and parent in parents:
            orphans = Q.check_relationships(df, column, parents[parent], "id").limit(20)
            found += orphans.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.col(column).alias("value")).collect()
    if found:
        raise GateFailed(table, [r.asDict() for r in found])
