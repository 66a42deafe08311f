"""The registry's declared data tests, export checks, key gates and migration audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions import columns as C
from recordflow.operators import quality as Q
from recordflow.operators.quality import ERROR, WARN, Rule
from recordflow.plans.lookups import lookup_marts
from recordflow.plans.marts import MART_KEYS
from recordflow.plans.registry import Registry
from recordflow.plans.registry_sql import quality_report_sql
from recordflow.session import job_dir, stored
from recordflow.sources.exports import read_table
from recordflow.sources.publish import store_failures as _store

# Allowed values of coded mart columns.
FACILITY_TYPES = ("hospital", "clinic", "health_center", "lab", "pharmacy")
ROLE_IDS = tuple(range(1, 9))
SOURCE_TYPES = ("history", "followup")


def _not_null(table, *columns, severity=ERROR):
    return [Rule(table, c, "not_null", severity) for c in columns]


# The data tests declared on the published marts.
MART_RULES: tuple[Rule, ...] = (
    *_not_null("facilities", "id", "code"),
    Rule("facilities", "id", "unique"),
    Rule("facilities", "code", "unique"),
    *_not_null("users", "id", "username"),
    Rule("users", "id", "unique"),
    Rule("users", "username", "unique"),
    *_not_null("patients", "id", "code"),
    Rule("patients", "id", "unique"),
    Rule("patients", "code", "unique"),
    *_not_null("patient_versions", "id"),
    Rule("patient_versions", "id", "unique"),
    *_not_null(
        "facilities", "legacy_facility_id", "name", "country", "has_lab", "has_pharmacy", "has_imaging",
        "is_active", "is_unmapped", "created_at", "updated_at",
    ),
    *_not_null("users", "mongodb_user_id", "password_hash", "role_id", "mfa_enabled", "is_active", "updated_at"),
    Rule("users", "created_at", "not_null", WARN),
    *_not_null("patients", "mongodb_patient_id", "current_facility_id"),
    *_not_null(
        "patient_versions", "patient_id", "facility_id", "version_number", "valid_from", "is_current",
        "is_baseline", "visit_date",
    ),
    Rule("users", "email", "unique"),
    Rule("facilities", "type", "accepted_values", values=FACILITY_TYPES),
    Rule("users", "role_id", "accepted_values", values=ROLE_IDS),
    Rule("patient_versions", "source_type", "accepted_values", values=SOURCE_TYPES),
    Rule("patient_versions", "patient_id", "relationships", parent="patients"),
    Rule("patients", "current_facility_id", "relationships", parent="facilities"),
    Rule("patient_versions", "facility_id", "relationships", parent="facilities"),
    Rule("users", "primary_facility_id", "relationships", WARN, parent="facilities"),
    Rule("patients", "owner_user_id", "relationships", WARN, parent="users"),
    Rule("patient_versions", "created_by_user_id", "relationships", WARN, parent="users"),
)


# The same tests stated in SQL over the exports, for the tests of quality_report.
QUALITY_REPORT_SQL = quality_report_sql(MART_RULES)


def registry_marts(r: Registry) -> dict[str, DataFrame]:
    """The published marts; the registry persists each on first use, so checks share one build."""
    return {
        "facilities": r.facilities,
        "users": r.users,
        "user_facilities": r.user_facilities,
        "patients": r.patients,
        "patient_versions": r.stored_patient_versions,
    }


def quality_report(spark: SparkSession, data_dir: str, audit_dir: str | None = None) -> DataFrame:
    """Run the declared tests on the built marts: failures, severity and status per rule. The failing rows
    of each failed test are stored as by :func:`store_failures`."""
    return run_mart_tests(Registry.for_session(spark, data_dir), audit_dir or job_dir(spark, "audit"))[0]


def run_mart_tests(r: Registry, audit_dir: str) -> tuple[DataFrame, DataFrame]:
    """(the report of all declared tests, the audit tables written with the rows that failed)."""
    marts = registry_marts(r)
    report = stored(Q.quality_report(marts, MART_RULES), "quality_report")
    failed = {f"{row.table_name}_{row.check_name}_{row.column_name}" for row in report.where("failures > 0").collect()}
    return report, _store(r.spark, {rule.name: rule.failing_rows(marts) for rule in MART_RULES}, failed, audit_dir)


def store_failures(spark: SparkSession, data_dir: str, audit_dir: str | None = None) -> DataFrame:
    """Write the failing rows of each failed test to an audit table named ``<table>_<check>_<column>``
    under ``audit_dir`` (a new folder under the shared work folder when not given), replacing those of
    an earlier run there."""
    return run_mart_tests(Registry.for_session(spark, data_dir), audit_dir or job_dir(spark, "audit"))[1]


# Export checks: identifiers and codes that must be present, by table.
REQUIRED_EXPORT_COLUMNS = (
    ("patient_master", "_id"), ("patient_history", "_id"), ("patient_followups", "_id"),
    ("staff_users", "_id"), ("staff_roles", "_id"),
    ("staff_users", "username"),
    ("patient_master", "code"), ("patient_history", "code"), ("patient_followups", "code"),
    ("staff_roles", "name"),
)

UNIQUE_EXPORT_COLUMNS = (
    ("patient_master", "_id"), ("patient_history", "_id"), ("patient_followups", "_id"),
    ("staff_users", "_id"), ("staff_roles", "_id"),
    ("staff_users", "username"),
    ("patient_master", "code"),
)


def check_not_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per export row and required column that is NULL (empty or ``'null'`` counts)."""
    out = None
    for table, column in REQUIRED_EXPORT_COLUMNS:
        df = read_table(spark, data_dir, table)
        part = df.where(C.is_null_text(column)).select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), C.null_text("_id").alias("row_id")
        )
        out = part if out is None else out.unionByName(part)
    return out


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per export column and non-NULL value occurring in two or more rows."""
    out = None
    for table, column in UNIQUE_EXPORT_COLUMNS:
        df = read_table(spark, data_dir, table).select(C.null_text(column).alias(column))
        part = Q.check_unique(df, column).select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.col("value").cast("string"), F.col("n").cast("long")
        )
        out = part if out is None else out.unionByName(part)
    return out


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values outside the allowed sets of facility type, role id and version source type."""
    r = Registry.for_session(spark, data_dir)
    rules = (("facilities", r.facilities, "type", FACILITY_TYPES),
             ("users", r.users, "role_id", ROLE_IDS),
             ("patient_versions", r.stored_patient_versions, "source_type", SOURCE_TYPES))
    out = None
    for table, df, column, values in rules:
        part = Q.check_accepted_values(df, column, values).select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
            F.col("value").cast("string").alias("value"), F.col("n").cast("long"),
        )
        out = part if out is None else out.unionByName(part)
    return out


# References checked across the marts: (child table, column, parent table).
MART_RELATIONSHIPS = (
    ("patient_versions", "patient_id", "patients"),
    ("patient_versions", "facility_id", "facilities"),
    ("patients", "current_facility_id", "facilities"),
    ("users", "primary_facility_id", "facilities"),
    ("patients", "owner_user_id", "users"),
    ("patient_versions", "created_by_user_id", "users"),
)


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """``rule, orphans`` for each reference between marts; 0 when it holds."""
    marts = registry_marts(Registry.for_session(spark, data_dir))
    out = None
    for child, column, parent in MART_RELATIONSHIPS:
        part = Q.check_relationships(marts[child], column, marts[parent], "id").agg(
            F.lit(f"{child}.{column}->{parent}").alias("rule"), F.count(F.lit(1)).cast("long").alias("orphans")
        )
        out = part if out is None else out.unionByName(part)
    return out


def check_email_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patient export rows with a malformed e-mail address (a warning, not a gate)."""
    df = read_table(spark, data_dir, "patient_master").select(C.null_text("_id").alias("row_id"), C.null_text("email").alias("email"))
    return Q.check_email(df, "email")


def check_one_current_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients with two or more current versions."""
    v = Registry.for_session(spark, data_dir).stored_patient_versions.where(F.col("is_current"))
    return Q.check_unique_combination(v, ["patient_id"]).select("patient_id", F.col("n").cast("long"))


def enforce_mart_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key violations of every mart before writing; empty means every write may proceed."""
    r = Registry.for_session(spark, data_dir)
    marts = {
        "facilities": r.facilities, "users": r.users, "patients": r.patients,
        "patient_versions": r.stored_patient_versions, **lookup_marts(r),
    }
    return Q.enforce_keys(marts, MART_KEYS)


# --- audits ---------------------------------------------------------------------------------------


def audit_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source rows against migrated rows for users, patients, facilities and versions."""
    r = Registry.for_session(spark, data_dir)
    visits = r.table("patient_history").select("_id").unionByName(r.table("patient_followups").select("_id"))
    return Q.audit_row_counts({
        "users": (r.table("staff_users").select("_id"), r.users),
        "patients": (r.table("patient_master").select("_id"), r.patients),
        "facilities": (r.table("org_crosswalk").select("new_facility_id"), r.facilities),
        "versions": (visits, r.stored_patient_versions),
    })


def audit_duplicate_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patient codes (NULL as one group) used by two or more patient documents."""
    docs = read_table(spark, data_dir, "patient_master").select(C.null_text("code").alias("code"), "_id")
    return Q.audit_duplicate_codes(docs).select("code", F.col("n_documents").cast("long"), F.col("n_rows").cast("long"))


def audit_missing_facility(spark: SparkSession, data_dir: str) -> DataFrame:
    """``n, total``: migrated patients without a current facility, and all migrated patients."""
    p = Registry.for_session(spark, data_dir).patients
    return p.agg(
        F.count_if(F.col("current_facility_id").isNull()).cast("long").alias("n"),
        F.count(F.lit(1)).cast("long").alias("total"),
    )


def audit_orphan_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """``n, total``: versions whose patient key is NULL or missing from the patients mart."""
    r = Registry.for_session(spark, data_dir)
    return Q.audit_orphans(r.stored_patient_versions, "patient_id", r.patients, "id")


def audit_temporal_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients whose history does not have exactly one current version."""
    return Q.audit_temporal_integrity(Registry.for_session(spark, data_dir).stored_patient_versions)
