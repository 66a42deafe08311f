"""The end-to-end migration run and the publishing jobs around it."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.operators import quality as Q
from recordflow.plans import staging
from recordflow.plans.checks import run_mart_tests
from recordflow.plans.lookups import lookup_marts
from recordflow.plans.marts import MART_KEYS, build_patient_transfers, check_gates, transfer_foreign_key_failures
from recordflow.plans.registry import Registry, input_files
from recordflow.session import job_dir, resolve_run_ts
from recordflow.sources import landing
from recordflow.sources.publish import (
    GateFailed,
    nothing_written,
    publish_catalog_table,
    table_comment,
    with_column_metadata,
    write_version,
)

# Marts in build order, each with the marts its rows are built from.
MART_INPUTS = {
    "facilities": (),
    "users": ("facilities",),
    "user_facilities": ("users", "facilities"),
    "patients": ("facilities", "users"),
    "patient_versions": ("patients", "facilities", "users"),
    "patient_transfers": ("patients", "facilities", "users"),
    "lookup_units": (),
    "lookup_test_types": (),
}


def _marts(spark: SparkSession, r: Registry) -> dict[str, DataFrame]:
    return {
        "facilities": r.facilities,
        "users": r.users,
        "user_facilities": r.user_facilities,
        "patients": r.patients,
        "patient_versions": r.stored_patient_versions,
        "patient_transfers": build_patient_transfers(spark),
        **lookup_marts(r),
    }


def blocked_marts(failed: set[str]) -> set[str]:
    """Marts that must not be replaced: those with a failing error rule or key, and those built
    from one of them."""
    return {m for m, inputs in MART_INPUTS.items() if m in failed or failed.intersection(inputs)}


def refresh_registry_marts(spark: SparkSession, data_dir: str, run_ts: _dt.datetime | None = None,
                           out_dir: str | None = None) -> DataFrame:
    """Land the exports, stage them as views, build every mart in dependency order, test them,
    store the failing rows and publish each mart that passes its gates; returns
    ``mart, rows, status`` with status ``written`` or ``blocked``.

    ``out_dir`` defaults to a folder of the shared work folder fixed by the input folder and run
    timestamp. Each mart is published as a new version under ``<out_dir>/marts/<mart>`` (read the
    current one with ``read_latest``); a rerun publishes identical versions and never appends to one.
    A blocked mart keeps its previous version current. Finished steps are noted under
    ``<out_dir>/steps``: after a stop, the next run over unchanged inputs goes on from there.
    """
    ts = resolve_run_ts(spark, run_ts)
    root = (out_dir or job_dir(spark, "refresh", landing.stable_id(data_dir, ts.isoformat()))).rstrip("/")
    inputs = sorted(map(str, input_files(spark, data_dir)))
    steps = f"{root}/steps/{landing.stable_id(ts.isoformat(), *inputs)}"
    run, done = _unfinished_run(spark, steps)

    def finish(step: str, rows: int, result: str) -> None:
        done[step] = (rows, result)
        spark.createDataFrame([(run, step, rows, result)], STEP_COLUMNS).coalesce(1).write.mode("append").parquet(steps)

    if "landed" not in done:
        folder = f"{root}/landed/{uuid.uuid4().hex}"
        landing.land_registry_exports(spark, data_dir, folder)
        finish("landed", 0, folder)
    landed = done["landed"][1]
    publish_staging_views_over(spark, landed)

    # The run builds its own registry over what it landed.
    r = Registry(spark, landed, ts)
    marts = _marts(spark, r)
    report, _ = run_mart_tests(r, f"{root}/audit")
    keys = Q.enforce_keys(marts, MART_KEYS).select("table_name")
    failed = {row.table_name for row in report.where("status = 'fail'").select("table_name").unionByName(keys).distinct().collect()}
    if transfer_foreign_key_failures(marts["patient_transfers"], marts).limit(1).collect():
        failed.add("patient_transfers")
    blocked = blocked_marts(failed)

    for name in MART_INPUTS:
        if name in done:
            continue
        if name in blocked:
            finish(name, marts[name].count(), "blocked")
        else:
            finish(name, write_version(marts[name], f"{root}/marts/{name}"), "written")
    finish("finished", 0, "")
    return spark.createDataFrame([(name, *done[name]) for name in MART_INPUTS], "mart string, rows bigint, status string")


STEP_COLUMNS = "run string, step string, rows bigint, result string"


def _unfinished_run(spark: SparkSession, steps: str) -> tuple[str, dict[str, tuple[int, str]]]:
    """The run noted in ``steps`` that was stopped, with (rows, result) of its finished steps; else a new one."""
    try:
        noted = spark.read.schema(STEP_COLUMNS).parquet(steps)
        ended = noted.where("step = 'finished'").select("run")
        rows = noted.join(ended, "run", "left_anti").collect()
    except AnalysisException as error:
        if not nothing_written(error):
            raise
        rows = []
    run = max((row.run for row in rows), default=uuid.uuid4().hex)
    return run, {row.step: (row.rows, row.result) for row in rows if row.run == run}


def publish_marts_catalog(spark: SparkSession, data_dir: str, layer: str = "platform", run_ts: _dt.datetime | None = None) -> DataFrame:
    """Make every mart readable in SQL as ``<layer>.<mart>``, replacing what the name read before; returns
    ``table_name, status, rows, comment`` as read back from the catalog.

    A mart that breaks a key, or a transfer that refers to a missing row, keeps what its name read before
    (status ``kept``; rows are NULL if that was nothing).
    """
    marts = _marts(spark, Registry.for_session(spark, data_dir, run_ts))
    rows = []
    for name, df in marts.items():
        parents = marts if name == "patient_transfers" else None
        status = "written"
        try:
            publish_catalog_table(spark, df, layer, name, TABLE_COMMENTS[name], lambda written: check_gates(written, name, parents=parents))
        except GateFailed:
            status = "kept"
        full = f"{layer}.{name}"
        known = spark.catalog.tableExists(full)
        rows.append((name, status, spark.table(full).count() if known else None, table_comment(spark, full) if known else None))
    return spark.createDataFrame(rows, "table_name string, status string, rows bigint, comment string")


def publish_staging_views_over(spark: SparkSession, data_dir: str) -> list[str]:
    """Register every staged table as a temporary view over the tables in ``data_dir``."""
    names = []
    for name, job in staging.STAGED_TABLES.items():
        job(spark, data_dir).createOrReplaceTempView(name)
        names.append(name)
    return names


def publish_staging_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expose each staged export as a named view with no stored data, and list the views with their
    column and row counts."""
    names = publish_staging_views_over(spark, data_dir)
    out = None
    for name in names:
        view = spark.table(name)
        part = view.agg(F.lit(name).alias("view_name"), F.lit(len(view.columns)).alias("columns"),
                        F.count(F.lit(1)).cast("long").alias("rows"))
        out = part if out is None else out.unionByName(part)
    return out


# Descriptions of the published marts.
TABLE_COMMENTS = {
    "facilities": "Facilities from the organisation crosswalk plus flagged placeholders for unknown owners.",
    "users": "Back-office users with a classified role and a primary facility.",
    "patients": "One row per patient document with a usable code; current facility, owning user and status.",
    "patient_versions": "Type-2 history: one version per visit record, with validity interval and clinical flags.",
    "user_facilities": "The facility each user works at, with permissions derived from the role.",
    "patient_transfers": "Patient transfers between facilities - schema ready for future implementation",
    "lookup_units": "Measurement unit reference data",
    "lookup_test_types": "Test type reference data",
}

# Columns that hold personal data, by mart.
PII_COLUMNS = {
    "users": ("username", "password_hash", "first_name", "last_name", "email", "phone", "emergency_contact",
              "emergency_phone", "mfa_secret"),
    "patients": ("first_name", "last_name", "date_of_birth", "nic", "passport_number", "phone", "email", "address", "notes"),
    "patient_versions": ("clinical_notes", "created_by_username"),
    "facilities": (),
}

# Descriptions of the key and flag columns; other columns are described by their name.
COLUMN_DESCRIPTIONS = {
    "id": "Deterministic surrogate key (UUID text) derived from the natural key.",
    "patient_id": "The patient the row belongs to (patients.id).",
    "facility_id": "The facility of the visit (facilities.id).",
    "current_facility_id": "The facility that owns the patient now (facilities.id).",
    "primary_facility_id": "The facility the user edited most (facilities.id).",
    "version_number": "1..n per patient by visit time.",
    "valid_from": "Start of the version's validity (the visit time).",
    "valid_to": "End of validity: the next version's visit time; NULL while current.",
    "is_current": "True when valid_to is NULL.",
    "is_unmapped": "True for placeholder facilities created for owners the crosswalk does not know.",
    "role_id": "Role classified from the role text.",
}


def publish_table_metadata(spark: SparkSession, data_dir: str, layer: str = "described") -> DataFrame:
    """Publish the marts as ``<layer>.<mart>`` with their table comment in the catalog, and column
    descriptions, tags and personal-data markers in the schema. Returns what was attached, read back:
    ``table_name, column_name, data_type, description, is_pii, tags, table_comment``."""
    r = Registry.for_session(spark, data_dir)
    marts = {"facilities": r.facilities, "users": r.users, "patients": r.patients, "patient_versions": r.patient_versions}
    rows = []
    for name, df in marts.items():
        descriptions = {c: COLUMN_DESCRIPTIONS.get(c, c.replace("_", " ")) for c in df.columns}
        tagged = with_column_metadata(df, descriptions, PII_COLUMNS.get(name, ()), tags=("registry", name))
        table = publish_catalog_table(spark, tagged, layer, name, TABLE_COMMENTS[name])
        comment = table_comment(spark, table)
        for field in spark.table(table).schema.fields:
            meta = field.metadata
            rows.append((name, field.name, field.dataType.simpleString(), meta.get("comment"), bool(meta.get("pii", False)),
                         list(meta.get("tags", [])), comment))
    return spark.createDataFrame(
        rows, "table_name string, column_name string, data_type string, description string, is_pii boolean, tags array<string>, table_comment string"
    )
