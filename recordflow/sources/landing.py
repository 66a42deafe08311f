"""Landing: read the exports and reference tables with declared types, normalise empty cells,
validate and write them as typed tables.

Columns are always bound by name. A text cell that is empty or exactly ``'null'`` lands as NULL and
nothing else changes (no trimming, case folding or Unicode normalisation). Export rows without an
``_id`` are written aside to a quarantine instead of being landed; reference tables quarantine
nothing. Landing the same input again gives identical tables, in a new folder.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordflow.functions import columns as C
from recordflow.session import job_dir
from recordflow.sources.exports import EXPORT_TABLES, REFERENCE_TABLES, read_table

# Epoch-millisecond times of the patient exports; they stay 64-bit integers.
PATIENT_TIME_COLUMNS = (
    "createdTime", "updatedTime", "lastUpdatedTime", "dob", "deceasedDate", "hba1cDate", "secondHba1cDate", "thirdHba1cDate",
    "fourthHba1cDate", "cPeptideDoneAt", "gadDoneAt", "lastFollowupAt", "followUpTime",
)

# Declared types: every listed column must exist with this type. Phone numbers are text so that
# leading zeros survive; sequence numbers and epoch times are 64-bit integers.
DECLARED_TYPES: dict[str, dict[str, str]] = {
    "patient_master": {"_id": "string", "code": "string", "contactNumber": "string", "contactNumber2": "string",
                       "updateSequence": "bigint", **{c: "bigint" for c in PATIENT_TIME_COLUMNS}},
    "patient_history": {"_id": "string", "code": "string", "owner": "string", "contactNumber": "string",
                        "contactNumber2": "string", "updateSequence": "bigint", **{c: "bigint" for c in PATIENT_TIME_COLUMNS}},
    "patient_followups": {"_id": "string", "code": "string", **{c: "bigint" for c in PATIENT_TIME_COLUMNS}},
    "patient_latest": {"_id": "string", "code": "string", "owner": "string", "contactNumber": "string",
                       "contactNumber2": "string", "updateSequence": "bigint", **{c: "bigint" for c in PATIENT_TIME_COLUMNS}},
    "staff_users": {"_id": "string", "username": "string", "password": "string", "role": "string",
                    "updatedTime": "bigint", "updateSequence": "bigint"},
    "staff_prefs": {"_id": "string", "username": "string", "updatedTime": "bigint", "updateSequence": "bigint"},
    "staff_roles": {"_id": "string", "name": "string", "updatedTime": "bigint", "updateSequence": "bigint"},
    "org_crosswalk": {"old_organization_id": "string", "old_organization_code": "string", "new_facility_id": "int",
                      "new_facility_code": "string", "new_facility_name": "string", "migration_notes": "string"},
    "measure_units": {"id": "int", "code": "string", "name": "string", "symbol": "string", "conversion_factor": "double"},
    "lab_test_types": {"id": "int", "code": "string", "name": "string", "category": "string", "is_routine": "boolean"},
}


class SchemaMismatch(ValueError):
    """A declared column is missing or has another type."""


def load_csv(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """A header CSV (quoted fields, empty cells, UTF-8) with types inferred, text cells that are
    empty or ``'null'`` as NULL. Use :func:`read_csv_export` when types are declared: inference
    turns ids and phone numbers with leading zeros into numbers. Large files are read by many tasks, unless quoted
    fields hold line breaks: with ``multiline``, each file is one task."""
    raw = (
        spark.read.option("header", True).option("inferSchema", True).option("multiLine", multiline)
        .option("escape", '"').option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)
    )
    return C.normalize_text_columns(raw)


def read_csv_export(spark: SparkSession, path: str, declared: Mapping[str, str], multiline: bool = False) -> DataFrame:
    """A header CSV export read as text and cast to the declared types by column name.

    Binding by name matters: a schema passed to the CSV reader binds by position. Quoted fields may
    hold commas and quotes, and with ``multiline`` also line breaks, at the price of one task per file instead
    of many. A malformed declared value fails the load.
    """
    raw = (
        spark.read.option("header", True).option("multiLine", multiline).option("escape", '"')
        .option("encoding", "UTF-8").option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return raw.select(*[
        (C.null_text(F.col(f"`{c}`")).cast(declared[c]) if c in declared and declared[c] != "string" else F.col(f"`{c}`")).alias(c)
        for c in raw.columns
    ])


def validate_declared(df: DataFrame, table: str, declared: Mapping[str, str]) -> None:
    """Raise :class:`SchemaMismatch` unless every declared column exists with its declared type."""
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    problems = [f"{c}: missing" for c in declared if c not in types]
    problems += [f"{c}: {types[c]} instead of {t}" for c, t in declared.items() if c in types and types[c] != t]
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))


def stable_id(*parts: str) -> str:
    """A short name that is the same for the same parts."""
    return hashlib.sha1("\x1f".join(parts).encode()).hexdigest()[:16]


def land_table(df: DataFrame, table: str, target: str, quarantine: str | None) -> tuple[int, int, int, int]:
    """Normalise, write and count one table; returns rows read, landed, quarantined and cells nulled."""
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    missing_id = C.is_null_text("_id") if quarantine else F.lit(False)
    # Text cells turned NULL in a row: the size of the array of its blank-or-'null' markers.
    if strings:
        per_row = F.size(F.array_compact(F.array(*[F.when(F.col(f"`{c}`").isin(*C.NULL_TEXTS), F.lit(1)) for c in strings])))
    else:
        per_row = F.lit(0)
    stats = df.agg(
        F.count(F.lit(1)).alias("read"),
        F.count_if(missing_id).alias("quarantined"),
        F.coalesce(F.sum(per_row), F.lit(0)).alias("nulled"),
    ).first()
    clean = C.normalize_text_columns(df)
    clean.where(~missing_id).write.mode("errorifexists").parquet(target)
    if quarantine:
        clean.where(missing_id).write.mode("errorifexists").parquet(quarantine)
    return stats["read"], stats["read"] - stats["quarantined"], stats["quarantined"], stats["nulled"]


def land_registry_exports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land every export and reference table of ``data_dir`` under ``out_dir``, a new folder (by
    default a new folder of the shared work folder; landing never replaces existing files), and
    report ``table_name, rows_read, rows_landed, rows_quarantined, cells_nulled``. Landing the same
    input again gives identical tables."""
    root = (out_dir or job_dir(spark, "landing")).rstrip("/")
    rows = []
    for table in (*EXPORT_TABLES, *REFERENCE_TABLES):
        df = read_table(spark, data_dir, table)
        validate_declared(df, table, DECLARED_TYPES[table])
        quarantine = f"{root}/_quarantine/{table}.parquet" if table in EXPORT_TABLES else None
        read, landed, quarantined, nulled = land_table(df, table, f"{root}/{table}.parquet", quarantine)
        rows.append((table, read, landed, quarantined, nulled))
    return spark.createDataFrame(
        rows, "table_name string, rows_read bigint, rows_landed bigint, rows_quarantined bigint, cells_nulled bigint"
    )
