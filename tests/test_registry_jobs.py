"""Staged exports, previews, profiles, timelines, the quarantine and gates, against rows worked out in plain Python."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from recordflow.plans import marts, profiling, refresh, registry, staging, temporal
from recordflow.plans.registry import Registry
from recordflow.session import job_dir
from recordflow.sources.exports import read_table
from recordflow.sources.publish import GateFailed


def text(value):
    return None if value in ("", "null") else value


def utc(ms):
    return None if ms is None else dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)


def slots(row, prefix):
    names = sorted((c for c in row.asDict() if c.startswith(prefix + "_")), key=lambda c: int(c.rsplit("_", 1)[1]))
    return [text(row[c]) for c in names if text(row[c]) is not None]


def newest(row, *spellings):
    return next((text(row[c]) for c in spellings if text(row[c]) is not None), None)


# Staged column: its value in an exported row. ``*`` stands for columns of all four exports.
STAGED = {
    "*": {
        "patient_code": lambda r: text(r.code), "first_name": lambda r: text(r.firstName), "date_of_birth": lambda r: utc(r.dob),
        "contact_number": lambda r: text(r["contactNumber"]) if "contactNumber" in r else None,
        "macrovascular_complications": lambda r: slots(r, "macrovascularComplications"), "other_diseases": lambda r: slots(r, "otherDiseases"),
        "height": lambda r: r.height, "retinopathy": lambda r: r.retinopathy, "serum_creatinine_unit": lambda r: text(r.serumCreatinineUnit),
        "insulin_regimen": lambda r: r.insulinRegimen, "c_peptide_done_at": lambda r: utc(r.cPeptideDoneAt),
    },
    "patient_master": {"mongodb_patient_id": lambda r: r["_id"], "national_id": lambda r: text(r.nic), "diagnosis_date": lambda r: utc(r.createdTime)},
    "patient_history": {
        "mongodb_history_id": lambda r: r["_id"], "record_created_at": lambda r: utc(r.createdTime), "follow_up_time": lambda r: utc(r.followUpTime),
        "type_of_long_acting_insulin": lambda r: newest(r, "typeOfLongActingInsulin", "typeOfLongLastingInsulin", "typeOfLongLastingInsuline"),
        "type_of_short_acting_insulin": lambda r: newest(r, "typeOfShortActingInsulin", "typeOfShortActiveInsulin", "typeOfShortActiveInsuline"),
        "home_adjustment_of_insulin": lambda r: newest(r, "homeAdjustmentOfInsulin", "homeAdjustmentOfInsuline"),
    },
    "patient_followups": {"mongodb_followup_id": lambda r: r["_id"]},
    "patient_latest": {"national_id": lambda r: text(r.nic)},
}
JOBS = {
    "patient_master": (staging.stage_patients, 109), "patient_history": (staging.stage_patient_history, 112),
    "patient_followups": (staging.stage_patient_followups, 100), "patient_latest": (staging.stage_patient_latest, 111),
}


@pytest.mark.parametrize("table", JOBS)
def test_staged_exports(spark, small_dir, table):
    job, width = JOBS[table]
    staged = job(spark, small_dir)
    assert len(staged.columns) == width
    fields = {name: f for name, f in (STAGED["*"] | STAGED[table]).items() if name in staged.columns}
    assert set(STAGED[table]) <= set(fields) and len(fields) >= 10
    want = Counter(repr([f(row) for f in fields.values()]) for row in read_table(spark, small_dir, table).collect())
    assert Counter(repr([row[name] for name in fields]) for row in staged.select(*fields).collect()) == want


def test_staging_views_read_the_staged_rows(spark, small_dir):
    report = {r.view_name: (r.columns, r.rows) for r in refresh.publish_staging_views(spark, small_dir).collect()}
    assert set(report) == set(staging.STAGED_TABLES)
    for name, job in staging.STAGED_TABLES.items():
        staged = job(spark, small_dir)
        assert report[name] == (len(staged.columns), staged.count())
        assert spark.table(name).exceptAll(staged).count() == 0


def test_clustered_write_gives_back_every_version(spark, small_dir):
    versions = Registry.for_session(spark, small_dir).stored_patient_versions
    path = job_dir(spark, "clustered_test")
    assert temporal.clustered_version_write(spark, small_dir, path).first().rows_written == versions.count()
    table = spark.read.parquet(path)
    assert table.exceptAll(versions).count() == 0 and versions.exceptAll(table).count() == 0


def test_column_profile_equals_counting_cells(spark, small_dir):
    got = {(r.table_name, r.column_name): (r.rows, r.nulls, r.distinct_values) for r in profiling.column_null_profile(spark, small_dir).collect()}
    want = {}
    for table in profiling.PATIENT_EXPORTS:
        rows = read_table(spark, small_dir, table).collect()
        for column in rows[0].asDict():
            filled = [row[column] for row in rows if row[column] is not None and row[column] not in ("", "null")]
            want[table, column] = (len(rows), len(rows) - len(filled), len(set(filled)))
    assert got == want


@pytest.mark.parametrize("n", [0, 10, 10**9])
def test_preview_gives_rows_of_the_export(spark, small_dir, n):
    rows = Counter(map(tuple, read_table(spark, small_dir, "patient_history").select("_id", "code", "createdTime", "updatedTime").collect()))
    shown = Counter(map(tuple, profiling.preview_rows(spark, small_dir, n).collect()))
    assert shown <= rows and shown.total() == min(n, rows.total())


def test_timelines_equal_the_versions_of_one_patient(spark, small_dir):
    registry = Registry.for_session(spark, small_dir)
    codes = {r.id: r.code for r in registry.patients.collect()}
    versions = registry.stored_patient_versions.collect()
    most = Counter(codes[v.patient_id] for v in versions).most_common(2)
    for code, count in [*most, ("nobody's code", 0)]:
        timeline = temporal.patient_timeline(spark, small_dir, code)
        mine = sorted((v for v in versions if codes[v.patient_id] == code), key=lambda v: v.version_number)
        assert [tuple(r) for r in timeline.collect()] == [tuple(v[c] for c in timeline.columns) for v in mine] and len(mine) == count


def test_quarantine_holds_documents_without_a_code_of_their_own(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    latest = {}
    for row in read_table(spark, folder, "patient_master").select("_id", "code", "updatedTime", "updateSequence").collect():
        rank = (row.updatedTime, row.updateSequence is not None, row.updateSequence or 0)
        latest[row["_id"]] = max((rank, text(row.code)), latest.get(row["_id"], ((), None)), key=lambda one: one[0])
    holders = Counter(code for _, code in latest.values())
    want = {i: "missing_code" if code is None else "shared_code" for i, (_, code) in latest.items() if code is None or holders[code] > 1}
    rows = marts.patient_quarantine(spark, folder).select("_id", "reason").collect()
    assert want and dict(map(tuple, rows)) == want and len(rows) == len(want)


def test_each_broken_reference_of_a_transfer_is_found_and_stops_the_write(spark, small_dir):
    registry = Registry.for_session(spark, small_dir)
    parents = {"patients": registry.patients, "facilities": registry.facilities, "users": registry.users}
    known = {name: mart.select("id").first().id for name, mart in parents.items()}
    whole = {column: known[parent] for column, parent in marts.TRANSFER_FOREIGN_KEYS}
    rows = [{"id": "whole", **whole}, {"id": "empty"}, *({"id": column, **whole, column: "nobody"} for column in whole)]
    schema = marts.transfer_schema()
    transfers = spark.createDataFrame([tuple(row.get(f.name) for f in schema) for row in rows], schema)
    found = [tuple(r) for r in marts.transfer_foreign_key_failures(transfers, parents).collect()]
    assert len(whole) == 6 and sorted(found) == sorted((column, column, "nobody") for column in whole)
    path = job_dir(spark, "transfer_test")
    with pytest.raises(GateFailed):
        marts.publish_mart(transfers, path, "patient_transfers", parents=parents)
    assert marts.publish_mart(transfers.where("id IN ('whole', 'empty')"), path, "patient_transfers", parents=parents) == 2


def test_timeline_numbers_the_visits_of_its_patient_only(spark, small_dir, monkeypatch):
    shared = Registry.for_session(spark, small_dir)
    patient = shared.stored_patient_versions.groupBy("patient_id").count().orderBy(F.desc("count")).first().patient_id
    code = shared.patients.where(F.col("id") == patient).first().code
    scanned, scan = [], registry.ordered_scan
    monkeypatch.setattr(registry, "ordered_scan", lambda df, *args, **options: scanned.append(df) or scan(df, *args, **options))
    temporal.patient_timeline(spark, small_dir, code)
    assert [{r.code for r in df.select("code").distinct().collect()} for df in scanned] == [{code}]
