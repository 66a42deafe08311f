"""Comparing exports, instants, changed inputs and interrupted stream writes."""

from __future__ import annotations

import datetime as dt
import time

from recordflow.plans.profiling import DIFF_COLUMNS, table_diff
from recordflow.plans.registry import Registry
from recordflow.session import utc_instant

PATIENT = "code string, firstName string, lastName string, gender string, dob bigint, owner string, status int"


def _patients(spark, path, rows):
    data = [(code, first, *[None] * (len(DIFF_COLUMNS) - 1)) for code, first in rows]
    spark.createDataFrame(data, PATIENT).write.parquet(str(path))


def test_codes_repeated_on_one_side_are_left_out_of_both(spark, tmp_path):
    _patients(spark, tmp_path / "patient_master.parquet", [("A", "x"), ("A", "y"), ("B", "x"), ("C", "x"), (None, "x")])
    _patients(spark, tmp_path / "patient_latest.parquet", [("A", "x"), ("B", "y"), ("D", "x"), ("E", "x"), ("E", "x")])
    got = {(r.code, r.change) for r in table_diff(spark, str(tmp_path)).collect()}
    assert got == {("B", "changed"), ("C", "removed"), ("D", "added")}


def test_instants_do_not_depend_on_the_machines_time_zone(spark, monkeypatch):
    monkeypatch.setenv("TZ", "Asia/Colombo")
    time.tzset()
    try:
        shown = spark.range(1).select(utc_instant(dt.datetime(2026, 8, 1)).cast("string")).first()[0]
    finally:
        monkeypatch.undo()
        time.tzset()
    assert shown == "2026-08-01 00:00:00"


def test_changed_input_files_give_a_new_registry(spark, tmp_path):
    _patients(spark, tmp_path / "patient_master.parquet", [("A", "x")])
    first = Registry.for_session(spark, str(tmp_path))
    assert Registry.for_session(spark, str(tmp_path)) is first
    _patients(spark, tmp_path / "patient_latest.parquet", [("A", "x")])
    assert Registry.for_session(spark, str(tmp_path)) is not first
