"""Stored tables that are searched by several columns, and reports that are brought up to date by delivery."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from recordflow.operators.layout import files_per_search
from recordflow.plans import deliveries, temporal
from recordflow.plans.profiling import PATIENT_EXPORTS
from recordflow.plans.registry import Registry
from recordflow.session import job_dir
from recordflow.sources.exports import read_table


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_searches_by_any_column_skip_most_files(spark, mid_dir):
    versions = Registry.for_session(spark, mid_dir).stored_patient_versions
    path = job_dir(spark, "layout_test")
    report = {r.column_name: r for r in temporal.layout_versions_for_search(spark, mid_dir, path).collect()}
    table = spark.read.parquet(path)
    assert _same(table, versions)
    files = [row.asDict() for row in table.groupBy(F.input_file_name().alias("file")).agg(
        F.count("*").alias("rows"), *[f(c).alias(f"{f.__name__}_{c}") for c in temporal.SEARCH_COLUMNS for f in (F.min, F.max)]
    ).collect()]
    assert len(files) >= 64 and max(file["rows"] for file in files) <= versions.count() / 10
    for column in temporal.SEARCH_COLUMNS:
        values = [r[0] for r in versions.select(column).where(F.col(column).isNotNull()).distinct().collect()]
        bounds = [(f[f"min_{column}"], f[f"max_{column}"]) for f in files if f[f"min_{column}"] is not None]
        read = sum(sum(low <= value <= high for low, high in bounds) for value in values) / len(values)
        row = report[column]
        assert (row.distinct_values, row.files, row.files_read) == (len(values), len(files), pytest.approx(read))
        assert len(values) < 10 or read <= len(files) / 2


def test_files_without_any_value_are_not_read(spark):
    path = tempfile.mkdtemp() + "/table"
    for rows in ([(1, None), (2, None)], [(2, "b"), (3, "a")]):
        spark.createDataFrame(rows, "n int, word string").coalesce(1).write.mode("append").parquet(path)
    found = {r.column_name: tuple(r)[1:] for r in files_per_search(spark.read.parquet(path), ["n", "word"]).collect()}
    assert found == {"n": (3, 2, 4 / 3), "word": (2, 2, 1.0)}


def plain_report(spark, folder):
    want = {}
    for table in PATIENT_EXPORTS:
        rows = read_table(spark, folder, table).select("_id", "code", "createdTime", "updatedTime").collect()
        month = lambda row: (dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=row.updatedTime)).date().replace(day=1)
        first = {}
        for row in rows:
            first[row["_id"]] = min(first.get(row["_id"], month(row)), month(row))
        new = Counter(first.values())
        for at in {month(row) for row in rows}:
            here = [row for row in rows if month(row) == at]
            no_code, no_time = sum(row.code in (None, "", "null") for row in here), sum(row.createdTime is None for row in here)
            want[table, at] = (len(here), new[at], no_code, no_time)
    return want


def _report(df):
    rows = df.collect()
    out = {(r.table_name, r.month): (r.rows, r.new_documents, r.missing_code, r.missing_time) for r in rows}
    assert len(out) == len(rows)
    return out


def test_report_by_arrival_is_the_same_for_every_cutoff(spark, small_dir):
    want = plain_report(spark, small_dir)
    for cutoff in (-1, 1_600_000_000_000):
        assert _report(deliveries.export_quality_by_arrival(spark, small_dir, cutoff)) == want


def test_deliveries_in_any_order_and_counted_again(spark, small_dir):
    """Each of three deliveries is given on its own: no call sees the rows of another."""
    report = deliveries.ArrivalReport(spark, tempfile.mkdtemp())
    exports = {name: read_table(spark, small_dir, name) for name in PATIENT_EXPORTS}
    for part in (2, 0, 1, 0):
        report.add(f"part {part}", {name: df.where(F.pmod(F.hash("updatedTime", "createdTime"), F.lit(3)) == part) for name, df in exports.items()})
    assert _report(report.read()) == plain_report(spark, small_dir)
