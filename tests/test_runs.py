"""Whole-run promises: idempotent merges, de-duplication and refreshes."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from recordflow.plans import profiling, refresh
from recordflow.plans.registry import Registry
from recordflow.plans.temporal import merge_increment
from recordflow.sources.publish import read_latest, rows_equal

CUTOFF = 1_704_067_200_000


def test_applying_an_increment_twice_changes_nothing(spark, mid_dir):
    r = Registry(spark, mid_dir)
    hist, fol = r.table("patient_history"), r.table("patient_followups")
    inc_h, inc_f = hist.where(F.col("updatedTime") > CUTOFF), fol.where(F.col("updatedTime") > CUTOFF)
    existing = r.versions_from(r.visits(hist.where(F.col("updatedTime") <= CUTOFF), fol.where(F.col("updatedTime") <= CUTOFF)))
    once = merge_increment(r, existing, inc_h, inc_f, hist, fol)
    twice = merge_increment(r, once, inc_h, inc_f, hist, fol)
    assert rows_equal(once, twice)
    assert rows_equal(once, r.patient_versions)


def test_deduplicating_its_own_output_removes_nothing(spark, small_dir):
    first = tempfile.mkdtemp(prefix="dedup-")
    report = {r.table_name: r for r in profiling.deduplicate_exports(spark, small_dir, first).collect()}
    assert all(r.rows_in - r.rows_out == r.removed for r in report.values())
    again = profiling.deduplicate_exports(spark, first, tempfile.mkdtemp(prefix="dedup-"))
    assert all(r.removed == 0 for r in again.collect())


def test_refresh_is_repeatable_and_blocks_failing_marts(spark, small_dir):
    out = tempfile.mkdtemp(prefix="refresh-")
    first = {r.mart: (r.rows, r.status) for r in refresh.refresh_registry_marts(spark, small_dir, out_dir=out).collect()}
    snapshot = {m: read_latest(spark, os.path.join(out, "marts", m)).collect() for m, (_, s) in first.items() if s == "written"}
    second = {r.mart: (r.rows, r.status) for r in refresh.refresh_registry_marts(spark, small_dir, out_dir=out).collect()}
    assert first == second
    assert set(first) == {"facilities", "users", "user_facilities", "patients", "patient_versions", "patient_transfers",
                          "lookup_units", "lookup_test_types"}
    for mart, rows in snapshot.items():
        again = read_latest(spark, os.path.join(out, "marts", mart)).collect()
        assert sorted(map(tuple, rows), key=repr) == sorted(map(tuple, again), key=repr)
    assert first["facilities"][1] == "written"
