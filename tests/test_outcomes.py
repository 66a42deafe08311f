"""Survival and overlapping care against hand-worked tables and plain Python."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from recordflow.operators.intervals import overlap_join
from recordflow.plans import outcomes
from recordflow.plans.registry import Registry
from recordflow.sources.exports import read_table

DAY = dt.timedelta(days=1)


def test_survival_worked_out_by_hand(spark):
    """Six patients: events after 2, 5 and 5 days, three lost after 2, 4 and 9."""
    ends = [("cvd", 2, True), ("cvd", 2, False), ("cvd", 4, False), ("cvd", 5, True), ("cvd", 5, True), ("cvd", 9, False), ("other", 0, True)]
    rows = outcomes.survival_table(spark.createDataFrame(ends, "complication string, days long, event boolean")).collect()
    got = {(r.complication, r.days): (r.at_risk, r.events, r.censored, pytest.approx(r.survival)) for r in rows}
    assert got == {
        ("cvd", 2): (6, 1, 1, 5 / 6), ("cvd", 4): (4, 0, 1, 5 / 6), ("cvd", 5): (3, 2, 0, 5 / 18), ("cvd", 9): (1, 0, 1, 5 / 18),
        ("other", 0): (1, 1, 0, 0.0),
    }


def test_survival_of_all_patients_equals_a_plain_estimate(spark, mid_dir):
    flags = [f"has_{name}" for name in outcomes.COMPLICATIONS]
    versions = Registry.for_session(spark, mid_dir).stored_patient_versions.where("visit_date IS NOT NULL")
    patients = defaultdict(list)
    for row in versions.select("patient_id", "version_number", "visit_date", *flags).collect():
        patients[row.patient_id].append(row)
    want = {}
    for name, flag in zip(outcomes.COMPLICATIONS, flags):
        ends = []
        for rows in patients.values():
            rows.sort(key=lambda r: r.version_number)
            if not rows[0][flag]:
                event = next((r for r in rows if r[flag]), None)
                ends.append(((event or rows[-1]).visit_date - rows[0].visit_date, event is not None))
        ends = [(length // DAY, event) for length, event in ends]
        survival = 1.0
        for day in sorted({day for day, _ in ends}):
            risk, events = sum(d >= day for d, _ in ends), sum(d == day and e for d, e in ends)
            survival *= 1 - events / risk
            want[name, day] = (risk, events, sum(d == day and not e for d, e in ends), pytest.approx(survival))
    rows = outcomes.complication_free_survival(spark, mid_dir).collect()
    assert {(r.complication, r.days): (r.at_risk, r.events, r.censored, r.survival) for r in rows} == want and len(rows) == len(want)


def test_overlap_join_equals_comparing_all_pairs(spark):
    """Short and long intervals, some that only touch, with bins shorter and longer than them."""
    start = dt.datetime(2019, 12, 25)
    rows = [(n % 3, n, start + n * 7 % 50 * DAY, start + (n * 7 % 50 + n * 5 % 23) * DAY) for n in range(90)]
    table = spark.createDataFrame([*rows, (None, 1, start, start + DAY), (0, 99, start, None)], "key int, n int, start timestamp, end timestamp")
    want = {
        (a[1], b[1]): (max(a[2], b[2]), min(a[3], b[3]))
        for a in rows for b in rows if a[0] == b[0] and max(a[2], b[2]) < min(a[3], b[3])
    }
    for bin_days in (1, 10, 1000):
        found = overlap_join(table, table, ["key"], bin_days).select("left.n", F.col("right.n").alias("m"), "overlap_from", "overlap_to").collect()
        assert {(r.n, r.m): (r.overlap_from, r.overlap_to) for r in found} == want and len(found) == len(want)


@pytest.mark.parametrize("gap_days", [365, 40])
def test_overlapping_care_equals_a_plain_search(spark, mid_dir, gap_days):
    visits = defaultdict(set)
    for row in Registry.for_session(spark, mid_dir).stored_patient_versions.select("patient_id", "facility_id", "visit_date").collect():
        if row.visit_date and row.facility_id:
            visits[row.patient_id, row.facility_id].add(row.visit_date)
    periods = defaultdict(list)
    for (patient, facility), dates in visits.items():
        first = last = None
        for date in sorted(dates):
            if last is None or date - last > gap_days * DAY:
                if last is not None:
                    periods[patient].append((facility, first, last))
                first = date
            last = date
        periods[patient].append((facility, first, last))
    want = set()
    for patient, found in periods.items():
        for a, b in combinations(sorted(found), 2):
            start, end = max(a[1], b[1]), min(a[2], b[2])
            if a[0] != b[0] and start < end:
                want.add((patient, a[0], b[0], start, end, (end - start) // DAY))
    rows = [tuple(r) for r in outcomes.overlapping_facility_care(spark, mid_dir, gap_days).collect()]
    assert want and set(rows) == want and len(rows) == len(want)


def test_review_coverage_equals_counting_patients(spark, mid_dir):
    exported = {}
    for source, table in (("history", "patient_history"), ("followup", "patient_followups")):
        for row in read_table(spark, mid_dir, table).collect():
            exported[source, row["_id"]] = {item for item, cols in outcomes.REVIEW_ITEMS.items() if all(row[c] not in (None, "", "null") for c in cols)}
    patients, checked = defaultdict(set), defaultdict(set)
    for v in Registry.for_session(spark, mid_dir).stored_patient_versions.collect():
        if v.visit_date:
            patients[v.facility_id, v.visit_date.year].add(v.patient_id)
            for item in exported[v.source_type, v.source_id]:
                checked[v.facility_id, v.visit_date.year, item].add(v.patient_id)
    want = {(*at, item): (len(people), len(checked[(*at, item)])) for at, people in patients.items() for item in outcomes.REVIEW_ITEMS}
    rows = outcomes.annual_review_coverage(spark, mid_dir).collect()
    assert {(r.facility_id, r.year, r.review_item): (r.patients, r.checked) for r in rows} == want and len(rows) == len(want)
    assert all(r.share == r.checked / r.patients for r in rows)
