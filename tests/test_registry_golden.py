"""The registry marts on a hand-worked case whose results were derived by reading the rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from recordflow.plans import registry
from recordflow.plans.registry import Registry
from tests.registry_fixture import golden_tables, write_tables


@pytest.fixture(scope="module")
def golden(spark):
    return Registry(spark, write_tables(spark, golden_tables()))


def _facility_code(golden):
    return {r.id: r.code for r in golden.facilities.collect()}


def test_facilities(golden):
    rows = {r.code: r for r in golden.facilities.collect()}
    assert set(rows) == {"F-A", "F-B", "AA0", "ZZ9"}
    assert rows["AA0"].legacy_facility_id == "UNMAPPED_1"
    assert rows["ZZ9"].legacy_facility_id == "UNMAPPED_2"
    assert rows["ZZ9"].name == "UNMAPPED: ZZ9" and rows["ZZ9"].is_unmapped
    assert rows["F-A"].legacy_facility_id == "1" and not rows["F-A"].is_unmapped
    assert all(r.type == "hospital" and r.country == "Sri Lanka" for r in rows.values())
    assert len({r.id for r in rows.values()}) == 4


def test_users(golden):
    codes = _facility_code(golden)
    users = {r.username: r for r in golden.users.collect()}
    assert (users["ann"].role_id, codes[users["ann"].primary_facility_id]) == (4, "F-B")
    assert (users["bob"].role_id, codes[users["bob"].primary_facility_id]) == (2, "ZZ9")
    assert (users["cy"].role_id, users["cy"].primary_facility_id) == (5, None)
    assert (users["di"].role_id, users["di"].primary_facility_id) == (7, None)
    assert users["ann"].first_name == "ann" and users["ann"].last_name == "User"


def test_distinct_votes_tie_goes_to_smaller_code(golden):
    votes = {r.username: r.facility_code for r in golden.facility_votes(distinct_owners=True).collect()}
    assert votes["ann"] == "F-A"


def test_user_facilities(golden):
    users = {r.id: r.username for r in golden.users.collect()}
    rows = {users[r.user_id]: (r.can_view_all_patients, r.can_transfer_patients) for r in golden.user_facilities.collect()}
    assert rows == {"ann": (False, True), "bob": (True, True)}


def test_patients(golden):
    codes = _facility_code(golden)
    users = {r.id: r.username for r in golden.users.collect()}
    p = {r.code: r for r in golden.patients.collect()}
    assert codes[p["P1"].current_facility_id] == "F-A"
    assert codes[p["P2"].current_facility_id] == "ZZ9"
    assert p["P2"].is_active and p["P2"].first_name == "Unknown" and p["P2"].last_name == "Patient"
    assert codes[p["P3"].current_facility_id] == "F-A"
    assert not p["P3"].is_active
    assert users[p["P3"].owner_user_id] == "ann" and p["P3"].first_name == "ann"


def test_versions(golden):
    codes = _facility_code(golden)
    pcode = {r.id: r.code for r in golden.patients.collect()}
    rows = sorted(
        (pcode[r.patient_id], r.version_number, r.source_id,
         r.valid_from and int(r.valid_from.timestamp() * 1000), r.valid_to and int(r.valid_to.timestamp() * 1000),
         r.is_current, codes[r.facility_id])
        for r in golden.patient_versions.collect()
    )
    assert rows == [
        ("P1", 1, "h1", 1000, 2000, False, "F-A"),
        ("P1", 2, "f1", 2000, 3000, False, "F-A"),
        ("P1", 3, "h2", 3000, 4000, False, "F-B"),
        ("P1", 4, "h3", 4000, None, True, "F-B"),
        ("P2", 1, "h4", 1000, None, True, "ZZ9"),
        ("P2", 2, "f2", None, None, True, "ZZ9"),
    ]


def test_fanout_versions(golden):
    v = golden.patient_versions_fanout
    assert v.count() == 10
    per = {(r.source_id, r.n) for r in v.groupBy("source_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert ("h1", 2) in per and ("f1", 2) in per and ("h4", 1) in per
    numbers = [r.version_number for r in v.where(F.col("source_id").isin("h1", "f1", "h2", "h3")).orderBy("version_number").collect()]
    assert numbers == list(range(1, 9))


def test_fanout_numbers_each_visit_once_and_not_once_per_facility(spark, golden, monkeypatch):
    """Copies follow from their visit's number, also where a patient's visits are copied in blocks."""
    scanned = []
    scan = registry.ordered_scan
    monkeypatch.setattr(registry, "ordered_scan", lambda df, *args, **options: scanned.append(df.count()) or scan(df, *args, **options))
    monkeypatch.setattr(registry, "VISITS_PER_BLOCK", 2)
    again = Registry(spark, golden.data_dir)
    again.facilities
    scanned.clear()
    codes = _facility_code(golden)
    rows = [(r.version_number, r.source_id, codes[r.facility_id], r.valid_to and int(r.valid_to.timestamp() * 1000)) for r in again.patient_versions_fanout.collect()]
    assert scanned[-1] == again.visits().count()
    assert sorted(row for row in rows if row[1] in ("h1", "f1", "h2", "h3")) == [
        (1, "h1", "F-A", 1000), (2, "h1", "F-B", 2000), (3, "f1", "F-A", 2000), (4, "f1", "F-B", 3000),
        (5, "h2", "F-A", 3000), (6, "h2", "F-B", 4000), (7, "h3", "F-A", 4000), (8, "h3", "F-B", None),
    ]


def test_version_ids_are_deterministic(spark, golden):
    again = Registry(spark, golden.data_dir)
    a = {r.source_id: r.id for r in golden.patient_versions.collect()}
    b = {r.source_id: r.id for r in again.patient_versions.collect()}
    assert a == b and len(set(a.values())) == len(a)


def test_versions_join_their_patients(golden):
    ids = {r.id for r in golden.patients.collect()}
    assert all(r.patient_id in ids for r in golden.patient_versions.collect())
