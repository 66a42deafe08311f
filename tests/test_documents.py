"""Document states, merged persons and orphan visits against plain Python."""

from __future__ import annotations

import datetime as dt
import os
import random
import re
import tempfile
from collections import defaultdict

import pytest

from recordflow.plans import documents, profiling
from recordflow.plans.registry import Registry
from recordflow.sources.exports import read_table
from tests.registry_fixture import golden_tables, write_tables


def utc(ms):
    return None if ms is None else dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)


def plain_states(rows, columns):
    by_document = defaultdict(dict)
    for row in rows:
        by_document[row["_id"]][row["updatedTime"]] = row
    out = {}
    for document, states in by_document.items():
        times = sorted(states)
        for at, time in enumerate(times):
            old = states[times[at - 1]] if at else None
            changed = [c for c in columns if c not in ("_id", "updatedTime") and old is not None and old[c] != states[time][c]]
            after = times[at + 1] if at + 1 < len(times) else None
            out[document, utc(time)] = (utc(after), after is None, changed)
    return out


def found_states(df):
    rows = df.collect()
    out = {(r.document_id, r.valid_from): (r.valid_to, r.is_current, r.changed_columns) for r in rows}
    assert len(out) == len(rows)
    return out


@pytest.mark.parametrize("quantile", [None, 0.3, 1.0])
def test_document_states_are_the_same_for_every_cutoff(spark, mid_dir, quantile):
    master = read_table(spark, mid_dir, "patient_master")
    cutoff = -1 if quantile is None else int(master.approxQuantile("updatedTime", [quantile], 0.0)[0])
    want = plain_states(master.collect(), master.columns)
    assert len(want) > master.select("_id").distinct().count()
    assert found_states(documents.snapshot_patient_documents(spark, mid_dir, cutoff)) == want


def test_exports_applied_again_or_late(spark):
    """One document in four states that arrive out of order; another that later exports leave out."""
    schema = "_id string, updatedTime long, name string, weight double"
    rows = [("a", 10, "Ann", 1.0), ("a", 20, "Ann", None), ("a", 30, "Anna", None), ("a", 40, None, 2.0), ("b", 5, "Bo", None)]
    exports = [spark.createDataFrame([rows[i] for i in picked], schema) for picked in ([1, 4], [3, 3], [0, 1], [2])]
    states = documents.document_states(spark, tempfile.mkdtemp(), exports[0].schema)
    # Each new state, and the stored ones beside it that change.
    assert [documents.apply_export(states, export) for export in exports] == [2, 2, 2, 2]
    assert [documents.apply_export(states, export) for export in exports] == [0, 0, 0, 0]
    got = {(r["_id"], r.updatedTime): (r.name, r.weight, r.next_updated_time, r.is_current, r.changed_columns) for r in states.read().collect()}
    assert got == {
        ("a", 10): ("Ann", 1.0, 20, False, []), ("a", 20): ("Ann", None, 30, False, ["weight"]),
        ("a", 30): ("Anna", None, 40, False, ["name"]), ("a", 40): (None, 2.0, None, True, ["name", "weight"]),
        ("b", 5): ("Bo", None, None, True, []),
    }


def test_persons_keep_the_newest_known_value_of_each_field(spark):
    """Made-up documents of a few persons, with gaps, disagreements and equal times."""
    pick = random.Random(8)
    value = lambda *values: pick.choice([None, "", "null", *values])
    tables = golden_tables()
    tables["patient_master"] = [
        {"_id": f"d{n:02}", "code": value(f"P{n}", f"p{n}"), "nic": value(f"{n // 7}v", f"{n // 7} V"), "contactNumber": value(f"07{n // 5}"),
         "firstName": value("Ann", "ann", "Bo"), "lastName": value("Lee"), "gender": value("f", "m"), "dob": pick.choice([None, 0, -5]),
         "email": value("a@b.c"), "address": value("x", "y "), "owner": value("OLD1"), "updatedTime": pick.randrange(4), "updateSequence": repeat}
        for n in range(60) for repeat in range(pick.choice([1, 1, 2]))
    ]
    folder = write_tables(spark, tables)
    clusters = {r.patient_doc_id: r.cluster_id for r in profiling.patient_identity_clusters(spark, folder).collect()}
    persons = defaultdict(list)
    for row in Registry.for_session(spark, folder).patient_documents.collect():
        persons[clusters[row["_id"]]].append(row)
    got = {r.person_id: r for r in documents.merge_duplicate_patients(spark, folder).collect()}
    assert set(got) == set(persons) and max(map(len, persons.values())) > 3
    for person, docs in persons.items():
        newest = sorted(docs, key=lambda row: (-row.updatedTime, row["_id"]))
        values = {f: [row[f] for row in newest if row[f] is not None] for f in documents.PERSON_FIELDS}
        row = got[person]
        assert {f: row[f] for f in values} == {f: held[0] if held else None for f, held in values.items()}
        assert row.conflicts == [f for f, held in values.items() if len(set(held)) > 1]
        assert row.document_ids == sorted(r["_id"] for r in docs) and row.codes == sorted({r.code for r in docs if r.code is not None})


def test_orphan_visits_with_no_one_and_several_candidates(spark):
    tables = golden_tables()
    tables["patient_master"] = [
        {"_id": "p1", "code": "NS1", "nic": "12-3 v", "updatedTime": 1}, {"_id": "p2", "code": "ns1 ", "nic": "999", "updatedTime": 1},
        {"_id": "p3", "code": "NS3", "nic": "9 99", "updatedTime": 1}, {"_id": "p4", "code": "NS4", "nic": "--", "updatedTime": 1},
        {"_id": "p5", "code": "NS5", "nic": None, "updatedTime": 1},
    ]
    visits = {
        "exact": ("NS1", "123V"), "two": (" Ns1", "123V"), "one": ("ns3 ", "123V"), "by nic": ("unknown", "123v"), "two nics": (None, "999"),
        "none": ("unknown", "000"), "dashes": ("unknown", "--"), "no code": ("null", None),
    }
    folder = write_tables(spark, tables | {"patient_history": [], "patient_followups": [{"_id": "f", "code": "NS5 ", "updatedTime": 1}] * 2})
    feed = spark.read.parquet(os.path.join(folder, "patient_history.parquet")).schema.add("nic", "string")
    history = [{"_id": name, "code": code, "nic": nic, "updatedTime": 1} for name, (code, nic) in visits.items()]
    spark.createDataFrame([tuple(row.get(f.name) for f in feed) for row in history * 2], feed).write.mode("overwrite").parquet(
        os.path.join(folder, "patient_history.parquet")
    )
    patients = {r.id: r.mongodb_patient_id for r in Registry(spark, folder).patients.collect()}
    rows = documents.match_orphan_visits(spark, folder).collect()
    got = {r.source_id: (r.source_type, r.code, r.matched_by, r.candidates, patients.get(r.patient_id)) for r in rows}
    assert len(rows) == len(got)
    assert got == {
        "two": ("history", " Ns1", "code", 2, None), "one": ("history", "ns3 ", "code", 1, "p3"),
        "by nic": ("history", "unknown", "nic", 1, "p1"), "two nics": ("history", None, "nic", 2, None),
        "none": ("history", "unknown", None, 0, None), "dashes": ("history", "unknown", None, 0, None),
        "no code": ("history", None, None, 0, None), "f": ("followup", "NS5 ", "code", 1, "p5"),
    }


def test_orphan_visits_equal_a_plain_search(spark, mid_dir):
    clean = lambda nic: re.sub("[^A-Za-z0-9]", "", nic or "").upper() or None
    text = lambda value: None if value in (None, "", "null") else value
    patients = Registry.for_session(spark, mid_dir).patients.select("id", "code", "nic").collect()
    codes, by_code, by_nic = {p.code for p in patients}, defaultdict(list), defaultdict(list)
    for p in patients:
        by_code[p.code.strip(" ").lower()].append(p.id)
        by_nic[clean(p.nic)].append(p.id)
    want = {}
    for source, table in (("history", "patient_history"), ("followup", "patient_followups")):
        df = read_table(spark, mid_dir, table)
        for row in df.select("_id", "code", *(["nic"] if source == "history" else [])).collect():
            code, nic = text(row.code), clean(text(row.nic)) if source == "history" else None
            if code in codes:
                continue
            same_code = by_code[code.strip(" ").lower()] if code else []
            found = same_code or (by_nic[nic] if nic else [])
            rule = "code" if same_code else "nic" if found else None
            want[source, row["_id"]] = (code, rule, len(found), found[0] if len(found) == 1 else None)
    rows = documents.match_orphan_visits(spark, mid_dir).collect()
    assert {(r.source_type, r.source_id): (r.code, r.matched_by, r.candidates, r.patient_id) for r in rows} == want and len(rows) == len(want)
