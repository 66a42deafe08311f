"""History maintenance jobs against brute-force versions computed in plain Python."""

from __future__ import annotations

import os

from recordflow.plans.registry import Registry
from recordflow.plans.temporal import TRACKED_COLUMNS, compact_versions


def test_compact_versions_matches_brute_force(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    versions = Registry(spark, folder).patient_versions
    rows = versions.select("patient_id", "version_number", "valid_from", "source_type", "source_id", *TRACKED_COLUMNS).collect()
    by_patient: dict[str, list] = {}
    for r in rows:
        by_patient.setdefault(r.patient_id, []).append(r)
    expected = set()
    for pid, vs in by_patient.items():
        vs.sort(key=lambda r: r.version_number)
        runs = []
        for i, r in enumerate(vs):
            if i == 0 or any(getattr(r, c) != getattr(vs[i - 1], c) for c in TRACKED_COLUMNS):
                runs.append([r, 1])
            else:
                runs[-1][1] += 1
        for n, (first, count) in enumerate(runs, start=1):
            valid_to = runs[n][0].valid_from if n < len(runs) else None
            expected.add((pid, f"{first.source_type}:{first.source_id}", n, first.valid_from, valid_to, valid_to is None, count))
    got = {tuple(r) for r in compact_versions(versions).collect()}
    assert got == expected


def test_compact_collapses_repeated_state(spark):
    from tests.registry_fixture import golden_tables, write_tables

    tables = golden_tables()
    # Two more visits of P1 with nothing recorded: same state as the visit before them.
    tables["patient_history"] += [
        {"_id": "h6", "code": "P1", "createdTime": 5000, "owner": "OLD2", "updatedBy": "ann", "updatedTime": 20},
        {"_id": "h7", "code": "P1", "createdTime": 6000, "owner": "OLD2", "updatedBy": "ann", "updatedTime": 20},
    ]
    r = Registry(spark, write_tables(spark, tables))
    runs = sorted((row.first_source_id, row.merged_count) for row in compact_versions(r.patient_versions).collect())
    assert ("history:h2", 4) in runs
