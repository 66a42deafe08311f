"""Approximate summaries stay within their stated error of exact values computed by DuckDB."""

from __future__ import annotations

import os

from recordflow.plans import profiling
from tests.oracle import duck_rows


def _folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_distinct_patients_within_five_percent(spark, data_root):
    folder = _folder(data_root)
    _, exact = duck_rows(folder, "SELECT owner, count(DISTINCT code) FROM patient_history GROUP BY owner")
    exact = dict(exact)
    got = {r.owner: r.patients_estimate for r in profiling.approx_distinct_patients_by_facility(spark, folder).collect()}
    assert set(got) == set(exact)
    for owner, n in exact.items():
        assert (got[owner] == 0) if n == 0 else abs(got[owner] - n) <= 0.05 * n


def test_quantiles_within_one_percent_of_rank(spark, data_root):
    folder = _folder(data_root)
    _, rows = duck_rows(folder, "SELECT owner, list(hbalcValuePercent ORDER BY hbalcValuePercent) FROM patient_history "
                                "WHERE hbalcValuePercent IS NOT NULL GROUP BY owner")
    values = dict(rows)
    for r in profiling.approx_hba1c_quantiles_by_facility(spark, folder).collect():
        vals = values[r.owner]
        n = len(vals)
        assert r.n == n
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i for i, v in enumerate(vals, start=1) if v == got]
            assert ranks and min(abs(k - q * n) for k in ranks) <= max(1, 0.01 * n) + 1


def test_top_updaters_report_every_heavy_user(spark, data_root):
    folder = _folder(data_root)
    _, rows = duck_rows(folder, "SELECT updatedBy, count(*) FROM (SELECT updatedBy FROM patient_history UNION ALL "
                                "SELECT updatedBy FROM patient_followups) WHERE updatedBy IS NOT NULL GROUP BY 1")
    exact = dict(rows)
    total = sum(exact.values())
    got = {r.updated_by: r.records_estimate for r in profiling.approx_top_updaters(spark, folder).collect()}
    assert all(u in got for u, n in exact.items() if n >= 0.01 * total)
    assert all(exact[u] >= 0.009 * total for u in got)
    assert all(abs(got[u] - exact[u]) <= 0.001 * total for u in got)
