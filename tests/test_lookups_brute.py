"""Matching and point-in-time jobs against brute-force versions in plain Python."""

from __future__ import annotations

import datetime as dt
import os
import re

from recordflow.plans import profiling, temporal
from recordflow.plans.registry import Registry


def test_identity_clusters_match_union_find(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs = Registry(spark, folder).patient_documents.select("_id", "nic", "contactNumber").collect()
    parent = {d._id: d._id for d in docs}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owners = {}
    for d in docs:
        nic = d.nic
        clean = re.sub(r"[^A-Za-z0-9]", "", nic).upper() if nic is not None and nic.strip(" ") else None
        for attr in ((f"nic:{clean}" if clean else None), (f"phone:{d.contactNumber}" if d.contactNumber is not None else None)):
            if attr is None:
                continue
            if attr in owners:
                a, b = find(owners[attr]), find(d._id)
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                owners[attr] = d._id
    members = {}
    for d in docs:
        members.setdefault(find(d._id), []).append(d._id)
    expected = {m: (min(ms), len(ms)) for ms in members.values() for m in ms}
    got = {r.patient_doc_id: (r.cluster_id, r.cluster_size) for r in profiling.patient_identity_clusters(spark, folder).collect()}
    assert got == expected


def test_snapshot_at_matches_brute_force(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    t = dt.datetime(2020, 1, 1)
    versions = Registry(spark, folder).patient_versions.select("patient_id", "version_number", "valid_from", "valid_to").collect()
    expected = {(v.patient_id, v.version_number) for v in versions
                if v.valid_from is not None and v.valid_from <= t and (v.valid_to is None or t < v.valid_to)}
    got = {(r.patient_id, r.version_number) for r in temporal.snapshot_at(spark, folder, t).collect()}
    assert got == expected


def test_name_lookup_ignores_case(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    patients = Registry(spark, folder).patients.select("id", "first_name", "last_name").collect()
    probes = [("ADA", "LOVELACE")] + [(p.first_name.upper(), p.last_name.swapcase()) for p in patients[:25]
                                       if p.first_name and p.last_name]
    got = {(r.probe_first, r.probe_last, r.patient_id) for r in temporal.name_lookup(spark, folder, probes).collect()}
    expected = {(f, l, p.id) for f, l in set(probes) for p in patients
                if p.first_name is not None and p.last_name is not None
                and p.first_name.lower() == f.lower() and p.last_name.lower() == l.lower()}
    assert got == expected and got
