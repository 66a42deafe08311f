"""The registry marts against their plain-SQL statement, on the sf0.01 tables and the odd tables."""

from __future__ import annotations

import os

import pytest

from recordflow.plans import registry_sql as S
from recordflow.plans.registry import Registry
from tests.oracle import assert_same_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark, data_root):
    folder = os.path.join(data_root, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"{request.param} is not available")
    return folder, Registry(spark, folder)


def test_facilities(case):
    folder, r = case
    assert assert_same_rows(r.facilities, folder, S.FACILITIES_SQL) > 0


def test_users(case):
    folder, r = case
    assert assert_same_rows(r.users, folder, S.USERS_SQL) > 0


def test_patients(case):
    folder, r = case
    assert assert_same_rows(r.patients, folder, S.PATIENTS_SQL) > 0


def test_patient_versions(case):
    folder, r = case
    assert assert_same_rows(r.patient_versions, folder, S.PATIENT_VERSIONS_SQL) > 0


def test_versions_over_many_pieces(spark, data_root):
    """With small pieces the placeholder patient spans many of them."""
    folder = os.path.join(data_root, "sf0.01")
    r = Registry(spark, folder, rows_per_piece=400)
    assert assert_same_rows(r.patient_versions, folder, S.PATIENT_VERSIONS_SQL) > 0
