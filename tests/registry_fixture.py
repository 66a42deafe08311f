"""Small registry exports built by the tests: the hand-worked golden case and a few odd rows.

All names, codes and ids here are made up for the tests.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession
from pyspark.sql import types as T

_S, _L, _I, _D, _B = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType()

VISIT_FIELDS = [
    ("_id", _S), ("code", _S), ("createdTime", _L), ("updatedTime", _L), ("updatedBy", _S), ("owner", _S),
    ("diagnosis", _S), ("educationLevel", _S), ("specialNotes", _S), ("baselineIncomplete", _B),
    ("hbalcValuePercent", _D), ("hba1cDate", _L), ("weight", _D), ("height", _D), ("systolicBP", _I),
    ("diastolicBP", _I), ("retinopathy", _I), ("neuropathy", _I), ("nephropathy", _I),
    ("insulinRegimen", _I), ("currentDmTreatment", _I),
    *[(f"macrovascularComplications_{i}", _S) for i in range(5)],
    *[(f"missingFields_{i}", _S) for i in range(3)],
    ("updateSequence", _L),
]

TABLE_FIELDS = {
    "org_crosswalk": [
        ("old_organization_id", _S), ("old_organization_code", _S), ("new_facility_id", _I),
        ("new_facility_code", _S), ("new_facility_name", _S), ("migration_notes", _S),
    ],
    "staff_roles": [
        ("_id", _S), ("name", _S), *[(f"privileges_{i}", _S) for i in range(4)], ("updatedTime", _L),
        ("updatedBy", _S), ("updatedFrom", _S), ("updatedCause", _S), ("updateSequence", _L),
    ],
    "staff_users": [
        ("_id", _S), ("username", _S), ("password", _S), ("firstName", _S), ("lastName", _S), ("role", _S),
        ("updatedTime", _L), ("updatedBy", _S), ("updatedFrom", _S), ("updatedCause", _S), ("updateSequence", _L),
    ],
    "patient_master": [
        ("_id", _S), ("code", _S), ("nic", _S), ("firstName", _S), ("lastName", _S), ("gender", _S), ("dob", _L),
        ("contactNumber", _S), ("email", _S), ("address", _S), ("owner", _S), ("status", _I),
        ("deceasedDate", _L), ("specialNotes", _S), ("updatedTime", _L), ("updateSequence", _L),
        ("createdTime", _L), *[(f"missingFields_{i}", _S) for i in range(3)],
    ],
    "patient_history": VISIT_FIELDS,
    "patient_followups": [f for f in VISIT_FIELDS if f[0] != "owner" and not f[0].startswith("macrovascularComplications_")]
    + [("macrovascularComplications_0", _S), ("macrovascularComplications_1", _S)],
    "patient_latest": [
        ("_id", _S), ("code", _S), ("owner", _S), ("firstName", _S), ("lastName", _S), ("gender", _S), ("dob", _L),
        ("status", _I), ("updatedTime", _L), ("weight", _D), ("height", _D), ("hbalcValuePercent", _D),
        ("createdTime", _L), *[(f"missingFields_{i}", _S) for i in range(3)],
    ],
    "measure_units": [("id", _I), ("code", _S), ("name", _S), ("symbol", _S)],
    "lab_test_types": [("id", _I), ("code", _S), ("name", _S)],
}


def write_tables(spark: SparkSession, tables: dict[str, list[dict]], folder: str | None = None) -> str:
    """Write each table (rows as dicts; missing columns are NULL) as Parquet under a new folder."""
    folder = folder or tempfile.mkdtemp(prefix="registry-")
    for name, fields in TABLE_FIELDS.items():
        schema = T.StructType([T.StructField(n, t) for n, t in fields])
        rows = [tuple(r.get(n) for n, _ in fields) for r in tables.get(name, [])]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def golden_tables() -> dict[str, list[dict]]:
    """The hand-worked case: two crosswalk rows, four users, three patients, five history visits,
    two follow-ups and one latest-state document."""
    return {
        "org_crosswalk": [
            {"old_organization_id": "oid1", "old_organization_code": "OLD1", "new_facility_id": 1, "new_facility_code": "F-A", "new_facility_name": "Facility A"},
            {"old_organization_id": "oid2", "old_organization_code": "OLD2", "new_facility_id": 2, "new_facility_code": "F-B", "new_facility_name": "Facility B"},
        ],
        "staff_roles": [
            {"_id": "r1", "name": "Doctor", "updatedTime": 1},
            {"_id": "r2", "name": "Facility Admin", "updatedTime": 1},
        ],
        "staff_users": [
            {"_id": "u1", "username": "ann", "password": "x", "role": "r1", "updatedTime": 5},
            {"_id": "u2", "username": "bob", "password": "x", "role": "r2", "updatedTime": 5},
            {"_id": "u3", "username": "cy", "password": "x", "role": "head_nurse", "updatedTime": 5},
            {"_id": "u4", "username": "di", "password": "x", "role": None, "updatedTime": 5},
        ],
        "patient_master": [
            {"_id": "p1", "code": "P1", "owner": "OLD1", "firstName": "Ada", "status": 1, "updatedTime": 10},
            {"_id": "p2", "code": "P2", "owner": "ZZ9", "firstName": None, "status": None, "updatedTime": 10},
            {"_id": "p3", "code": "P3", "owner": "ann", "firstName": None, "status": 0, "updatedTime": 10},
        ],
        "patient_history": [
            {"_id": "h1", "code": "P1", "createdTime": 1000, "owner": "OLD1", "updatedBy": "ann", "updatedTime": 20},
            {"_id": "h2", "code": "P1", "createdTime": 3000, "owner": "OLD2", "updatedBy": "ann", "updatedTime": 20},
            {"_id": "h3", "code": "P1", "createdTime": 4000, "owner": "OLD2", "updatedBy": "ann", "updatedTime": 20},
            {"_id": "h4", "code": "P2", "createdTime": 1000, "owner": "ZZ9", "updatedBy": "bob", "updatedTime": 20},
            {"_id": "h5", "code": "P9", "createdTime": 1000, "owner": "OLD1", "updatedBy": "ghost", "updatedTime": 20},
        ],
        "patient_followups": [
            {"_id": "f1", "code": "P1", "createdTime": 2000, "updatedTime": 20},
            {"_id": "f2", "code": "P2", "createdTime": None, "updatedTime": 20},
        ],
        "patient_latest": [
            {"_id": "l1", "code": "P2", "owner": "AA0", "updatedTime": 30},
        ],
        "measure_units": [{"id": 1, "code": "kg", "name": "kilogram", "symbol": "kg"}],
        "lab_test_types": [{"id": 1, "code": "hba1c", "name": "HbA1c"}],
    }
