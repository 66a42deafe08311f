"""Laboratory results: values worked out by hand, and the whole table against SQL."""

from __future__ import annotations

import datetime as dt

import pytest

from recordflow.plans import labs
from tests.oracle import assert_same_rows

# A made-up set of units: two of the same symbol with different bases, and a default that is no base unit.
UNITS = [
    (1, "mg/dL", None, 1.0), (2, "mmol/L", 1, 18.0), (3, "%", None, 1.0), (4, "mmol/mol", 3, 0.1),
    (5, "umol/L", 6, 0.0125), (6, "mg/dL", None, 1.0), (7, "mg/g", None, 1.0), (8, "mg/mmol", 7, 8.0), (9, "mg/g", 7, 5.0),
]
TESTS = [
    (1, "T_HBA1C", 3, 4.0, 5.5), (2, "T_CREAT", 5, 45.0, 110.0), (3, "T_UACR", 7, None, 30.0), (4, "T_CPEP", None, 0.5, 2.0),
    (9, "T_HBA1C", 4, 0.0, 0.0),
]


def test_values_worked_out_by_hand(spark):
    fields = dict.fromkeys(["createdTime", *labs.LAB_FIELDS, *(c for _, units, at in labs.LAB_FIELDS.values() for c in (*units, at))])
    texts = {"urineAlbuminCreatinRatio", "cPeptide"}
    kinds = {f: "string" if f in texts or f.endswith("Unit") else "long" if f == "createdTime" or "Date" in f or f.endswith("At") else "double" for f in fields}
    visits = {
        "plain": {"hbalcValuePercent": 5.6, "hba1cDate": 1000, "secondHba1cValuePercent": 4.0, "serumCreatinine": 50.0,
                  "serumCreatinineUnit": "umol/L", "createdTime": 2000},
        "converted": {"serumCreatinine": 2.0, "serumCreatinineUnit": "mg/dL", "urineAlbuminCreatinRatio": " 4 ",
                      "urinAlbuminCreatinineUnit": "mg/mmol", "thirdHba1cValuePercent": 3.9, "createdTime": 2000},
        "unknown": {"serumCreatinine": 50.0, "serumCreatinineUnit": "µmol/l", "cPeptide": "1.5", "cPeptideUnit": "mg/g", "cPeptideDoneAt": 3000,
                    "urineAlbuminCreatinRatio": "<3", "urineAlbuminCreatinineUnit": "mg/g"},
        "no unit": {"serumCreatinine": 50.0, "urineAlbuminCreatinRatio": "30", "urineAlbuminCreatinineUnit": "mg/g", "urinAlbuminCreatinineUnit": "mg/mmol"},
        "empty": {},
    }
    schema = "source_type string, source_id string, code string, " + ", ".join(f"{f} {kind}" for f, kind in kinds.items())
    rows = spark.createDataFrame([("history", name, None, *(visit.get(f) for f in fields)) for name, visit in visits.items()], schema)
    units = spark.createDataFrame(UNITS, "id int, symbol string, base_unit_id int, conversion_factor double")
    tests = spark.createDataFrame(TESTS, "id int, code string, default_unit_id int, normal_range_min double, normal_range_max double")
    found = labs.lab_results(rows, tests, units).collect()
    at = lambda ms: dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)
    got = {(r.source_id, r.field): (r.value, r.unit, r.measured_at, r.standard_value, r.range_flag) for r in found}
    assert len(got) == len(found)
    assert got == {
        ("plain", "hbalcValuePercent"): (5.6, "%", at(1000), 5.6, "high"),
        ("plain", "secondHba1cValuePercent"): (4.0, "%", None, 4.0, "normal"),
        ("plain", "serumCreatinine"): (50.0, "umol/L", at(2000), 50.0, "normal"),
        ("converted", "thirdHba1cValuePercent"): (3.9, "%", None, 3.9, "low"),
        ("converted", "serumCreatinine"): (2.0, "mg/dL", at(2000), 160.0, "high"),  # 2 x 1 / 0.0125
        ("converted", "urineAlbuminCreatinRatio"): (4.0, "mg/mmol", at(2000), 32.0, "high"),  # 4 x 8 / 1
        ("unknown", "serumCreatinine"): (50.0, "µmol/l", None, None, None),
        ("unknown", "cPeptide"): (1.5, "mg/g", at(3000), None, None),
        ("unknown", "urineAlbuminCreatinRatio"): (None, "mg/g", None, None, None),
        ("no unit", "serumCreatinine"): (50.0, None, None, None, None),
        ("no unit", "urineAlbuminCreatinRatio"): (30.0, "mg/g", None, 30.0, "normal"),
    }


@pytest.mark.parametrize("folder", ["small_dir", "mid_dir"])
def test_all_results_equal_sql(spark, folder, request):
    path = request.getfixturevalue(folder)
    assert assert_same_rows(labs.build_lab_results(spark, path), path, labs.LAB_RESULTS_SQL) > 100
