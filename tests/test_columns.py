"""Edge cases of the column expressions."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from recordflow.functions import columns as C
from recordflow.plans.registry import DEFAULT_ROLE_ID, ROLE_RULES


def _one(spark, expr, data, schema):
    return [r[0] for r in spark.createDataFrame(data, schema).select(expr).collect()]


def test_epoch_ms_to_timestamp(spark):
    got = _one(spark, C.epoch_ms_to_timestamp("t"), [(1700000000123,), (-1500,), (None,)], "t bigint")
    assert got == [dt.datetime(2023, 11, 14, 22, 13, 20, 123000), dt.datetime(1969, 12, 31, 23, 59, 58, 500000), None]


def test_utc_day_and_month(spark):
    got = spark.createDataFrame([(1700000000123,)], "t bigint").select(
        C.epoch_ms_to_date("t").alias("d"), C.utc_month(C.epoch_ms_to_timestamp("t")).alias("m")
    ).collect()[0]
    assert got.d == dt.date(2023, 11, 14) and got.m == dt.date(2023, 11, 1)


def test_pack_array_drops_nulls_keeps_order_and_repeats(spark):
    df = spark.createDataFrame([("1", None, "1"), (None, None, None)], "a_0 string, a_1 string, a_2 string")
    got = [r[0] for r in df.select(C.pack_array(C.slot_columns(df.columns, "a"))).collect()]
    assert got == [["1", "1"], []]


def test_slot_columns_sort_numerically():
    assert C.slot_columns(["x_10", "x_9", "x_1", "y_0", "x_0"], "x") == ["x_0", "x_1", "x_9", "x_10"]


def test_array_nonempty(spark):
    got = _one(spark, C.array_nonempty("a"), [([],), (None,), ([0],)], "a array<int>")
    assert got == [False, False, True]


def test_pack_json_array(spark):
    got = _one(spark, C.pack_json_array(["a", "b", "c", "d"]), [("a", None, "null", None)], "a string, b string, c string, d string")
    assert got == ['["a",null,null]']


@pytest.mark.parametrize(
    "w,h,expected",
    [(70.0, 175.0, Decimal("22.86")), (20.8, 160.0, Decimal("8.13")), (70.0, 0.0, None), (None, 175.0, None)],
)
def test_bmi(spark, w, h, expected):
    assert _one(spark, C.bmi("w", "h"), [(w, h)], "w double, h double") == [expected]


def test_clean_identifier(spark):
    got = _one(spark, C.clean_identifier("n"), [(" 12-34 v ",), ("   ",), ("---",), (None,), ("abéc",), ("straße",)], "n string")
    assert got == ["1234V", None, "", None, "ABC", "STRAE"]
    again = _one(spark, C.clean_identifier("n"), [("1234V",)], "n string")
    assert again == ["1234V"]


def test_code_to_flag_and_status(spark):
    assert _one(spark, C.code_to_flag("c"), [(2,), (0,), (-1,), (None,)], "c int") == [True, False, False, False]
    assert _one(spark, C.active_flag("s"), [(0,), (1,), (None,)], "s int") == [False, True, True]
    assert _one(spark, C.negate_flag("b"), [(True,), (None,)], "b boolean") == [False, None]


def test_null_text(spark):
    assert _one(spark, C.null_text("t"), [("",), ("null",), ("NULL",), (" ",), (None,)], "t string") == [None, None, "NULL", " ", None]


@pytest.mark.parametrize(
    "text,role",
    [("System Admin", 1), ("Facility Admin", 2), ("Admin of Facility", 7), ("Lab Doctor", 4), ("head_nurse", 5),
     ("Collaborator", 6), ("Receptionist", 8), (None, 7), ("  Data Viewer", 7)],
)
def test_role_rules(spark, text, role):
    got = _one(spark, C.classify_by_pattern("t", ROLE_RULES, DEFAULT_ROLE_ID), [(text,)], "t string")
    assert got == [role]


def test_blank_safe_number(spark):
    value, malformed = C.blank_safe_number("t")
    df = spark.createDataFrame([(" 12 ",), ("",), (None,), ("40u",), ("0,9",), ("-1.5",), ("   ",)], "t string")
    got = [(r[0], r[1]) for r in df.select(value, malformed).collect()]
    assert got == [(12.0, False), (None, False), (None, False), (None, True), (None, True), (-1.5, False), (None, False)]


def test_blank_safe_cast_default(spark):
    got = _one(spark, C.blank_safe_cast("t", "int", 0), [(" 12 ",), ("",), (None,)], "t string")
    assert got == [12, 0, 0]


def test_surrogate_key_shape_and_separation(spark):
    df = spark.createDataFrame([("ab", "c"), ("a", "bc"), (None, "c"), ("ab", "c")], "x string, y string")
    keys = [r[0] for r in df.select(C.surrogate_key("e", "x", "y")).collect()]
    assert keys[0] == keys[3]
    assert len(set(keys[:3])) == 3
    assert all(len(k) == 36 and [len(p) for p in k.split("-")] == [8, 4, 4, 4, 12] for k in keys)


def test_prefix_label_keeps_null(spark):
    assert _one(spark, C.prefix_label("U_", "n"), [(3,), (None,)], "n int") == ["U_3", None]


def test_email_pattern(spark):
    df = spark.createDataFrame([("a@b.co",), (" a@b.co",), ("a@b",), ("A@B.CO",)], "e string")
    assert [r[0] for r in df.select(C.email_is_valid("e")).collect()] == [True, False, False, True]


def test_measure_is_bounded(spark):
    got = _one(spark, C.to_measure("x"), [(7.1234,), (1e12,)], "x double")
    assert got == [Decimal("7.123"), None]


def test_merge_drifted_columns(spark):
    got = _one(spark, C.merge_drifted_columns([F.col("a"), F.col("b")]), [(None, "old"), ("new", "old")], "a string, b string")
    assert got == ["old", "new"]
