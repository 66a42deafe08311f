"""Sources and sinks: CSV loading, declared types, landing round trips and SQL functions."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import types as T

from recordflow.functions import columns as C
from recordflow.functions.sql import register_sql_functions
from recordflow.sources import landing
from recordflow.sources.publish import GateFailed, read_latest, rows_equal
from recordflow.plans.marts import publish_mart


def _csv(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "t.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_declared_types_bind_by_name_and_keep_leading_zeros(spark):
    # Columns in an order that differs from the declaration, a quoted comma and a newline.
    path = _csv('phone,_id,updatedTime,note\n0771234567,a1,1700000000123,"x, ""y""\nz"\n,a2,null,\n')
    df = landing.read_csv_export(spark, path, {"_id": "string", "phone": "string", "updatedTime": "bigint"}, multiline=True)
    rows = {r["_id"]: r for r in df.collect()}
    assert rows["a1"]["phone"] == "0771234567"
    assert rows["a1"]["updatedTime"] == 1700000000123
    assert rows["a1"]["note"] == 'x, "y"\nz'
    assert rows["a2"]["updatedTime"] is None
    landing.validate_declared(df, "t", {"_id": "string", "updatedTime": "bigint"})
    with pytest.raises(landing.SchemaMismatch):
        landing.validate_declared(df, "t", {"updatedTime": "int", "missing": "string"})


def test_large_csv_files_are_split(spark):
    path = _csv("_id,phone\n" + "".join(f"{n},0{n:09}\n" for n in range(5_000)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        df = landing.read_csv_export(spark, path, {"_id": "bigint", "phone": "string"})
        assert df.rdd.getNumPartitions() > 4
        assert {tuple(row) for row in df.collect()} == {(n, f"0{n:09}") for n in range(5_000)}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_load_csv_infers_and_nulls_blank_text(spark):
    path = _csv("id,name\n1,null\n2,\n3,ok\n")
    rows = sorted(tuple(r) for r in landing.load_csv(spark, path).collect())
    assert rows == [(1, None), (2, None), (3, "ok")]


def test_land_table_counts_and_quarantine(spark):
    df = spark.createDataFrame([("a", "x"), ("", "null"), (None, ""), ("b", "y")], "_id string, v string")
    root = tempfile.mkdtemp(prefix="land-")
    read, landed, quarantined, nulled = landing.land_table(df, "t", f"{root}/t", f"{root}/q")
    assert (read, landed, quarantined, nulled) == (4, 2, 2, 3)
    again = landing.land_table(df, "t", f"{root}/t2", f"{root}/q2")
    assert again == (read, landed, quarantined, nulled)
    assert rows_equal(spark.read.parquet(f"{root}/t"), spark.read.parquet(f"{root}/t2"))


def test_publish_mart_refuses_bad_keys_and_keeps_previous(spark):
    root = tempfile.mkdtemp(prefix="pub-")
    good = spark.createDataFrame([("1", "a"), ("2", "b")], "id string, code string")
    assert publish_mart(good, f"{root}/facilities", "facilities") == 2
    bad = spark.createDataFrame([("1", "a"), ("1", "b")], "id string, code string")
    with pytest.raises(GateFailed):
        publish_mart(bad, f"{root}/facilities", "facilities")
    assert rows_equal(read_latest(spark, f"{root}/facilities"), good)
    newer = spark.createDataFrame([("3", "c")], "id string, code string")
    assert publish_mart(newer, f"{root}/facilities", "facilities") == 1
    assert rows_equal(read_latest(spark, f"{root}/facilities"), newer)


def test_sql_functions(spark):
    register_sql_functions(spark)
    row = spark.sql("SELECT calculate_bmi(20.8, 160.0) AS b, clean_nic(' 12-34 v ') AS n, code_to_flag(NULL) AS f").first()
    assert (str(row.b), row.n, row.f) == ("8.13", "1234V", False)


def test_rename_and_pad(spark):
    df = spark.createDataFrame([("x", 1)], "firstName string, n int")
    renamed = C.rename_columns(df, {"firstName": "first_name"})
    schema = T.StructType([T.StructField("first_name", T.StringType()), T.StructField("country", T.StringType()),
                           T.StructField("n", T.LongType()), T.StructField("email", T.StringType())])
    row = C.pad_to_schema(renamed, schema, {"country": "Sri Lanka"}).first()
    assert tuple(row) == ("x", "Sri Lanka", 1, None)


def test_publish_catalog_table_with_comment(spark):
    from recordflow.sources.publish import namespace, publish_catalog_table

    assert namespace("  platform ") == "platform" and namespace(None) == "default"
    df = spark.createDataFrame([("1", "a")], "id string, code string")
    name = publish_catalog_table(spark, df, " platform ", "lookup_demo", comment="Made up for the test.")
    assert name == "platform.lookup_demo"
    assert spark.table(name).count() == 1
    described = {r[0]: r[1] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
    assert described.get("Comment") == "Made up for the test."


def test_publish_catalog_table_replaces_in_full_and_keeps_old_data(spark):
    from recordflow.sources.publish import publish_catalog_table

    spark.sql("CREATE DATABASE IF NOT EXISTS platform")
    spark.createDataFrame([("0",)], "old string").write.saveAsTable("platform.made_up")
    publish_catalog_table(spark, spark.createDataFrame([("1",), ("2",)], "id string"), "platform", "made_up")
    assert {r.id for r in spark.table("platform.made_up").collect()} == {"1", "2"}
    publish_catalog_table(spark, spark.createDataFrame([], "id string, n int"), "platform", "made_up", "It's new")
    assert spark.table("platform.made_up").columns == ["id", "n"] and spark.table("platform.made_up").count() == 0
    kept = [t.name for t in spark.catalog.listTables("platform") if t.name.startswith("made_up_before_")]
    assert [r.old for r in spark.table(f"platform.{kept[0]}").collect()] == ["0"]
