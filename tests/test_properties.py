"""Properties of the version history and plan checks of the flagship."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from recordflow.operators import dimensions as D
from recordflow.plans.registry import Registry
from recordflow.sources.exports import EXPORT_TABLES, REFERENCE_TABLES


@pytest.fixture(scope="module")
def versions(spark, mid_dir):
    return Registry(spark, mid_dir).patient_versions


def test_versions_are_numbered_one_to_n(versions):
    per = versions.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("version_number").alias("lo"), F.max("version_number").alias("hi"),
        F.count_distinct("version_number").alias("d"),
    )
    assert per.where((F.col("lo") != 1) | (F.col("hi") != F.col("n")) | (F.col("d") != F.col("n"))).count() == 0


def test_intervals_are_contiguous(versions):
    w = Window.partitionBy("patient_id").orderBy("version_number")
    nxt = versions.withColumn("next_from", F.lead("valid_from").over(w))
    assert nxt.where(~F.col("valid_to").eqNullSafe(F.col("next_from"))).count() == 0
    assert versions.where(F.col("is_current") != F.col("valid_to").isNull()).count() == 0


def test_patients_with_only_dated_visits_have_one_current_version(versions):
    per = versions.groupBy("patient_id").agg(
        F.count_if(F.col("visit_date").isNull()).alias("undated"), F.count_if(F.col("is_current")).alias("current")
    )
    assert per.where((F.col("undated") == 0) & (F.col("current") != 1)).count() == 0


def test_output_does_not_depend_on_input_order_or_partitioning(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="reshuffled-")
    for name in (*EXPORT_TABLES, *REFERENCE_TABLES):
        df = spark.read.parquet(os.path.join(small_dir, f"{name}.parquet"))
        df.orderBy(F.rand(7)).repartition(5).write.parquet(os.path.join(folder, f"{name}.parquet"))
    a = Registry(spark, small_dir).patient_versions
    b = Registry(spark, folder).patient_versions
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_any_key_lookup_equals_literal_or_join(spark):
    dim = spark.createDataFrame([("f1", "A", "a"), ("f2", "B", None), ("f3", "C", "c")], "id string, code string, old string")
    fact = spark.createDataFrame([("1", "A"), ("2", "a"), ("3", "B"), ("4", "x"), ("5", None)], "k string, ref string")
    keys = D.key_map(dim, ["code", "old"], ["id"])
    ours = {(r.k, r.id) for r in D.any_key_lookup(fact, "ref", keys).collect()}
    literal = fact.join(dim, (fact["ref"] == dim["code"]) | (fact["ref"] == dim["old"]), "left").select("k", "id")
    assert ours == {(r.k, r.id) for r in literal.collect()}


def test_flagship_plan_has_no_python_and_no_nested_loop_join(spark, mid_dir):
    v = Registry(spark, mid_dir).patient_versions
    v.write.format("noop").mode("overwrite").save()
    plan = v._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "Window" in plan and "patient_id" in plan.split("Window", 1)[1].split("\n", 1)[0]
