"""Generic dimension and quality operators on rows built by the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from recordflow.operators import dimensions as D
from recordflow.operators import quality as Q


def test_key_map_and_any_key_lookup(spark):
    dim = spark.createDataFrame([("f1", "A", "oa"), ("f2", "B", None), ("f3", "C", "A")], "id string, code string, old string")
    keys = D.key_map(dim, ["code", "old"], ["id", "code"], tie_break=[F.col("code")])
    got = {r.key: r.id for r in keys.collect()}
    assert got == {"A": "f1", "oa": "f1", "B": "f2", "C": "f3"}
    fact = spark.createDataFrame([("x", "A"), ("y", "B"), ("z", "nope"), ("w", None)], "k string, ref string")
    looked = {r.k: r.id for r in D.any_key_lookup(fact, "ref", keys.select("key", "id")).collect()}
    assert looked == {"x": "f1", "y": "f2", "z": None, "w": None}


def test_any_key_anti_join_and_union_distinct(spark):
    dim = spark.createDataFrame([("A", "a1")], "code string, old string")
    a = spark.createDataFrame([("A",), ("a1",), ("Z",), (None,)], "v string")
    b = spark.createDataFrame([("Z",), ("Y",)], "v string")
    values = D.union_distinct([a, b], "v")
    assert sorted(r.v for r in values.collect()) == ["A", "Y", "Z", "a1"]
    assert sorted(r.v for r in D.any_key_anti_join(values, "v", dim, ["code", "old"]).collect()) == ["Y", "Z"]


def test_most_frequent_per_group_counts_rows_or_distinct_values(spark):
    rows = spark.createDataFrame(
        [("u", "F1", "o1"), ("u", "F1", "o1"), ("u", "F2", "o2"), ("u", "F2", "o3"), ("v", None, "o4")],
        "user string, facility string, owner string",
    )
    by_rows = {r.user: r.facility for r in D.most_frequent_per_group(rows.drop("owner"), "user", "facility", [F.col("facility")]).collect()}
    assert by_rows == {"u": "F1", "v": None}
    by_owner = {r.user: r.facility for r in D.most_frequent_per_group(rows, "user", "facility", [F.col("facility")], distinct_votes_on="owner").collect()}
    assert by_owner["u"] == "F2"


def test_checks_on_planted_faults(spark):
    df = spark.createDataFrame([("1", "a@b.co", "x"), ("1", "bad", "x"), (None, None, "y"), ("2", " a@b.co", "z")], "id string, email string, t string")
    assert Q.check_not_null(df, "id").count() == 1
    assert [(r.value, r.n) for r in Q.check_unique(df, "id").collect()] == [("1", 2)]
    assert sorted(r.value for r in Q.check_accepted_values(df, "t", ["x", "y"]).collect()) == ["z"]
    assert Q.check_email(df, "email").count() == 2
    parent = spark.createDataFrame([("1",)], "id string")
    assert sorted(r.id for r in Q.check_relationships(df, "id", parent, "id").collect()) == ["2"]
    keys = {(r.value, r.n) for r in Q.key_violations(df, "t", "id").collect()}
    assert keys == {("1", 2), (None, 1)}


def test_checks_pass_on_clean_data(spark):
    df = spark.createDataFrame([("1", "x"), ("2", "y")], "id string, t string")
    assert Q.check_unique(df, "id").count() == 0
    assert Q.key_violations(df, "t", "id").count() == 0
    assert Q.check_accepted_values(df, "t", ["x", "y"]).count() == 0


def test_quality_report_counts(spark):
    tables = {
        "a": spark.createDataFrame([("1", "x"), ("1", None), (None, "q")], "id string, t string"),
        "b": spark.createDataFrame([("1",)], "id string"),
    }
    rules = [
        Q.Rule("a", "id", "not_null"), Q.Rule("a", "id", "unique"), Q.Rule("a", "t", "accepted_values", values=("x",)),
        Q.Rule("a", "id", "relationships", Q.WARN, parent="b"), Q.Rule("b", "id", "unique"),
    ]
    got = {(r.table_name, r.column_name, r.check_name): (r.failures, r.status) for r in Q.quality_report(tables, rules).collect()}
    assert got == {
        ("a", "id", "not_null"): (1, "fail"),
        ("a", "id", "unique"): (1, "fail"),
        ("a", "t", "accepted_values"): (1, "fail"),
        ("a", "id", "relationships"): (0, "pass"),
        ("b", "id", "unique"): (0, "pass"),
    }


def test_audits(spark):
    docs = spark.createDataFrame([("d1", "A"), ("d2", "A"), ("d3", None), ("d4", None), ("d1", "A")], "_id string, code string")
    dup = {(r.code, r.n_documents, r.n_rows) for r in Q.audit_duplicate_codes(docs).collect()}
    assert dup == {("A", 2, 3), (None, 2, 2)}
    versions = spark.createDataFrame([("p", True), ("p", True), ("q", False), (None, True)], "patient_id string, is_current boolean")
    parents = spark.createDataFrame([("p",)], "id string")
    assert tuple(Q.audit_orphans(versions, "patient_id", parents, "id").first()) == (2, 4)
    bad = {(r.patient_id, r.version_count, r.current_count) for r in Q.audit_temporal_integrity(versions).collect()}
    assert bad == {("p", 2, 2), ("q", 1, 0)}


def test_table_diff(spark):
    a = spark.createDataFrame([("1", "x", 1), ("2", "y", 2), ("3", None, 3)], "k string, s string, n int")
    b = spark.createDataFrame([("1", "x", 1), ("2", "Y", 2), ("3", None, 4), ("4", "z", 5)], "k string, s string, n int")
    rows = {(r.k, r.change, tuple(r.changed_columns)) for r in Q.table_diff(a, b, "k", ["s", "n"]).collect()}
    assert rows == {("2", "changed", ("s",)), ("3", "changed", ("n",)), ("4", "added", ())}
    removed = {(r.k, r.change) for r in Q.table_diff(b, a, "k", ["s", "n"]).collect() if r.change == "removed"}
    assert removed == {("4", "removed")}


def test_default_member(spark):
    dim = spark.createDataFrame([("f2", "B", False), ("f1", "A", True), ("f3", "C", False)], "id string, code string, flag boolean")
    fact = spark.createDataFrame([("x", None), ("y", "f9")], "k string, fac string")
    fallback = D.default_member(dim, "id", [F.col("code").asc()], where=~F.col("flag"))
    got = {r.k: r.f for r in fact.select("k", F.coalesce(F.col("fac"), fallback).alias("f")).collect()}
    assert got == {"x": "f2", "y": "f9"}
    empty = D.default_member(dim.where(F.lit(False)), "id", [F.col("code").asc()])
    assert fact.select(empty.alias("f")).first().f is None
