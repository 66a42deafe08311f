"""The skew-proof ordered scan gives the same results as a plain per-group window."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from recordflow.operators.dimensions import global_sequence
from recordflow.operators.history import as_of_join, scd2_history
from recordflow.operators.scan import _key, _piece, asc, large_groups, ordered_scan, window_scan


def _hot_frame(spark, n=4000):
    # One group holds 60% of the rows so that it spans many pieces.
    return spark.range(n).select(
        F.when(F.col("id") % 10 < 6, F.lit("HOT")).otherwise(F.concat(F.lit("k"), (F.col("id") % 37).cast("string"))).alias("g"),
        F.when(F.col("id") % 13 == 0, F.lit(None)).otherwise((F.col("id") * 7919) % 500).alias("t"),
        F.col("id").cast("string").alias("sid"),
        F.when(F.col("id") % 7 == 0, F.col("id").cast("string")).alias("fac"),
    )


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_ordered_scan_matches_window_on_hot_group(spark):
    df = _hot_frame(spark)
    order = [asc("t", nulls_last=True), asc("sid")]
    kw = dict(number="rn", lead={"nt": "t"}, carry={"cf": "fac"})
    for rows in (10_000, 1_000, 100):
        assert _same(ordered_scan(df, ["g"], order, rows_per_piece=rows, **kw), window_scan(df, ["g"], order, **kw))


def test_hot_group_is_split_into_even_pieces(spark):
    df = _hot_frame(spark)
    order = [asc("t", nulls_last=True), asc("sid")]
    large = large_groups(df, ["g"], order, 200)
    assert [r[0] for r in large.select("_scan_g0").collect()] == ["HOT"]
    sizes = df.join(large, F.col("g") == F.col("_scan_g0")).groupBy(_piece(_key(order), F.col("_scan_bounds"))).count()
    counts = [r["count"] for r in sizes.collect()]
    assert len(counts) >= 6 and max(counts) < 1000


def test_plan_does_not_grow_with_the_rows(spark):
    def size(n, rows):
        plan = ordered_scan(_hot_frame(spark, n), ["g"], [asc("t"), asc("sid")], number="rn", rows_per_piece=rows)
        return len(plan._jdf.queryExecution().optimizedPlan().toString().splitlines())

    assert size(400, 1_000) == size(4_000, 50)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]), st.one_of(st.none(), st.integers(0, 5)),
                               st.one_of(st.none(), st.sampled_from(["x", "y"]))), min_size=1, max_size=60),
       piece=st.integers(1, 40))
def test_ordered_scan_property(spark, rows, piece):
    data = [(g, t, f"{i:03d}", f) for i, (g, t, f) in enumerate(rows)]
    df = spark.createDataFrame(data, "g string, t int, sid string, fac string")
    order = [asc("t", nulls_last=True), asc("sid")]
    kw = dict(number="rn", lead={"nt": "t"}, carry={"cf": "fac"})
    assert _same(ordered_scan(df, ["g"], order, rows_per_piece=piece, **kw), window_scan(df, ["g"], order, **kw))


def test_global_sequence(spark):
    df = spark.createDataFrame([(s,) for s in ["b", "a", "d", "c", "B"]], "s string")
    got = sorted((r.s, r.n) for r in global_sequence(df, [asc("s")], "n").collect())
    assert got == [("B", 1), ("a", 2), ("b", 3), ("c", 4), ("d", 5)]


def test_scd2_history_intervals(spark):
    df = spark.createDataFrame(
        [("p", 3, "x"), ("p", 1, "y"), ("p", 1, "z"), ("p", None, "w"), ("q", 5, "v")], "k string, ts int, s string"
    )
    rows = sorted((r.k, r.version_number, r.valid_from, r.valid_to, r.is_current) for r in scd2_history(df, "k", "ts", ["s"]).collect())
    assert rows == [("p", 1, 1, 1, False), ("p", 2, 1, 3, False), ("p", 3, 3, None, True), ("p", 4, None, None, True), ("q", 1, 5, None, True)]


def test_as_of_join_matches_brute_force(spark):
    versions = spark.createDataFrame(
        [("p", 1, 10, 20, "a"), ("p", 2, 20, 20, "b"), ("p", 3, 20, 40, "c"), ("p", 4, 40, None, "d"), ("q", 1, 5, None, "e")],
        "k string, version_number int, valid_from int, valid_to int, tag string",
    )
    probes = spark.createDataFrame(
        [("1", "p", 5), ("2", "p", 10), ("3", "p", 20), ("4", "p", 39), ("5", "p", 100), ("6", "q", 4), ("7", None, 10), ("8", "z", 10)],
        "pid string, k string, t int",
    )
    got = sorted((r.pid, r.tag) for r in as_of_join(probes, "pid", "k", "t", versions, "k", ["tag"]).collect())
    brute = {}
    for pid, k, t in [tuple(r) for r in probes.collect()]:
        brute[pid] = None
        for vk, _, vf, vt, tag in [tuple(r) for r in versions.collect()]:
            if vk == k and vf <= t and (vt is None or t < vt):
                brute[pid] = tag
    assert got == sorted(brute.items())


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.one_of(st.none(), st.integers(0, 3)),
                               st.integers(0, 6)), min_size=1, max_size=50),
       piece=st.integers(1, 40))
def test_drop_repeats_equals_distinct_input(spark, rows, piece):
    # Repeated (g, t, id) rows are copies; each must be numbered once.
    data = [(g, t, f"{i:02d}", f"f{i}") for g, t, i in rows]
    df = spark.createDataFrame(data, "g string, t int, sid string, fac string")
    order = [asc("t", nulls_last=True), asc("sid")]
    kw = dict(number="rn", lead={"nt": "t"}, carry={"cf": "fac"})
    got = ordered_scan(df, ["g"], order, rows_per_piece=piece, drop_repeats=True, **kw)
    assert _same(got, window_scan(df.distinct(), ["g"], order, **kw))


def test_global_numbering_over_many_pieces(spark):
    df = spark.range(1200).select((F.col("id") * 7919 % 1201).cast("string").alias("s"))
    got = ordered_scan(df, [], [asc("s")], number="n", rows_per_piece=200)
    assert _same(got, window_scan(df, [], [asc("s")], number="n"))
