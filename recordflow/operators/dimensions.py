"""Dimension-building operators: multi-key lookups, placeholders for unknown keys, votes and numbering.

All of them are joins and aggregations that Spark plans and distributes; none collects data to the
driver. Lookups against a dimension are equi-joins on exploded keys, so Spark can pick a broadcast
hash join when the dimension is small (the adaptive planner measures it at run time) and a
shuffle join with skew splitting when it is not.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordflow.operators.scan import ordered_scan


def key_map(dim: DataFrame, key_columns: Sequence[str], value_columns: Sequence[str], tie_break: Sequence[Column] | None = None) -> DataFrame:
    """One row per distinct non-NULL key of a dimension that can be found by any of several columns.

    Returns ``key`` plus ``value_columns``. A key shared by two dimension rows resolves to the first
    row by ``tie_break`` (default: the value columns), so lookups never multiply fact rows.
    """
    keys = F.explode(F.array_distinct(F.array_compact(F.array(*[F.col(k).cast("string") for k in key_columns]))))
    exploded = dim.select(keys.alias("key"), *[F.col(c) for c in value_columns])
    order = list(tie_break) if tie_break else [F.col(c) for c in value_columns]
    packed = F.struct(*[F.col(c) for c in value_columns]).alias("_v")
    ranked = exploded.select("key", packed, F.struct(*order).alias("_o"))
    best = ranked.groupBy("key").agg(F.min_by("_v", "_o").alias("_v"))
    return best.select("key", *[F.col(f"_v.{c}").alias(c) for c in value_columns])


def any_key_lookup(fact: DataFrame, column: str, dim_keys: DataFrame, prefix: str = "") -> DataFrame:
    """Left-join ``fact`` to a :func:`key_map`: the dimension row whose any key equals ``column``.
    NULL never matches. Value columns are added with ``prefix``."""
    renamed = dim_keys.select(F.col("key").alias("_lookup_key"), *[F.col(c).alias(prefix + c) for c in dim_keys.columns if c != "key"])
    joined = fact.join(renamed, fact[column] == renamed["_lookup_key"], "left")
    return joined.drop("_lookup_key")


def any_key_anti_join(values: DataFrame, column: str, dim: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Rows of ``values`` whose ``column`` equals none of the dimension's key columns."""
    keys = dim.select(
        F.explode(F.array_distinct(F.array_compact(F.array(*[F.col(k).cast("string") for k in key_columns])))).alias("_anti_key")
    ).distinct()
    return values.join(keys, values[column] == keys["_anti_key"], "left_anti")


def default_member(dim: DataFrame, value: str, order: Sequence[Column], where: Column | None = None) -> Column:
    """The ``value`` of the first dimension row in ``order`` (after ``where``) as a scalar column, to
    fill keys that match nothing. It is an uncorrelated scalar subquery, computed once; an empty
    dimension gives NULL."""
    base = dim.where(where) if where is not None else dim
    return base.orderBy(*order).limit(1).select(value).scalar()


def union_distinct(frames: Sequence[DataFrame], column: str) -> DataFrame:
    """Distinct non-NULL values of one column across several tables (a one-column table)."""
    out = None
    for df in frames:
        part = df.select(F.col(column)).where(F.col(column).isNotNull())
        out = part if out is None else out.unionByName(part)
    return out.distinct()


def global_sequence(df: DataFrame, order: Sequence[tuple[str, bool]], name: str) -> DataFrame:
    """Number all rows 1..n in ``order`` without funnelling a large input through one task: rows are
    split into key ranges, numbered within each range and shifted by the sizes of earlier ranges."""
    return ordered_scan(df, [], order, number=name)


def group_count(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows per key combination; NULL is its own group. Partial counts are combined before the
    shuffle, so a hot key costs one row per task, not its full size."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def top1_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each group in ``order``. Spark plans this as a group-limited window, which
    keeps one row per group in each task before the final pick."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn("_top_rank", F.row_number().over(w)).where(F.col("_top_rank") == 1).drop("_top_rank")


def most_frequent_per_group(
    df: DataFrame,
    group: str,
    value: str,
    tie_break: Sequence[Column],
    *,
    distinct_votes_on: str | None = None,
) -> DataFrame:
    """The value seen most often per group, ties broken by ``tie_break`` (ascending).

    Each row is one vote. With ``distinct_votes_on``, each distinct value of that column counts
    once per group and value instead. Returns ``group, value, votes`` plus the tie-break columns.
    The input may be pre-aggregated: a column named ``n`` is taken as the row's vote weight.
    """
    if distinct_votes_on:
        base = df.select(group, value, distinct_votes_on, *[c for c in df.columns if c not in (group, value, distinct_votes_on, "n")]).dropDuplicates([group, value, distinct_votes_on])
        weighted = base.withColumn("n", F.lit(1))
    elif "n" in df.columns:
        weighted = df
    else:
        weighted = df.withColumn("n", F.lit(1))
    extra = [c for c in weighted.columns if c not in (group, value, "n", distinct_votes_on)]
    votes = weighted.groupBy(group, value, *extra).agg(F.sum("n").alias("votes"))
    return top1_per_group(votes, [group], [F.col("votes").desc(), *tie_break])
