"""Type-2 history operators: tagged unions of feeds, validity intervals, point-in-time reads and
as-of joins.

Numbering and next-row lookups go through :func:`recordflow.operators.scan.ordered_scan`, so one
entity with a large share of all records never lands in a single task.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.operators.scan import asc, ordered_scan
from recordflow.session import utc_instant


def union_tagged(feeds: Mapping[str, DataFrame], tag_column: str = "source_type") -> DataFrame:
    """Align feeds by column name (missing columns become NULL) and tag each row with its feed.
    Duplicates are kept."""
    out = None
    for tag, df in feeds.items():
        tagged = df.withColumn(tag_column, F.lit(tag))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out


def scd2_history(df: DataFrame, key: str, ts: str, ties: Sequence[str] = ()) -> DataFrame:
    """Every record is a version: ``version_number`` 1..n per key by ascending ``ts`` (NULL last,
    then ``ties``), ``valid_from = ts``, ``valid_to`` = the next version's ``ts`` (NULL for the last)
    and ``is_current`` when ``valid_to`` is NULL. Equal times give empty intervals."""
    order = [asc(ts, nulls_last=True), *[asc(t) for t in ties]]
    scanned = ordered_scan(df, [key], order, number="version_number", lead={"valid_to": ts})
    return scanned.withColumn("valid_from", F.col(ts)).withColumn("is_current", F.col("valid_to").isNull())


def valid_at(t: Column, valid_from: str = "valid_from", valid_to: str = "valid_to") -> Column:
    """True when ``t`` lies in ``[valid_from, valid_to)``; an open end is unbounded. A NULL start
    never qualifies and an empty interval never holds."""
    return (F.col(valid_from) <= t) & (F.col(valid_to).isNull() | (t < F.col(valid_to)))


def snapshot_at(versions: DataFrame, t, valid_from: str = "valid_from", valid_to: str = "valid_to") -> DataFrame:
    """The versions valid at instant ``t``: a filter that Parquet readers can use for row-group skipping."""
    t_col = t if isinstance(t, Column) else utc_instant(t) if isinstance(t, _dt.datetime) else F.lit(t).cast("timestamp")
    return versions.where(valid_at(t_col, valid_from, valid_to))


def as_of_join(
    probes: DataFrame,
    probe_id: str,
    probe_key: str,
    probe_time: str,
    versions: DataFrame,
    version_key: str,
    version_columns: Sequence[str],
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
    order: str = "version_number",
) -> DataFrame:
    """Attach to each probe the version of its key valid at the probe time (NULL columns when none).

    ``probe_id`` must identify a probe row uniquely; it carries the match back to the probe.

    Probes and versions are merged into one stream per key and ordered by time, versions before
    probes at equal times; each probe carries the last version that started at or before it and
    keeps it when the probe time is before that version's end. This is linear in the input and,
    through the ordered scan, safe for keys with very long histories.
    """
    payload = F.struct(*[F.col(c) for c in version_columns], F.col(valid_to).alias("_asof_valid_to"))
    v = versions.where(F.col(valid_from).isNotNull()).select(
        F.col(version_key).alias("_asof_key"),
        F.col(valid_from).alias("_asof_t"),
        F.lit(0).alias("_asof_kind"),
        F.col(order).cast("long").alias("_asof_ord"),
        payload.alias("_asof_version"),
        F.lit(None).cast("string").alias("_asof_probe"),
    )
    p = probes.withColumn("_asof_probe", F.col(probe_id).cast("string"))
    stream_p = p.select(
        F.col(probe_key).alias("_asof_key"),
        F.col(probe_time).alias("_asof_t"),
        F.lit(1).alias("_asof_kind"),
        F.lit(0).cast("long").alias("_asof_ord"),
        F.lit(None).cast(v.schema["_asof_version"].dataType).alias("_asof_version"),
        F.col("_asof_probe"),
    )
    stream = v.unionByName(stream_p).where(F.col("_asof_key").isNotNull() & F.col("_asof_t").isNotNull())
    scanned = ordered_scan(
        stream,
        ["_asof_key"],
        [asc("_asof_t"), asc("_asof_kind"), asc("_asof_ord"), asc("_asof_probe")],
        carry={"_asof_match": "_asof_version"},
    )
    hits = scanned.where(F.col("_asof_kind") == 1).select(
        "_asof_probe",
        F.when(
            F.col("_asof_match._asof_valid_to").isNull() | (F.col("_asof_t") < F.col("_asof_match._asof_valid_to")),
            F.col("_asof_match"),
        ).alias("_asof_match"),
    )
    hits = hits.where(F.col("_asof_probe").isNotNull()).dropDuplicates(["_asof_probe"])
    joined = p.join(hits, "_asof_probe", "left")
    return joined.select(
        *[F.col(f"`{c}`") for c in probes.columns],
        *[F.col(f"_asof_match.{c}").alias(c) for c in version_columns],
    )


def entity_timeline(versions: DataFrame, key: str, value, order: str = "version_number") -> DataFrame:
    """One entity's versions in order."""
    return versions.where(F.col(key) == F.lit(value)).orderBy(order)
