"""Skew-proof ordered scans within groups: numbering, next-row values and carried values.

A per-group window sorts each group in one task. When one group holds a large share of all rows - a
placeholder patient code, a service account - that task holds the share too. :func:`ordered_scan` gives
the same results with the work spread evenly:

1. One pass over the sort keys counts each group and samples the keys of its rows by a hash. Only groups
   larger than one piece are kept, each with the keys that split it into even pieces. That table has at
   most one row for every ``rows_per_piece`` input rows.
2. Every row gets its piece by a binary search in its group's split keys; all other groups are one piece.
   The window then runs on (group, piece).
3. A second pass over the sort keys of the large groups sums up each piece, and the first or last rows
   of a piece take what they need from the pieces beside it.

The piece of a row follows from its values, so all passes agree, also after a task is retried. The input is
read three times, twice for its keys only.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordflow.session import stored

ROWS_PER_PIECE = 1_000_000
SAMPLES_PER_PIECE = 16
MOST_PIECES = 1 << 20
_HASH_SPACE = 1 << 30


def asc(name: str, nulls_last: bool = False) -> tuple[str, bool]:
    """An ascending sort key for :func:`ordered_scan` (NULL first unless ``nulls_last``)."""
    return (name, nulls_last)


def _order_columns(order: Sequence[tuple[str, bool]]) -> list[Column]:
    return [F.col(c).asc_nulls_last() if last else F.col(c).asc_nulls_first() for c, last in order]


def _key(order: Sequence[tuple[str, bool]]) -> Column:
    """The sort key as one value that compares like the window order, NULLs included."""
    parts = []
    for c, last in order:
        parts += [F.col(c).isNull() if last else F.col(c).isNotNull(), F.col(c)]
    return F.struct(*[p.alias(f"k{i}") for i, p in enumerate(parts)])


def _drop_repeats(df: DataFrame, w, order: Sequence[tuple[str, bool]]) -> DataFrame:
    """Drop rows whose order-key values all equal the previous row's in the window. Used when equal
    keys mean copies of one record: the copies are neighbours in the window's order, so they go in
    the same sort that numbers the rows, without a shuffle of their own."""
    same = None
    for c, _ in order:
        eq = F.col(c).eqNullSafe(F.lag(F.col(c)).over(w))
        same = eq if same is None else same & eq
    first = F.lag(F.lit(1)).over(w).isNull()
    return df.withColumn("_scan_repeat", ~first & same).where(~F.col("_scan_repeat")).drop("_scan_repeat")


def large_groups(df: DataFrame, group: Sequence[str], order: Sequence[tuple[str, bool]], rows_per_piece: int) -> DataFrame:
    """Groups of more than ``rows_per_piece`` rows: their columns as ``_scan_g0``, ..., an id and the split keys."""
    rate = min(1.0, SAMPLES_PER_PIECE / rows_per_piece)
    hashed = F.pmod(F.xxhash64(*group, *[c for c, _ in order]), F.lit(_HASH_SPACE))
    counted = df.groupBy(*[F.col(g).alias(f"_scan_g{i}") for i, g in enumerate(group)]).agg(
        F.count(F.lit(1)).alias("_scan_rows"),
        F.array_sort(F.collect_set(F.when(hashed < int(rate * _HASH_SPACE), _key(order)))).alias("_scan_sample"),
    )
    bounds = F.filter("_scan_sample", lambda _, i: (i > 0) & (i % SAMPLES_PER_PIECE == 0))
    return stored(
        counted.where(F.col("_scan_rows") > rows_per_piece).select(
            *[f"_scan_g{i}" for i in range(len(group))],
            F.monotonically_increasing_id().alias("_scan_id"),
            F.slice(bounds, 1, MOST_PIECES - 1).alias("_scan_bounds"),
        ),
        "large_groups",
    )


def _piece(key: Column, bounds: Column) -> Column:
    """Number of ``bounds`` not greater than ``key``, by binary search."""
    steps = F.array(*[F.lit(MOST_PIECES >> i) for i in range(1, MOST_PIECES.bit_length())])
    return F.aggregate(
        steps,
        F.lit(0),
        lambda low, step: F.when((low + step <= F.size(bounds)) & (F.get(bounds, low + step - 1) <= key), low + step).otherwise(low),
    )


def ordered_scan(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[tuple[str, bool]],
    *,
    number: str | None = None,
    lead: Mapping[str, str] | None = None,
    carry: Mapping[str, str] | None = None,
    drop_repeats: bool = False,
    rows_per_piece: int = ROWS_PER_PIECE,
) -> DataFrame:
    """Add per-group sequence columns to ``df`` without putting a whole group in one task.

    ``group``: grouping column names. ``order``: ascending sort keys made with :func:`asc`; make
    them a total order within a group for deterministic results. ``number``: name of a 1..n column.
    ``lead``: ``{out: col}``, the next row's value of ``col`` in the group (NULL for the last).
    ``carry``: ``{out: col}``, the last non-NULL value of ``col`` among the rows before this one in
    the group (NULL when there is none). With ``drop_repeats``, rows equal to the previous row in the
    group on every order key are dropped first (copies of one record). ``rows_per_piece`` is how many
    rows of one group a task may sort.
    """
    lead, carry, order = dict(lead or {}), dict(carry or {}), list(order)
    columns = df.columns
    group = list(group)
    if not group:
        df, group = df.withColumn("_scan_all", F.lit(0)), ["_scan_all"]

    large = large_groups(df, group, order, rows_per_piece)
    of_group = [F.col(g).eqNullSafe(F.col(f"_scan_g{i}")) for i, g in enumerate(group)]
    piece = F.when(F.col("_scan_id").isNotNull(), _piece(_key(order), F.col("_scan_bounds"))).alias("_scan_piece")

    # One row per piece of a large group, with what it takes from the pieces before and after it.
    needed = dict.fromkeys([*group, *[c for c, _ in order], *lead.values(), *carry.values()])
    keys = df.select(*needed).join(large, of_group).select(*needed, "_scan_id", piece).withColumn("_scan_key", _key(order))
    sums = [(F.count_distinct("_scan_key") if drop_repeats else F.count(F.lit(1))).alias("_scan_count")]
    sums += [F.min_by(src, "_scan_key").alias(f"_scan_first_{out}") for out, src in lead.items()]
    sums += [F.max_by(src, F.when(F.col(src).isNotNull(), F.col("_scan_key"))).alias(f"_scan_last_{out}") for out, src in carry.items()]
    pieces = Window.partitionBy("_scan_id").orderBy("_scan_piece")
    before = pieces.rowsBetween(Window.unboundedPreceding, -1)
    beside = keys.groupBy("_scan_id", "_scan_piece").agg(*sums).select(
        F.col("_scan_id").alias("_scan_of"),
        F.col("_scan_piece").alias("_scan_at"),
        F.coalesce(F.sum("_scan_count").over(before), F.lit(0)).alias("_scan_before"),
        *[F.lead(f"_scan_first_{out}").over(pieces).alias(f"_scan_next_{out}") for out in lead],
        *[F.last(f"_scan_last_{out}", ignorenulls=True).over(before).alias(f"_scan_carried_{out}") for out in carry],
    )
    beside = stored(beside, "group_pieces")

    rows = df.join(large, of_group, "left").select(*[F.col(f"`{c}`") for c in df.columns], "_scan_id", piece)
    w = Window.partitionBy(*group, "_scan_piece").orderBy(*_order_columns(order))
    if drop_repeats:
        rows = _drop_repeats(rows, w, order)
    so_far = w.rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.select(
        "*",
        F.row_number().over(w).alias("_scan_number"),
        F.lead(F.lit(1)).over(w).isNull().alias("_scan_end"),
        *[F.lead(src).over(w).alias(f"_scan_lead_{out}") for out, src in lead.items()],
        *[F.last(src, ignorenulls=True).over(so_far).alias(f"_scan_carry_{out}") for out, src in carry.items()],
    ).join(beside, (F.col("_scan_id") == F.col("_scan_of")) & (F.col("_scan_piece") == F.col("_scan_at")), "left")

    made = {}
    if number:
        made[number] = (F.col("_scan_number") + F.coalesce("_scan_before", F.lit(0))).cast("long")
    for out in lead:
        made[out] = F.when(F.col("_scan_end"), F.col(f"_scan_next_{out}")).otherwise(F.col(f"_scan_lead_{out}"))
    for out in carry:
        made[out] = F.coalesce(f"_scan_carry_{out}", f"_scan_carried_{out}")
    return rows.select(*[F.col(f"`{c}`") for c in columns], *[value.alias(out) for out, value in made.items()])


def window_scan(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[tuple[str, bool]],
    *,
    number: str | None = None,
    lead: Mapping[str, str] | None = None,
    carry: Mapping[str, str] | None = None,
    drop_repeats: bool = False,
) -> DataFrame:
    """The plain per-group window with the same outputs as :func:`ordered_scan`, for groups that are known
    to be small. It sorts each whole group in one task."""
    cols = _order_columns(order)
    w = Window.partitionBy(*group).orderBy(*cols) if group else Window.orderBy(*cols)
    out = _drop_repeats(df, w, order) if drop_repeats else df
    if number:
        out = out.withColumn(number, F.row_number().over(w).cast("long"))
    for name, src in (lead or {}).items():
        out = out.withColumn(name, F.lead(F.col(src)).over(w))
    for name, src in (carry or {}).items():
        out = out.withColumn(name, F.last(F.col(src), ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1)))
    return out
