"""Joining tables of time intervals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def overlap_join(left: DataFrame, right: DataFrame, on: Sequence[str], bin_days: int, start: str = "start", end: str = "end") -> DataFrame:
    """All pairs of rows that agree on ``on`` and whose intervals share more than one instant.

    Time is cut into bins of ``bin_days`` and every interval is repeated for the bins that it covers, so that pairs are found by an
    equality join, however many intervals a key has. A pair meets in each bin that both cover; it is taken from the one in which
    the later interval starts. Choose bins about as long as the intervals. Returns ``on``, ``left`` and ``right`` (the other
    columns of either side as structs), and the shared time as ``overlap_from`` and ``overlap_to``. Intervals without a start or an
    end, or that end before they start, take no part.
    """
    def bin_of(time: Column) -> Column:
        return F.floor(F.unix_micros(time) / F.lit(bin_days * 86_400_000_000.0))

    def binned(side: DataFrame, name: str) -> DataFrame:
        own = F.struct(*[F.col(f"`{column}`") for column in side.columns if column not in on]).alias(name)
        bins = F.explode(F.sequence(bin_of(F.col(start)), bin_of(F.col(end)))).alias("_bin")
        return side.where(F.col(start) < F.col(end)).select(*on, own, bins)

    pairs = binned(left, "left").join(binned(right, "right"), [*on, "_bin"])
    first, last = F.greatest(f"left.{start}", f"right.{start}"), F.least(f"left.{end}", f"right.{end}")
    pairs = pairs.select(*on, "left", "right", first.alias("overlap_from"), last.alias("overlap_to"), "_bin")
    return pairs.where((F.col("overlap_from") < F.col("overlap_to")) & (F.col("_bin") == bin_of(F.col("overlap_from")))).drop("_bin")
