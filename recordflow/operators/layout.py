"""File layouts that let searches on any of several columns skip files."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.operators.dimensions import global_sequence
from recordflow.operators.scan import asc

# Rows from which the ranges of a column are estimated. They shape the files, never what is in them.
SAMPLE_ROWS = 20_000


def _range_number(column: str, sample: DataFrame, ranges: int) -> tuple[Column, int]:
    """In which of up to ``ranges`` ranges of about equally many rows a value lies, NULL in the first, and the number's bits."""
    values = sorted(row[0] for row in sample.select(column).where(F.col(column).isNotNull()).collect())
    splits = sorted({values[len(values) * i // ranges] for i in range(1, ranges)}) if values else []
    above = [F.when(F.col(column) >= F.lit(split), 1).otherwise(0) for split in splits]
    return sum(above, F.lit(0)), len(splits).bit_length()


def interleaved_layout(df: DataFrame, columns: Sequence[str], files: int) -> DataFrame:
    """``df`` in ``files`` partitions, each of which holds a small range of every one of ``columns``.

    Rows are ordered along a space-filling curve: the bits of their range numbers in all columns are interleaved, the highest
    first, so that a piece of the order is narrow in each column. Rows in one cell of the curve are spread by a hash, which
    keeps frequent values from filling a file.
    """
    rows = df.count()
    sample = df.select(*columns).sample(min(1.0, SAMPLE_ROWS / max(rows, 1)), seed=7)
    ranges = 2 << math.ceil(math.log2(max(files, 2)) / len(columns))
    numbers = [_range_number(column, sample, ranges) for column in columns]
    place = F.lit(0)
    for below_top in range(max(bits for _, bits in numbers)):
        for number, bits in numbers:
            if below_top < bits:
                place = place * 2 + F.shiftright(number, bits - 1 - below_top).bitwiseAND(1)
    laid_out = df.withColumn("_place", place).repartitionByRange(files, "_place", F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]))
    return laid_out.sortWithinPartitions("_place", *columns).drop("_place")


def files_per_search(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """How well a stored table can be searched: per column its ``distinct_values``, the table's ``files``, and ``files_read``, the mean
    number of files whose smallest and largest value enclose a value.

    The values that a file's range encloses are counted by their ranks, so no value is compared with every file.
    """
    file = F.col("_metadata.file_path").alias("file")
    bounds = [aggregate(column).alias(f"{name}_{column}") for column in columns for name, aggregate in (("low", F.min), ("high", F.max))]
    ranges = table.select(file, *columns).groupBy("file").agg(*bounds)
    out = None
    for column in columns:
        ranks = global_sequence(table.select(column).where(F.col(column).isNotNull()).distinct(), [asc(column)], "rank")
        low = ranks.select(F.col(column).alias(f"low_{column}"), F.col("rank").alias("low"))
        high = ranks.select(F.col(column).alias(f"high_{column}"), F.col("rank").alias("high"))
        enclosed = ranges.join(low, f"low_{column}", "left").join(high, f"high_{column}", "left")
        enclosed = enclosed.agg(F.count("*").alias("files"), F.sum(F.col("high") - F.col("low") + 1).alias("read"))
        part = enclosed.crossJoin(ranks.agg(F.count("*").alias("distinct_values"))).select(
            F.lit(column).alias("column_name"), "distinct_values", "files", (F.col("read") / F.col("distinct_values")).alias("files_read")
        )
        out = part if out is None else out.unionByName(part)
    return out
