"""Tables that take changes: what readers see after changes, retries and merges, and how much is written."""

from __future__ import annotations

import os
import random
import tempfile

import pytest
from pyspark.sql.types import IntegerType, StringType, StructType

from recordflow.sources.state_table import StateTable

SCHEMA = StructType().add("id", IntegerType()).add("part", StringType()).add("value", StringType())


def _files(path: str) -> list[str]:
    return [os.path.join(folder, file) for folder, _, files in os.walk(path) for file in files if file.endswith(".parquet")]


def test_newest_row_of_each_key_is_read(spark):
    table = StateTable(spark, tempfile.mkdtemp(), ["id", "part"], SCHEMA)
    assert table.read().collect() == [] and table.next_number() == 0
    want, pick = {}, random.Random(5)
    for number in range(6):
        rows = {(pick.randrange(20), pick.choice(["a", None])): f"{number}" if pick.random() < 0.8 else None for _ in range(8)}
        change = spark.createDataFrame([(*key, value) for key, value in rows.items()], SCHEMA)
        table.append(change, number)
        want.update(rows)
        if number == 2:
            table.append(change, number)  # a stream that was stopped writes its last change again
        if number == 3:
            assert table.compact() and not table.compact()
        assert {(row.id, row.part): row.value for row in table.read().collect()} == want
        assert table.read().count() == len(want)
    assert table.next_number() == 6


def test_a_reader_keeps_its_rows_and_unfinished_merges_do_not_count(spark):
    table = StateTable(spark, tempfile.mkdtemp(), ["id"], SCHEMA)
    table.append(spark.createDataFrame([(1, "a", "old")], SCHEMA), 0)
    before = table.read()
    table.append(spark.createDataFrame([(1, "a", "new")], SCHEMA), 1)
    os.makedirs(os.path.join(table.path, "merged", "000000000001-stopped"))
    assert [row.value for row in before.collect()] == ["old"]
    assert [row.value for row in table.read().collect()] == ["new"]


def test_a_write_that_was_cut_short_loses_no_row(spark):
    """What a stopped write leaves: a folder without files, and one with some of its rows. The same change then runs again."""
    table = StateTable(spark, tempfile.mkdtemp(), ["id"], SCHEMA)
    rows = lambda ids, value: spark.createDataFrame([(i, "x", value) for i in ids], SCHEMA)
    table.append(rows(range(200), "old"), 0)
    os.makedirs(os.path.join(table.path, "changes", "000000000001-stopped", "_temporary", "0"))
    table.append(rows([1], "new"), 1)
    table.append(rows([1, 2], "new"), 1)
    assert {row.id: row.value for row in table.read().collect()} == {i: "new" if i in (1, 2) else "old" for i in range(200)}


def test_a_failed_read_is_not_an_empty_table(spark):
    table = StateTable(spark, tempfile.mkdtemp(), ["id"], SCHEMA)
    folder = os.path.join(table.path, "changes", "000000000000-damaged")
    os.makedirs(folder)
    with open(os.path.join(folder, "part.parquet"), "w") as file:
        file.write("not a table")
    with pytest.raises(Exception):
        table.read().collect()


def test_a_change_writes_its_own_rows_only(spark):
    table = StateTable(spark, tempfile.mkdtemp(), ["id"], SCHEMA)
    table.append(spark.range(10_000).selectExpr("cast(id as int) id", "'x' part", "'old' value"), 0)
    before = set(_files(table.path))
    table.append(spark.createDataFrame([(7, "x", "new")], SCHEMA), 1)
    assert spark.read.parquet(*set(_files(table.path)) - before).count() == 1
    assert table.read().where("value = 'new'").count() == 1 and table.read().count() == 10_000
