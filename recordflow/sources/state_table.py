"""Stored tables that take changes row by row, without rewriting what stays the same.

A Parquet table cannot change a row in place. A :class:`StateTable` therefore appends every set of changed rows as
new files under a rising number, and a reader takes the newest row of each key. Writing costs as much as the change,
not as much as the table. :meth:`StateTable.compact` merges what has been appended, so that readers start from
there; it runs whenever it suits, also while the table is read and written.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

CHANGES, MERGED = "changes", "merged"
_NUMBER = "_change"


class StateTable:
    """The table under ``path`` with one current row per ``key``.

    Nothing is ever replaced or removed. A change that is written twice under one number, as a stream does after a stop,
    counts once, provided that it holds the same rows: so may files of a write that was cut off.
    """

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str], schema: StructType) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = list(key)
        self.schema = schema

    def _folders(self, kind: str) -> list[tuple[int, str]]:
        """(number, folder) of all changes, or of all finished merges, in order."""
        jvm = self.spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(f"{self.path}/{kind}")
        store = root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not store.exists(root):
            return []
        names = [status.getPath().getName() for status in store.listStatus(root)]
        found = [(int(match[1]), f"{self.path}/{kind}/{name}") for name in names if (match := re.fullmatch(r"(\d+)-\w+", name))]
        if kind == MERGED:
            found = [(n, folder) for n, folder in found if store.exists(jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS"))]
        return sorted(found)

    def _current_folders(self) -> tuple[int, list[str]]:
        """The number of the last change, and the folders that hold the table: the last merge and the changes since."""
        merged = self._folders(MERGED)[-1:]
        through = merged[0][0] if merged else -1
        since = [(n, folder) for n, folder in self._folders(CHANGES) if n > through]
        return max([through, *(n for n, _ in since)]), [folder for _, folder in merged + since]

    def next_number(self) -> int:
        """The number for the next change of a writer that does not count its own."""
        return self._current_folders()[0] + 1

    def append(self, rows: DataFrame, number: int) -> None:
        """Add rows, or replace those with the same key. ``rows`` must hold each key once."""
        columns = [F.col(f"`{field.name}`") for field in self.schema]
        folder = f"{self.path}/{CHANGES}/{number:012d}-{uuid.uuid4().hex}"
        rows.select(*columns, F.lit(number).cast("bigint").alias(_NUMBER)).write.parquet(folder)

    def _read(self, folders: list[str], among: DataFrame | None = None) -> DataFrame:
        schema = StructType([*self.schema.fields]).add(_NUMBER, LongType())
        if not folders:
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(schema).parquet(*folders)
        if among is not None:
            rows = rows.join(among, among.columns, "left_semi").select(*[F.col(f"`{name}`") for name in rows.columns])
        if len(folders) == 1:  # a merge or the first change: each key once
            return rows
        newest = F.max_by(F.struct(*[F.col(f"`{name}`") for name in rows.columns]), _NUMBER)
        return rows.groupBy(*[F.col(f"`{name}`").alias(f"_key_{name}") for name in self.key]).agg(newest.alias("_row")).select("_row.*")

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """The current rows. The result stays as it is now, whatever is appended later.

        With ``among``, only those whose values in its columns occur there, picked before changes are put together. The columns
        must be such that no change gives a key another value.
        """
        return self._read(self._current_folders()[1], among).drop(_NUMBER)

    def compact(self, when_over: int = 1) -> bool:
        """Merge the table into one set of files if it lies in more than ``when_over`` folders. Changes that arrive meanwhile
        have higher numbers and stay apart. Older folders are kept for readers that still use them."""
        last, folders = self._current_folders()
        if len(folders) <= when_over:
            return False
        self._read(folders).write.parquet(f"{self.path}/{MERGED}/{last:012d}-{uuid.uuid4().hex}")
        return True
