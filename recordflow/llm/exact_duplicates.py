"""Exact duplicates: which documents have the same text, and which of them stays.

Texts are grouped by a 128-bit hash *and* by their bytes, in one aggregation: rows are spread by both, and
Spark compares the bytes wherever hashes agree, so texts whose hashes collide stay apart. Copies are
merged before they are shuffled, so a group that holds a large part of the corpus sends one row per task.
What joins documents to their group afterwards are digests; no text moves a second time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.session import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# What the result holds, for DuckDB and ids that do not repeat: a plain statement to test against.
EXACT_DUPLICATES_SQL = f"""
WITH normal AS (
    SELECT doc_id, translate(coalesce(text, ''), '{UPPER}', '{LOWER}') AS text FROM documents
)
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       sha256(text) AS text_sha256
FROM normal
WINDOW same AS (PARTITION BY text)
"""


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is; null is empty."""
    text = F.coalesce(text, F.lit(""))
    # A text of one byte per character has no other letters, and is lowered much faster.
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def exact_duplicates(
    documents: DataFrame,
    keep: str = "smallest",
    normalise: Callable[[Column], Column] = ascii_lower,
    content_hash: Callable[[Column], Column] = F.md5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per row of ``documents``: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are the same if ``normalise`` gives the same bytes. Of each group the row with the smallest (or
    ``"largest"``) id stays, and ``kept`` is true for exactly one row: where rows repeat an id and its text, for one
    of them. A row without an id stays only if no row of its group has one. ``group_size`` counts rows. Null and empty
    texts form one group, an empty table gives an empty result, and other columns are not read.
    """
    best = {"smallest": F.min, "largest": F.max}[keep]
    texts = documents.select(F.col(id_column).alias("id"), normalise(F.col(text_column)).alias("text"))
    digest = F.sha2("text", 256).alias("text_sha256")
    texts = texts.select("id", content_hash(F.col("text")).alias("hash"), "text")

    groups = texts.groupBy("hash", "text").agg(best("id").alias("keep_id"), F.count("*").alias("group_size"))
    groups = groups.select("hash", digest, "keep_id", "group_size")
    # Rows that repeat an id and its text travel as one, with their number.
    members = texts.select("id", "hash", digest).groupBy("id", "hash", "text_sha256").agg(F.count("*").alias("copies"))

    found = members.join(stored(groups, "exact_duplicates"), ["hash", "text_sha256"])
    first = F.col("id").eqNullSafe(F.col("keep_id"))
    rows = found.select("*", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
    return rows.select(
        F.col("id").alias(id_column), "keep_id", "group_size", (first & (F.col("copy") == 1)).alias("kept"), "text_sha256"
    )
