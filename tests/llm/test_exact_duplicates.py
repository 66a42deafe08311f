"""Exact duplicates against a plain grouping in Python and against SQL."""

from __future__ import annotations

import hashlib
import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from recordflow.llm import corpus_jobs, exact_duplicates
from tests.oracle import assert_same_rows

SCHEMA = "doc_id bigint, text string, keep_id string, hash int"


def plain(rows, pick):
    """(id, keep_id, group size, copies kept, digest) of every row, by a dictionary of texts."""
    groups = defaultdict(list)
    for key, text in rows:
        groups["".join(c.lower() if c.isascii() else c for c in text or "")].append(key)
    out = []
    for text, ids in groups.items():
        named = [i for i in ids if i is not None]
        keep = pick(named) if named else None
        digest = hashlib.sha256(text.encode()).hexdigest()
        kept = False
        for i in sorted(ids, key=lambda i: i != keep):
            out.append((i, keep, len(ids), i == keep and not kept, digest))
            kept = True
    return sorted(out, key=repr)


def found(spark, rows, **options):
    docs = spark.createDataFrame([(i, t, "other", 1) for i, t in rows], SCHEMA)
    return sorted(map(tuple, exact_duplicates.exact_duplicates(docs, **options).collect()), key=repr)


# Made-up rows: copies that differ in case, accents that must not be folded, long texts, repeated rows, nulls.
ODD = [
    (1, "Same text"), (2, "same TEXT"), (3, "same text "), (4, None), (5, ""), (6, "É"), (7, "é"), (8, "É"), (9, "İK"),
    (10, "i̇k"), (11, "long " * 50_000), (12, "Long " * 50_000), (2, "same TEXT"), (2, "same TEXT"), (2, "another"),
    (None, "same text"), (None, "only without id"), (None, "only without id"), (-5, "\x00"), (13, "𝒜Z"), (14, "𝒜z"),
]


@pytest.mark.parametrize("keep,pick", [("smallest", min), ("largest", max)])
def test_odd_rows_equal_a_plain_grouping(spark, keep, pick):
    assert found(spark, ODD, keep=keep) == plain(ODD, pick)


def test_texts_whose_hashes_collide_stay_apart(spark):
    rows = [(i, random.Random(i % 7).choice("abc") * (1 + i % 5)) for i in range(200)]
    assert found(spark, rows, content_hash=lambda text: F.lit("the same for all")) == plain(rows, min)


def test_empty_table(spark):
    assert found(spark, []) == []


def test_job_equals_sql(spark, data_root):
    for folder in ("sf0.001", "sf0.01"):
        path = os.path.join(data_root, folder)
        assert_same_rows(corpus_jobs.exact_copies(spark, path), path, exact_duplicates.EXACT_DUPLICATES_SQL)
