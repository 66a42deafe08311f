"""Near-duplicate documents by SimHash fingerprints, found through the nearby words of a Golay code."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.operators.components import connected_components
from recordflow.session import stored

HASH_SEED = 42


def fingerprint(text: str | None, shingle_words: int) -> int:
    """64-bit SimHash of a text's word shingles, repeats included; 0 for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate((len(word) + 1 for word in words), initial=-1))
    starts = [0] + [end + 1 for end in ends[1:-1]]
    shingles = map(joined.__getitem__, map(slice, starts, ends[shingle_words:])) if len(words) >= shingle_words else [joined]
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=HASH_SEED), shingles), "<u8")
    set_bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(hashes), bitorder="little").view("<u8")[0])


# The fingerprint's bits as three segments: (lowest bit, width).
SEGMENTS = ((0, 22), (22, 21), (43, 21))
# Generator of the perfect binary Golay code: 4,096 words of 23 bits, 7 or more bits apart.
GENERATOR = 0b101011100011
MAX_DISTANCE = 4


def _remainder(words: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit words modulo the generator: the same for words that differ by a code word."""
    words = words.copy()
    for bit in range(22, 10, -1):
        words ^= np.where(words >> bit & 1, GENERATOR << (bit - 11), 0)
    return words


def _near_patterns() -> np.ndarray:
    """For each remainder, the error patterns of up to 4 bits with it: one or six, padded by the first.

    Any 23-bit word is within 3 bits of exactly one code word, and within 4 bits of at most five more.
    Two words that differ in at most 2 bits always share one of these code words.
    """
    masks = np.array([sum(1 << bit for bit in bits) for size in range(5) for bits in combinations(range(23), size)])
    keys = _remainder(masks)
    order = np.argsort(keys, kind="stable")
    keys, masks = keys[order], masks[order]
    first = np.searchsorted(keys, np.arange(2048))
    count = np.searchsorted(keys, np.arange(2048), side="right") - first
    return masks[first[:, None] + np.where(np.arange(6) < count[:, None], np.arange(6), 0)]


def _keys(prints: np.ndarray) -> np.ndarray:
    """Bucket keys, one row per fingerprint; two fingerprints at most 4 bits apart share one.

    Four errors over three segments leave either two segments with at most one error each, or one
    segment without any and two with two errors each. For the first case the keys pair two segments: the
    code word nearest to one with all code words near the other, and the reverse. For the second they
    pair a whole segment with each code word near the next one.
    """
    global _PATTERNS
    if _PATTERNS is None:
        _PATTERNS = _near_patterns()
    whole = [(prints >> np.uint64(low)).astype(np.int64) & ((1 << width) - 1) for low, width in SEGMENTS]
    near = [(part[:, None] ^ _PATTERNS[_remainder(part)]) >> 11 for part in whole]  # 12 bits name a code word
    keys = []
    for i, j in ((0, 1), (1, 2), (2, 0)):
        keys += [near[i][:, :1] << 12 | near[j] | i << 60, near[i][:, 1:] << 12 | near[j][:, :1] | i << 60]
        keys.append(whole[i][:, None] << 12 | near[j] | (i + 3) << 60)
    return np.concatenate(keys, axis=1)


_PATTERNS: np.ndarray | None = None


def _bucket_links(prints: np.ndarray, docs: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that join a bucket's fingerprints as all links within ``distance`` would, one fewer than each
    connected part has members. What is reached needs no more comparison, so close copies are quick."""
    links = []
    left = np.arange(len(prints))
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            close = np.bitwise_count(prints[left] ^ prints[at]) <= distance
            links += [(docs[at], docs[i]) for i in left[close]]
            reached += left[close].tolist()
            left = left[~close]
    return links


def _sorted_links(keys: np.ndarray, prints: np.ndarray, docs: np.ndarray, distance: int) -> np.ndarray:
    """Links within each run of equal keys."""
    edges = np.flatnonzero(np.diff(keys)) + 1
    starts, ends = np.concatenate([[0], edges]), np.concatenate([edges, [len(keys)]])
    pairs = starts[ends - starts == 2]
    pairs = pairs[np.bitwise_count(prints[pairs] ^ prints[pairs + 1]) <= distance]
    links = [np.stack([docs[pairs], docs[pairs + 1]], axis=1)]
    for a, b in zip(starts[ends - starts > 2], ends[ends - starts > 2]):
        if found := _bucket_links(prints[a:b], docs[a:b], distance):
            links.append(np.array(found))
    return np.unique(np.concatenate(links), axis=0)


def fingerprints(documents: DataFrame, shingle_words: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a signed 64-bit integer with the SimHash's bits) of every document."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(text.as_py(), shingle_words) for text in batch.column(1)), "<u8", batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view("<i8"))], names=["doc_id", "fingerprint"])

    rows = documents.select(F.col(id_column).cast("bigint").alias("doc_id"), text_column)
    return rows.mapInArrow(compute, "doc_id bigint, fingerprint bigint")


def near_duplicates(
    documents: DataFrame, shingle_words: int, max_distance: int = MAX_DISTANCE, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others, by at most
    ``max_distance`` (up to 4) differing bits.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the smallest
    ``doc_id`` of the group. Equal fingerprints are joined first, so copies cost one row each. Each
    distinct fingerprint goes to some fifty buckets; within a bucket only as many links are kept as
    connect it. Documents without text have fingerprint 0 and form a group. Repeated rows come back
    repeated; a row without an id takes its group's.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_DISTANCE}")

    def bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, prints = (batch.column(i).to_numpy() for i in (0, 1))
            for at in range(0, len(docs), 5_000):
                keys = np.sort(_keys(prints[at : at + 5_000].view("<u8")), axis=1)
                new = np.concatenate([np.ones((len(keys), 1), bool), np.diff(keys, axis=1) != 0], axis=1)
                row = np.nonzero(new)[0] + at
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[new]), pa.array(docs[row]), pa.array(prints[row])], names=["key", "doc_id", "fingerprint"]
                )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.empty(0, np.int64)] * 3
        for batch in _with_end(batches):
            if batch is not None:
                held = [np.concatenate([old, new.to_numpy()]) for old, new in zip(held, batch.columns)]
            done = len(held[0]) if batch is None else int(np.searchsorted(held[0], held[0][-1])) if len(held[0]) else 0
            if done:
                keys, docs, prints = (column[:done] for column in held)
                found = _sorted_links(keys, prints.view("<u8"), docs, max_distance)
                yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], names=["a", "b"])
                held = [column[done:] for column in held]

    spark = documents.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    prints = stored(fingerprints(documents, shingle_words, id_column, text_column), "simhash")
    firsts = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    buckets = firsts.where("doc_id is not null").select("doc_id", "fingerprint").mapInArrow(
        bucket, "key bigint, doc_id bigint, fingerprint bigint"
    )
    links = buckets.repartition(tasks, "key").sortWithinPartitions("key").mapInArrow(link, "a bigint, b bigint")
    groups = connected_components(links, "a", "b")
    named = firsts.join(groups, firsts.doc_id == groups.node, "left").select(
        "fingerprint", F.coalesce("component", "doc_id").alias("component_id")
    )
    return prints.join(named, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None
