"""Document fingerprints from locally consistent parsing.

A text is cut into short phrases where its own symbols say so: runs of one symbol are folded, each symbol
is reduced to a small label by comparing it with the one before (deterministic coin tossing: the lowest
differing bit and its value, a few times over), and a phrase starts wherever a label is a local maximum.
Each phrase gets a name that depends on its content alone, and the row of names is cut again, up to
one name for the whole text. A cut depends on a few symbols around it, never on the place in the text, so
equal passages have the same phrases inside wherever they stand.

A fingerprint is the ``KEPT`` smallest names of phrases from ``FIRST_LEVEL`` up: texts with many phrases in
common share many of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordflow.session import stored

FIRST_LEVEL = 2
KEPT = 64
_STEP = 1_000_000  # characters compared at a time
_PARSED = 300_000  # bytes parsed at a time, so that arrays stay in a processor's cache


def _mixed(names: np.ndarray) -> np.ndarray:
    names = (names ^ names >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15)
    return (names ^ names >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)


def _before(values: np.ndarray) -> np.ndarray:
    return np.concatenate([values[:1], values[:-1]])


def _next_level(symbols: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the phrases of several texts laid end to end, and where each text starts among them."""
    head = symbols != _before(symbols)
    head[starts] = True
    at = np.flatnonzero(head)
    run = np.diff(at, append=len(symbols))
    starts = np.searchsorted(at, starts)
    symbols = symbols[at]

    label = symbols
    for _ in range(4 if symbols.itemsize > 1 else 3):  # 64 bits, then 8, 4 and 3, then six labels
        differ = label ^ _before(label)
        differ[starts] = 1
        low = differ & -differ
        label = (np.bitwise_count(low - differ.dtype.type(1)) << 1 | ((label & low) != 0)).astype(np.uint8)
    after = np.append(label[1:], np.uint8(0))
    after[starts[1:] - 1] = 0
    cut = (label > _before(label)) & (label >= after)
    cut[starts] = True
    cuts = np.flatnonzero(cut)
    place = np.arange(len(symbols)) - np.repeat(cuts, np.diff(cuts, append=len(symbols)))
    named = _mixed(symbols + (place << 40 | run).astype(np.uint64))
    return _mixed(np.add.reduceat(named, cuts)), np.searchsorted(cuts, starts)


def _phrases(data: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The names of all phrases from FIRST_LEVEL up of some filled texts, and the text of each."""
    names = np.frombuffer(b"".join(data), np.uint8)
    starts = np.concatenate([[0], np.cumsum([len(text) for text in data])[:-1]])
    texts = np.arange(len(data))
    kept, owners = [], []
    level = 0
    while len(texts):
        names, starts = _next_level(names, starts)
        level += 1
        if level >= FIRST_LEVEL:
            size = np.diff(starts, append=len(names))
            kept.append(names)
            owners.append(np.repeat(texts, size))
            whole = size == 1  # one name stands for the whole text: it is done
            names = names[~np.repeat(whole, size)]
            texts, size = texts[~whole], size[~whole]
            starts = np.cumsum(size) - size
    return np.concatenate(kept), np.concatenate(owners)


def fingerprints(texts: list[str]) -> list[np.ndarray]:
    """The fingerprint of each text: up to ``KEPT`` distinct 32-bit names in ascending order, none for an empty text.

    A phrase that a text repeats counts as often as it occurs: each further time gives another name.
    """
    out = [np.empty(0, np.uint32)] * len(texts)
    data = [text.encode(errors="surrogatepass") for text in texts]
    filled = [i for i, text in enumerate(data) if text]
    while filled:
        size = np.cumsum([len(data[i]) for i in filled])
        count = max(1, int(np.searchsorted(size, _PARSED)))
        part, filled = filled[:count], filled[count:]
        names, owners = _phrases([data[i] for i in part])
        found = np.sort(owners.astype(np.uint64) << np.uint64(32) | names >> np.uint64(32))
        again = np.flatnonzero(found[1:] == found[:-1]) + 1
        if len(again):
            fresh = np.concatenate([[True], found[1:] != found[:-1]])
            time = again - np.maximum.accumulate(np.where(fresh, np.arange(len(found)), 0))[again]
            name = found[again] & np.uint64(0xFFFFFFFF)
            found[again] += (_mixed(name | time.astype(np.uint64) << np.uint64(32)) >> np.uint64(32)) - name
            found.sort()
            found = found[np.concatenate([[True], found[1:] != found[:-1]])]
        bounds = np.searchsorted(found, np.arange(len(part) + 1, dtype=np.uint64) << np.uint64(32))
        for i, a, b in zip(part, bounds[:-1], bounds[1:]):
            out[i] = found[a : min(b, a + KEPT)].astype(np.uint32)
    return out


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """Estimated share of phrases that two texts have in common: 1 for equal fingerprints, 0 for none in common."""
    if not len(one) or not len(other):
        return float(len(one) == len(other))
    both = np.sort(np.concatenate([one, other]))
    shared = both[1:] == both[:-1]
    # Names beyond the KEPT smallest of both texts together say nothing: one side may have dropped them.
    distinct = np.concatenate([[True], ~shared])
    last = both[distinct][: KEPT][-1]
    common = int((shared & (both[1:] <= last)).sum())
    union = min(int(distinct.sum()), KEPT)
    return 2 * common / (union + common)


def written(fingerprint: np.ndarray) -> str:
    """A fingerprint as hexadecimal digits, eight for each name."""
    return fingerprint.astype(">u4").tobytes().hex()


def edited(text: str, following: str) -> str:
    """``text`` with its second half replaced by as much of the start of ``following``, or all of it."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


_COLUMNS = "n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
_NAMES = [column.split()[0] for column in _COLUMNS.split(", ")]


def _compared(texts: list[str]) -> list[tuple]:
    """The result columns of every text but the last, each compared with the one after it."""
    changed = [edited(text, following) for text, following in zip(texts, texts[1:])]
    prints = fingerprints(texts + changed)
    rows = []
    for i, (text, other) in enumerate(zip(texts, changed)):
        own, new = prints[i], prints[len(texts) + i]
        digest = hashlib.sha256(other.encode(errors="surrogatepass")).hexdigest()
        rows.append((len(text), digest, written(own), written(new), likeness(own, new), likeness(own, prints[i + 1])))
    return rows


def compare_neighbours(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprint every document and its edited text, whose second half comes from the next document.

    Documents follow each other by ``id_column``, and the first follows the last; equal ids follow each other
    by text. A null text is an empty one; empty texts have an empty fingerprint, equal only to another
    empty one. Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``,
    ``near_edited`` and ``near_next``.

    Texts are dealt to tasks by ranges of ids and move once. The two texts at the ends of each range are
    kept aside, and the few pairs that cross from one range to the next are compared afterwards.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        ids: list = []
        texts: list[str] = []
        size = 0

        def rows(keys: list, results: list[tuple], edge: int | None = None, text: str | None = None) -> pa.RecordBatch:
            columns = [*zip(*results)] or [[]] * len(_NAMES)
            return pa.RecordBatch.from_pydict(
                {"doc_id": keys, **dict(zip(_NAMES, columns)), "task": [task] * len(keys), "edge": [edge] * len(keys), "text": [text] * len(keys)},
                schema=schema,
            )

        blank = [(None,) * len(_NAMES)]
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py() or ""
                if not ids and size == 0:
                    yield rows([key], blank, 0, text)
                ids.append(key)
                texts.append(text)
                size += len(text) + 1
                if size > _STEP and len(ids) > 1:
                    yield rows(ids[:-1], _compared(texts))
                    ids, texts, size = ids[-1:], texts[-1:], len(texts[-1]) + 1
        if ids:
            if len(ids) > 1:
                yield rows(ids[:-1], _compared(texts))
            yield rows(ids[-1:], blank, 1, texts[-1])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found = _compared([row["text"], row["following"]])[0]
                yield pa.RecordBatch.from_pydict({"doc_id": [row["doc_id"]], **{n: [v] for n, v in zip(_NAMES, found)}}, schema=schema_of_result)

    kinds = {"bigint": pa.int64(), "string": pa.string(), "double": pa.float64()}
    schema_of_result = pa.schema([("doc_id", pa.int64()), *((n, kinds[c.split()[1]]) for n, c in zip(_NAMES, _COLUMNS.split(", ")))])
    schema = pa.schema([*schema_of_result, ("task", pa.int32()), ("edge", pa.int32()), ("text", pa.string())])

    tasks = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        documents.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).alias("text"))
        .repartitionByRange(tasks, "doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    done = stored(ordered.mapInArrow(compare, f"doc_id bigint, {_COLUMNS}, task int, edge int, text string"), "phrases")
    # Two rows for each task, so that this window is small whatever the corpus.
    order = Window.orderBy("task", "edge")
    edges = done.where("edge is not null").select(
        "doc_id", "text", "edge", F.coalesce(F.lead("text").over(order), F.first("text").over(order)).alias("following")
    )
    crossing = edges.where("edge = 1").select("doc_id", "text", "following").mapInArrow(join, f"doc_id bigint, {_COLUMNS}")
    return done.where("edge is null").select("doc_id", *_NAMES).unionByName(crossing)
