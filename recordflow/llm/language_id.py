"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts of up to ``ORDER`` bytes with the counts of the bytes that
followed them. A byte's code length under a language is that of prediction by partial matching: in the
longest known context the byte has its share of the count, or the model pays for an escape and tries the
next shorter context, down to all bytes alike. Counts are frozen after training, so a byte's cost depends
on the bytes before it only; the costs of all known strings of ``ORDER + 1`` bytes are worked out once
and each text is scored by table look-ups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

ORDER = 4
UNDETERMINED = "und"
# Documents of each language, on average, that the byte contexts are learned from. The model's size, and
# with it what is collected and broadcast, is bounded by this number and not by the corpus.
TRAINING_DOCUMENTS = 1_000
# Best code length, in bits a byte, beyond which a text is in no learned language. Prose in a learned language
# takes 2 to 3, other languages in the same letters about 10, random letters and other scripts more than 12.
MOST_BITS = 6.0
# Bits that a text may take beyond that, whatever its length: a typing error or a key of twenty characters
# weighs much among a few words and little in a longer text.
SPARE_BITS = 200
MOST_BITS_SHORT = 12.0  # a byte, however short the text

# Bytes as the model sees them: digits alike, and ASCII punctuation and white space as a space.
_SEEN = bytes(
    c if c >= 128 or chr(c).isalpha() else ord("0") if chr(c).isdigit() else ord(" ") for c in range(256)
)
_STEP = 2_000_000  # bytes scored at a time


def _prepared(text: str) -> bytes:
    words = text.lower().encode(errors="replace").translate(_SEEN).split()
    return b" " * ORDER + b" ".join(words)


def _strings(data: np.ndarray) -> np.ndarray:
    """Every run of ORDER + 1 bytes as one integer, first byte highest."""
    out = np.zeros(max(0, len(data) - ORDER), np.int64)
    for i in range(ORDER + 1):
        out = out << 8 | data[i : i + len(out)]
    return out


class Table:
    """Sorted integer keys with a row of numbers each, found through a hash table."""

    def __init__(self, keys: np.ndarray, rows: np.ndarray) -> None:
        self.rows = np.vstack([rows, np.zeros((1, rows.shape[1]), rows.dtype)])
        self.bits = max(10, int(len(keys) * 4).bit_length())
        self.slots = np.full(1 << self.bits, -1, np.int64)
        self.where = np.full(1 << self.bits, len(keys), np.int32)
        left = np.arange(len(keys), dtype=np.int32)
        at = self._slot(keys)
        while len(left):  # each free slot takes one of the keys that want it; the others go on
            free = self.slots[at] == -1
            self.where[at[free]] = left[free]
            won = np.zeros(len(left), bool)
            won[free] = self.where[at[free]] == left[free]
            self.slots[at[won]] = keys[left[won]]
            left, at = left[~won], (at[~won] + 1) & (1 << self.bits) - 1

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row number of each key, places of those that are absent: they have the last row, of zeros)."""
        at = self._slot(keys)
        held = self.slots[at]
        found = np.where(held == keys, self.where[at], len(self.rows) - 1)
        absent = [np.flatnonzero(held == -1)]
        left = np.flatnonzero((held != keys) & (held != -1))
        at = at[left]
        while len(left):
            at = (at + 1) & (1 << self.bits) - 1
            held = self.slots[at]
            hit = held == keys[left]
            found[left[hit]] = self.where[at[hit]]
            absent.append(left[held == -1])
            on = ~hit & (held != -1)
            left, at = left[on], at[on]
        return found, np.concatenate(absent)


class ContextModel:
    """The byte-context trees of all languages, as tables of code lengths in bits."""

    def __init__(self, languages: list[str], keys: np.ndarray, language: np.ndarray, counts: np.ndarray) -> None:
        """keys: strings of ORDER + 1 bytes; language: index of the language; counts: how often each occurs there."""
        self.languages = languages
        self.costs: list[Table] = []
        self.escapes: list[Table] = []
        below = None
        for order in range(ORDER + 1):
            strings, at = np.unique(keys & (1 << 8 * (order + 1)) - 1, return_inverse=True)
            seen = np.zeros((len(strings), len(languages)))
            np.add.at(seen, (at, language), counts)
            contexts, at = np.unique(strings >> 8, return_inverse=True)
            total, kinds = (np.zeros((len(contexts), len(languages))) for _ in range(2))
            np.add.at(total, at, seen)
            np.add.at(kinds, at, seen > 0)
            with np.errstate(divide="ignore", invalid="ignore"):
                escape = np.where(total > 0, np.log2((total + kinds) / kinds), 0)
                cost = np.log2((total + kinds)[at] / seen)
            shorter = below[np.searchsorted(known, strings & (1 << 8 * order) - 1)] if order else np.full((1, len(languages)), 8.0)
            cost = np.where(seen > 0, cost, escape[at] + shorter)
            self.costs.append(Table(strings, cost.astype(np.float32)))
            self.escapes.append(Table(contexts, escape.astype(np.float32)))
            below, known = cost, strings

    def lengths(self, texts: list[str]) -> np.ndarray:
        """Code length of each text in bits, a column for each language."""
        coded = [_prepared(text) for text in texts]
        out = np.zeros((len(texts), len(self.languages)))
        start = 0
        while start < len(coded):
            end, size = start, 0
            while end < len(coded) and (end == start or size + len(coded[end]) <= _STEP):
                size += len(coded[end])
                end += 1
            if end == start + 1 and size > 2 * _STEP:  # a very long text, in pieces
                for at in range(0, size - ORDER, _STEP):
                    out[start] += self._sums([coded[start][at : at + _STEP + ORDER]])[0]
            else:
                out[start:end] = self._sums(coded[start:end])
            start = end
        return out

    def _sums(self, coded: list[bytes]) -> np.ndarray:
        keys = _strings(np.frombuffer(b"".join(coded), np.uint8).astype(np.int64))
        ends = np.cumsum([len(text) for text in coded]) - ORDER
        found, left = self.costs[ORDER].find(keys)
        bits = self.costs[ORDER].rows[found]
        for order in range(ORDER, 0, -1):  # strings that no language has: escape, and look for a shorter one
            if not len(left):
                break
            bits[left] += self.escapes[order].rows[self.escapes[order].find(keys[left] >> 8 & (1 << 8 * order) - 1)[0]]
            found, absent = self.costs[order - 1].find(keys[left] & (1 << 8 * order) - 1)
            bits[left] += self.costs[order - 1].rows[found]
            left = left[absent]
        if len(left):
            bits[left] += self.escapes[0].rows[0] + 8
        total = np.vstack([np.zeros((1, bits.shape[1])), np.cumsum(bits, axis=0, dtype=np.float64)])
        starts = np.concatenate([[0], ends[:-1] + ORDER])
        return total[ends] - total[starts]

    def predict(self, texts: list[str | None]) -> list[tuple[str, float, float]]:
        """(language, its share of the probability, bits a byte) of each text."""
        out = [(UNDETERMINED, 0.0, 0.0)] * len(texts)
        spoken = [i for i, text in enumerate(texts) if text and any(map(str.isalpha, text))]
        if spoken and self.languages:
            bits = self.lengths([texts[i] for i in spoken])
            best = bits.argmin(axis=1)
            least = bits.min(axis=1)
            share = 1 / np.exp2(np.maximum(least[:, None] - bits, -1000)).sum(axis=1)
            for k, i in enumerate(spoken):
                out[i] = (self.languages[best[k]], float(share[k]), float(least[k]) / len(texts[i].encode(errors="replace")))
        return out


def train(labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang") -> ContextModel:
    """Learn the byte contexts of every language from whole texts of about ``TRAINING_DOCUMENTS`` documents
    of each, picked by a hash of their ids. Rows without text or language are not used."""
    rows = labelled.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(language_column).alias("language"))
    rows = rows.where("text is not null and language is not null")
    sizes = {row.language: row["count"] for row in rows.groupBy("language").count().collect()}
    if not sizes:
        return ContextModel([], *(np.empty(0, np.int64) for _ in range(3)))
    languages = sorted(sizes)
    part = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / float(1 << 30)
    share = F.create_map(*(F.lit(x) for name in languages for x in (name, min(1.0, TRAINING_DOCUMENTS / sizes[name]))))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts: dict[str, list[bytes]] = {}
            for text, language in zip(*(column.to_pylist() for column in batch.columns)):
                texts.setdefault(language, []).append(_prepared(text))
            for language, coded in texts.items():
                strings = [_strings(np.frombuffer(text, np.uint8).astype(np.int64)) for text in coded]
                keys, counts = np.unique(np.concatenate(strings), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([language] * len(keys)), pa.array(keys), pa.array(counts)], names=["language", "key", "n"])

    sample = rows.where(part < share[F.col("language")]).select("text", "language")
    counted = sample.mapInArrow(count, "language string, key bigint, n bigint").groupBy("language", "key").agg(F.sum("n").alias("n"))
    table = counted.toArrow()
    index = {name: i for i, name in enumerate(languages)}
    return ContextModel(
        languages,
        table.column("key").to_numpy(),
        np.array([index[name] for name in table.column("language").to_pylist()], np.int64),
        table.column("n").to_numpy(),
    )


def is_known(text_column: str = "text") -> Column:
    """Whether a row of ``predict`` is in a learned language."""
    spare = F.lit(float(SPARE_BITS)) / F.greatest(F.octet_length(text_column), F.lit(1))
    return (F.col("lang_pred") != UNDETERMINED) & (F.col("bits_per_byte") <= F.least(F.lit(MOST_BITS_SHORT), MOST_BITS + spare))


def predict(documents: DataFrame, model: ContextModel, text_column: str = "text") -> DataFrame:
    """``documents`` with ``lang_pred``, ``score`` (the language's share of the probability, 0 to 1) and
    ``bits_per_byte``.

    A null text and one without a letter are ``und`` with score 0. All other columns stay as they are; columns
    of these three names are replaced. Nothing is shuffled.
    """
    added = ["lang_pred", "score", "bits_per_byte"]
    documents = documents.drop(*added)
    shared = documents.sparkSession.sparkContext.broadcast(model)
    at = documents.columns.index(text_column)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = zip(*shared.value.predict(batch.column(at).to_pylist()))
                yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, found)], names=[*batch.schema.names, *added])

    schema = StructType([*documents.schema.fields]).add("lang_pred", "string").add("score", "double").add("bits_per_byte", "double")
    return documents.mapInArrow(label, schema)
