"""How the tokens of two tokenizers correspond, in every document and over the whole corpus.

Wherever a token that starts with a space begins at the same byte in both, the text can be cut: no token of either reaches
across. Such windows repeat all the time, so a worker aligns each once and looks it up afterwards. Where neither tokenizer
joins a word with what stands before it, the words are the windows, and a text needs no more than their numbers. Other
texts are encoded whole and cut between tokens. Counts of linked ids are summed by Spark and joined back to the documents'
own links.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, compress, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import pre_tokenizers

from recordflow.llm.sentencepiece_codec import BPE, MARK, USER_DEFINED, PieceModel, piece_spelling, read_model
from recordflow.llm.word_codes import ByteLevelCodes, id_width
from recordflow.session import stored

# Documents aligned at a time by one task.
STEP = 200
# Windows that a worker remembers, and words of texts that are encoded whole: some 100 MB. Full tables are emptied, which
# never changes a result.
WORD_LIMIT = 50_000
WINDOW_LIMIT = 300_000
# Linked id pairs that are sent to all executors, some 200 MB. Beyond, only those in a thousandth of all links are.
BROADCAST_PAIRS = 4_000_000
# The number of a word that is no window by itself.
NO_WINDOW = -1


def keeps_words_apart(model: PieceModel) -> bool:
    """Whether the pieces of a text are those of its words, if each follows one space or the end of a line."""
    changes = model.character_map or model.squeeze_spaces or not model.dummy_prefix
    return model.kind == BPE and not changes and not any(
        kind == USER_DEFINED or MARK in text.lstrip(MARK) or "\n" in text for text, _, kind in model.pieces
    )


def byte_level_spelling(vocabulary: dict[str, int]) -> list[bytes]:
    """The bytes of each id of a byte-level vocabulary. Its alphabet writes printable Latin-1 characters as themselves and
    the other bytes, in order, as the characters that follow Latin-1."""
    letters = sorted(pre_tokenizers.ByteLevel.alphabet())
    own = {letter: ord(letter) for letter in letters if ord(letter) < 256}
    others = sorted(set(range(256)) - set(own.values()))
    byte_of = own | dict(zip((letter for letter in letters if letter not in own), others))
    spelling = [b""] * (max(vocabulary.values()) + 1)
    for token, number in vocabulary.items():
        # Special tokens may hold letters outside the alphabet; ordinary texts never give them.
        spelling[number] = bytes(byte_of[letter] for letter in token) if byte_of.keys() >= set(token) else token.encode()
    return spelling


class Side:
    """The tokens of one tokenizer: their bytes, lengths, which start with a space, and their ids as text."""

    def __init__(self, spelling: list[bytes], width: int) -> None:
        self.spelling = spelling
        self.width = width
        self.lengths = np.array([len(word) for word in spelling], np.int64)
        self.spaced = np.array([word.startswith(b" ") for word in spelling])
        self.written = {mark: np.array([f"{n}{mark}" for n in range(len(spelling))], object) for mark in ",|;\n"}

    def ids(self, packed: bytes) -> np.ndarray:
        return np.frombuffer(packed, f"<u{self.width}")

    def word_starts(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which tokens but the first start with a space, and at what byte."""
        starts = np.flatnonzero(self.spaced[ids[1:]]) + 1
        return starts, np.cumsum(self.lengths[ids])[starts - 1]

    def pack(self, ids: list[int]) -> bytes:
        return array("H" if self.width == 2 else "I", ids).tobytes()

    def spells(self, ids: np.ndarray, text: bytes) -> bool:
        return b"".join(map(self.spelling.__getitem__, ids.tolist())) == text

    def spelt(self, ids: np.ndarray, counts: np.ndarray, words: list[bytes]) -> np.ndarray:
        """Which words their tokens give back. All tokens are laid end to end, ``counts`` for each word."""
        ends = np.cumsum(counts)
        totals = np.concatenate([[0], np.cumsum(self.lengths[ids])])
        sizes = np.fromiter(map(len, words), np.int64)
        same = totals[ends] - totals[ends - counts] == sizes
        written = b"".join(map(self.spelling.__getitem__, ids[np.repeat(same, counts)].tolist()))
        other = np.flatnonzero(np.frombuffer(written, np.uint8) != np.frombuffer(b"".join(compress(words, same)), np.uint8))
        same[np.flatnonzero(same)[np.searchsorted(np.cumsum(sizes[same]), other, side="right")]] = False
        return same


# The packed ids of a window under either tokenizer.
IdWindow = tuple[bytes, bytes]


class Windows:
    """Aligned windows, each known by its word or by its ids under both tokenizers."""

    def __init__(self, codes: ByteLevelCodes, pieces: SentencePieceProcessor, a: Side, b: Side, by_word: bool) -> None:
        self.codes, self.pieces = codes, pieces
        self.a, self.b = a, b
        self.by_word = by_word
        self.clear()

    def clear(self) -> None:
        self.numbers: dict[str | IdWindow, int] = {}
        self.groups: list[str] = []
        self.counts = array("q")  # tokens of either side and groups, window after window
        self.links = array("q")  # linked ids as one number, window after window
        self.ends = array("q", [0])

    def of(self, texts: list[str | None]) -> list[np.ndarray]:
        """The numbers of each text's windows, in order; none if either side's tokens do not spell it."""
        words = [text.replace("\n", " \n").split(" ") if text and self.by_word else [] for text in texts]
        self.learn(set().union(*words).difference(self.numbers))
        found = [np.fromiter(map(self.numbers.__getitem__, line), np.int64, len(line)) for line in words]
        rest = [n for n, text in enumerate(texts) if text and not (len(found[n]) and found[n].min() > NO_WINDOW)]
        encoded = self.pieces.encode([texts[n] for n in rest], num_threads=1)
        cuts = [self.cut(self.codes.encode(" " + texts[n]), self.b.pack(ids), (" " + texts[n]).encode()) for n, ids in zip(rest, encoded)]
        new = [window for window in dict.fromkeys(chain.from_iterable(cuts)) if window not in self.numbers]
        packed = [[window[side] for window in new] for side in (0, 1)]
        ids_a, ids_b = (side.ids(b"".join(parts)) for side, parts in zip((self.a, self.b), packed))
        counts_a, counts_b = (np.fromiter(map(len, parts), np.int64) // side.width for side, parts in zip((self.a, self.b), packed))
        self.align(new, ids_a, counts_a, ids_b, counts_b)
        for n, cut in zip(rest, cuts):
            found[n] = np.fromiter(map(self.numbers.__getitem__, cut), np.int64, len(cut))
        return found

    def learn(self, words: set[str]) -> None:
        """Align new words. Each has a space before it or begins with the end of a line; with other white space it is no window."""
        single = [word for word in words if word.split() == [word.removeprefix("\n")] and MARK not in word]
        self.numbers.update(dict.fromkeys(words, NO_WINDOW))
        if not single:
            return
        # The end of a line has no space before it: the token of the one that is always put there is left out.
        pieces = [ids[1:] if word[0] == "\n" else ids for word, ids in zip(single, self.pieces.encode(single, num_threads=1))]
        packed = [self.codes.encode(word) if word[0] == "\n" else self.codes.code_of(word) for word in single]
        texts = [(word if word[0] == "\n" else " " + word).encode() for word in single]
        ids_a, ids_b = self.a.ids(b"".join(packed)), np.fromiter(chain.from_iterable(pieces), np.int64)
        counts_a, counts_b = np.fromiter(map(len, packed), np.int64) // self.a.width, np.fromiter(map(len, pieces), np.int64)
        good = self.a.spelt(ids_a, counts_a, texts) & self.b.spelt(ids_b, counts_b, texts)
        self.align(
            list(compress(single, good)), ids_a[np.repeat(good, counts_a)], counts_a[good], ids_b[np.repeat(good, counts_b)], counts_b[good]
        )

    def cut(self, packed_a: bytes, packed_b: bytes, text: bytes) -> list[IdWindow]:
        """The windows of a text, in order; none if either side's tokens do not spell it."""
        ids_a, ids_b = self.a.ids(packed_a), self.b.ids(packed_b)
        if not (self.a.spells(ids_a, text) and self.b.spells(ids_b, text)):
            return []
        starts_a, places_a = self.a.word_starts(ids_a)
        starts_b, places_b = self.b.word_starts(ids_b)
        at = np.searchsorted(places_b, places_a)
        shared = at < len(places_b)
        shared[shared] = places_b[at[shared]] == places_a[shared]
        cuts_a = [0, *(starts_a[shared] * self.a.width).tolist(), len(packed_a)]
        cuts_b = [0, *(starts_b[at[shared]] * self.b.width).tolist(), len(packed_b)]
        parts_a = map(packed_a.__getitem__, map(slice, cuts_a, cuts_a[1:]))
        parts_b = map(packed_b.__getitem__, map(slice, cuts_b, cuts_b[1:]))
        return list(zip(parts_a, parts_b))

    def align(self, new: list[str | IdWindow], ids_a: np.ndarray, counts_a: np.ndarray, ids_b: np.ndarray, counts_b: np.ndarray) -> None:
        """Align new windows, all at once, whose tokens are laid end to end: so many of either side for each.

        Both sides of a window have equally many bytes, so the sides meet at its end, and between two neighbouring ends of
        tokens, of either side, lies just one pair of overlapping tokens.
        """
        if not new:
            return
        ends_a, ends_b = np.cumsum(self.a.lengths[ids_a]), np.cumsum(self.b.lengths[ids_b])
        window_ends = ends_a[np.cumsum(counts_a) - 1]
        ends = np.union1d(ends_a, ends_b)
        linked = ids_a[np.searchsorted(ends_a, ends)].astype(np.int64) * len(self.b.spelling) + ids_b[np.searchsorted(ends_b, ends)]
        group_ends = np.intersect1d(ends_a, ends_b, assume_unique=True)

        # All ids in the order in which groups name them, each with the mark that follows it.
        group_a, group_b = np.searchsorted(group_ends, ends_a), np.searchsorted(group_ends, ends_b)
        written_a = np.where(ends_a == group_ends[group_a], self.a.written["|"][ids_a], self.a.written[","][ids_a])
        closed = np.where(np.isin(ends_b, window_ends), self.b.written["\n"][ids_b], self.b.written[";"][ids_b])
        written_b = np.where(ends_b == group_ends[group_b], closed, self.b.written[","][ids_b])
        order = np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")
        self.numbers.update(zip(new, range(len(self.groups), len(self.groups) + len(new))))
        self.groups += "".join(np.concatenate([written_a, written_b])[order].tolist()).split("\n")[:-1]
        counts = np.stack([counts_a, counts_b, np.diff(np.searchsorted(group_ends, window_ends) + 1, prepend=0)], axis=1)
        self.counts.frombytes(counts.tobytes())
        self.ends.frombytes((np.searchsorted(ends, window_ends) + 1 + len(self.links)).tobytes())
        self.links.frombytes(linked.tobytes())


@lru_cache(maxsize=1)
def windows_of(byte_level_file: str, piece_file: str) -> Windows:
    """Both tokenizers and the windows aligned so far, once per worker process."""
    a, b = ByteLevelCodes(byte_level_file, WORD_LIMIT, plain_names=True), SentencePieceProcessor(model_file=piece_file)
    sides = Side(byte_level_spelling(a.tokenizer.get_vocab()), a.width), Side(piece_spelling(piece_file), id_width(len(b)))
    return Windows(a, b, *sides, by_word=a.by_word and not a.names and keeps_words_apart(read_model(piece_file)))


def align_documents(
    documents: DataFrame, byte_level_file: str, piece_file: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Align the tokens of a byte-level BPE file (A) with those of a SentencePiece model (B) in every text.

    Both read the text with a space before it, and names of special tokens as ordinary text. Returns ``id_column``, ``n_a`` and
    ``n_b`` (tokens), ``n_groups``, ``n_links``, ``groups`` (the smallest pieces that both sides cut out alike, as
    ``a1,a2|b1;a3|b2,b3``) and ``links`` (each pair of ids whose tokens overlap, with the number of times). A text that is
    null or empty, or that either side does not give back byte for byte, has no tokens: zeros, no groups, no links. Every row is
    aligned by itself, so ids may be null or repeated. Both files must be readable on every executor.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = windows_of(byte_level_file, piece_file)
        for batch in batches:
            for at in range(0, batch.num_rows, STEP):
                part = batch.slice(at, STEP)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *_summed(windows, windows.of(part.column(1).to_pylist()))],
                    names=[id_column, "n_a", "n_b", "n_groups", "n_links", "groups", "links"],
                )
                if len(windows.numbers) > WINDOW_LIMIT:
                    windows.clear()

    kind = documents.schema[id_column].dataType.simpleString()
    return documents.select(id_column, text_column).mapInArrow(
        align,
        f"`{id_column}` {kind}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, "
        "links array<struct<a: int, b: int, n: int>>",
    )


def _summed(windows: Windows, found: list[np.ndarray]) -> list[pa.Array]:
    """Tokens, groups, links, the text of the groups and the different links of documents, from the windows of each."""
    count = len(found)
    met = np.concatenate(found)
    lengths = [len(numbers) for numbers in found]
    document = np.repeat(np.arange(count), lengths)
    ends = np.array(windows.ends)
    sizes = ends[met + 1] - ends[met]
    # Each window's run of links, laid one after the other.
    places = np.arange(sizes.sum()) + np.repeat(ends[met] - (np.cumsum(sizes) - sizes), sizes)
    pairs = len(windows.a.spelling) * len(windows.b.spelling)
    different, times = np.unique(np.repeat(document, sizes) * pairs + np.array(windows.links)[places], return_counts=True)
    owner, pair = np.divmod(different, pairs)
    fields = [pa.array(column.astype(np.int32)) for column in (*np.divmod(pair, len(windows.b.spelling)), times)]
    groups = map(windows.groups.__getitem__, met.tolist())
    return [
        *(pa.array(np.bincount(document, column, count).astype(np.int64)) for column in np.array(windows.counts).reshape(-1, 3)[met].T),
        pa.array(np.bincount(document, sizes, count).astype(np.int64)),
        pa.array([";".join(islice(groups, length)) for length in lengths]),
        pa.ListArray.from_arrays(
            pa.array(np.searchsorted(owner, np.arange(count + 1)).astype(np.int32)), pa.StructArray.from_arrays(fields, ["a", "b", "n"])
        ),
    ]


def with_corpus_counts(aligned: DataFrame, broadcast_pairs: int = BROADCAST_PAIRS) -> DataFrame:
    """Compare each document's links with those of the whole corpus.

    ``aligned`` has ``links`` as ``align_documents`` gives them; its other columns are kept. A pair's count is the number of
    links between its two ids in all documents. ``n_best`` is how many of a document's links have the highest count that their
    B id has with any A id, ties included, and ``count_sum`` the sum of the counts of its links. Both are 0 without links.
    """
    rows = stored(aligned.withColumn("row", F.monotonically_increasing_id()), "token_alignment")
    links = rows.select("row", F.explode("links").alias("link")).select("row", "link.*")
    counts = links.groupBy("a", "b").agg(F.sum("n").alias("count"))
    best = F.col("count") == F.max("count").over(Window.partitionBy("b"))
    counts = stored(counts.withColumn("best", best), "token_alignment")

    size, total = counts.agg(F.count("*"), F.sum("count")).first()
    if size <= broadcast_pairs:
        counted = links.join(F.broadcast(counts), ["a", "b"])
    else:  # send only the pairs that would make a shuffle uneven: at most a thousand
        common = counts.where(F.col("count") * 1000 >= total)
        rest = links.join(F.broadcast(common), ["a", "b"], "left_anti").join(counts, ["a", "b"])
        counted = links.join(F.broadcast(common), ["a", "b"]).unionByName(rest)
    sums = counted.groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("count")).alias("count_sum")
    )
    zero = [F.coalesce(name, F.lit(0).cast("bigint")).alias(name) for name in ("n_best", "count_sum")]
    return rows.join(sums, "row", "left").select(*(name for name in aligned.columns if name != "links"), *zero)
