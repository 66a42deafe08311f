"""SentencePiece models run by the ``tokenizers`` library, with parity checked against SentencePiece.

The model file is read as the protobuf it is: its normaliser, white-space marker, piece scores, merge
order and byte fallback are rebuilt as a ``tokenizers`` pipeline. Each distinct word is encoded once
per worker by both libraries; where they disagree, the word is counted.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from tokenizers import Regex, Tokenizer, decoders, models, normalizers

from recordflow.llm.word_codes import UnevenSpaces, WordCodes, id_width

MARK = "▁"  # what SentencePiece writes for a space

# Field numbers of the public SentencePiece model format.
PIECE, TRAINER, NORMALIZER = 1, 2, 3
MODEL_TYPE, BYTE_FALLBACK, UNK_ID = 3, 35, 40
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6


@dataclass
class PieceModel:
    """What a SentencePiece model file says."""

    pieces: list[tuple[str, float, int]]
    kind: int
    byte_fallback: bool
    unk_id: int
    character_map: bytes
    dummy_prefix: bool
    squeeze_spaces: bool


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """(field number, value) of a protobuf message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        key = varint()
        if key & 7 == 0:
            yield key >> 3, varint()
        else:
            size = {1: 8, 5: 4}.get(key & 7) or varint()
            yield key >> 3, message[at : at + size]
            at += size


def read_model(path: str) -> PieceModel:
    """Parse a ``.model`` file."""
    with open(path, "rb") as file:
        top = list(_fields(file.read()))
    pieces = []
    for number, value in top:
        if number == PIECE:
            piece = dict(_fields(value))
            pieces.append((piece[1].decode(), struct.unpack("<f", piece.get(2, bytes(4)))[0], piece.get(3, NORMAL)))
    trainer = dict(_fields(next((v for n, v in top if n == TRAINER), b"")))
    rules = dict(_fields(next((v for n, v in top if n == NORMALIZER), b"")))
    return PieceModel(
        pieces=pieces,
        kind=trainer.get(MODEL_TYPE, UNIGRAM),
        byte_fallback=bool(trainer.get(BYTE_FALLBACK, 0)),
        unk_id=trainer.get(UNK_ID, 0),
        character_map=rules.get(2, b""),
        dummy_prefix=bool(rules.get(3, 1)),
        squeeze_spaces=bool(rules.get(4, 1)),
    )


def _merges(model: PieceModel) -> list[tuple[str, str]]:
    """Every way to join two pieces into a third, best piece first."""
    rank = {text: i for i, (text, _, kind) in enumerate(model.pieces) if kind in (NORMAL, USER_DEFINED, UNUSED)}
    merges = []
    for text, score, kind in model.pieces:
        if kind == NORMAL:
            for cut in range(1, len(text)):
                left, right = text[:cut], text[cut:]
                if left in rank and right in rank:
                    merges.append((-score, rank[text], rank[left], rank[right], left, right))
    return [(left, right) for *_, left, right in sorted(merges)]


def rebuild(model: PieceModel) -> Tokenizer:
    """The same tokenizer as a ``tokenizers`` pipeline."""
    if model.kind == UNIGRAM:
        core = models.Unigram([(t, s) for t, s, _ in model.pieces], unk_id=model.unk_id, byte_fallback=model.byte_fallback)
    elif model.kind == BPE:
        vocabulary = {text: i for i, (text, _, _) in enumerate(model.pieces)}
        core = models.BPE(
            vocabulary, _merges(model), unk_token=model.pieces[model.unk_id][0], fuse_unk=True, byte_fallback=model.byte_fallback
        )
    else:
        raise ValueError("only unigram and BPE models are supported")
    tokenizer = Tokenizer(core)
    steps = [normalizers.Precompiled(model.character_map)] if model.character_map else []
    if model.squeeze_spaces:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    if model.dummy_prefix:
        steps.append(normalizers.Prepend(MARK))
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARK)])
    undo = [decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse()]
    tokenizer.decoder = decoders.Sequence(undo + [decoders.Strip(" ", 1, 0)] * model.dummy_prefix)
    return tokenizer


def _spelling(piece: str, kind: int) -> bytes:
    """The bytes that a piece stands for in a text."""
    if kind == BYTE:
        return bytes([int(piece[3:-1], 16)])
    if kind == UNKNOWN:
        return " ⁇ ".encode()
    return b"" if kind == CONTROL else piece.replace(MARK, " ").encode()


def piece_spelling(model_file: str) -> list[bytes]:
    """The bytes of each id of a SentencePiece model."""
    return [_spelling(text, kind) for text, _, kind in read_model(model_file).pieces]


class PieceCodes(WordCodes):
    """Packed ids of whole texts under one SentencePiece model, and the words on which parity failed."""

    def __init__(self, model_file: str) -> None:
        model = read_model(model_file)
        self.tokenizer = rebuild(model)
        self.reference = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.width = id_width(len(model.pieces))
        super().__init__("H" if self.width == 2 else "I")
        crossing = any(MARK in text.lstrip(MARK) for text, _, _ in model.pieces)
        special = any(kind == USER_DEFINED for *_, kind in model.pieces)
        self.by_word = model.dummy_prefix and not (crossing or special or model.character_map or model.squeeze_spaces)
        self.core = self.tokenizer.model
        if model.kind == BPE:
            self.core._resize_cache(0)  # this table is the cache
        self.spelling = [_spelling(text, kind) for text, _, kind in model.pieces]
        self.lead = int(model.dummy_prefix)
        self.unequal: set[str] = set()

    def clear(self) -> None:
        super().clear()
        self.unequal.clear()

    def code_of(self, word: str) -> bytes:
        if MARK in word:  # the same as a space to the model
            raise UnevenSpaces
        ids = [token.id for token in self.core.tokenize(MARK + word)]
        wanted = self.reference.encode(word)
        if ids != wanted:
            self.unequal.add(word)
        return self.pack(ids)

    def encode_batch(self, texts: list[str | None]) -> list[tuple[bytes, int]]:
        """(packed ids, words on which the two libraries disagree) of each text."""
        out: list[tuple[bytes, int] | None] = []
        whole = []
        for text in texts:
            if not text:
                out.append((b"", 0))
                continue
            words = text.split(" ") if self.by_word else None
            try:
                if words is None:
                    raise UnevenSpaces
                packed = b"".join(map(self.__getitem__, words))
                out.append((packed, sum(map(self.unequal.__contains__, words)) if self.unequal else 0))
            except UnevenSpaces:
                whole.append(len(out))
                out.append(None)
        if whole:
            rest = [texts[i] for i in whole]
            for i, ours, wanted in zip(whole, self.tokenizer.encode_batch_fast(rest), self.reference.encode(rest)):
                out[i] = (self.pack(ours.ids), int(ours.ids != wanted))
        return out

    def decode(self, packed: bytes) -> str:
        """The text of packed ids: the pieces' bytes in order, without the space put before the text."""
        spelt = b"".join(map(self.spelling.__getitem__, memoryview(packed).cast(self.item_code)))
        return spelt[self.lead if spelt.startswith(b" ") else 0 :].decode(errors="replace")


@lru_cache(maxsize=2)
def codes_of(model_file: str) -> PieceCodes:
    """One table of words per worker process and model."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "true")
    return PieceCodes(model_file)


def encode_documents(documents: DataFrame, model_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every text and decode it again.

    Returns ``id_column``, ``token_ids`` (unsigned little-endian ids, 2 bytes each for up to 65,536 pieces,
    else 4, as the rebuilt pipeline gives them), ``n_tokens``, ``parity_misses`` (words, or the whole text where it
    has runs of spaces, on which SentencePiece itself gives other ids) and ``round_trip`` (whether decoding gives
    the text back). A null or empty text has no ids. Rows stay where they are: nothing is shuffled, and repeated rows are encoded alike.
    ``model_file`` must be readable on every executor.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = codes_of(model_file)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                texts = part.column(1).to_pylist()
                packed, misses = zip(*codes.encode_batch(texts))
                decoded = map(codes.decode, packed)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        pa.array(packed, pa.binary()),
                        pa.array([len(ids) // codes.width for ids in packed], pa.int64()),
                        pa.array(misses, pa.int64()),
                        pa.array([(text or "") == again for text, again in zip(texts, decoded)], pa.bool_()),
                    ],
                    names=[id_column, "token_ids", "n_tokens", "parity_misses", "round_trip"],
                )

    kind = documents.schema[id_column].dataType.simpleString()
    return documents.select(id_column, text_column).mapInArrow(
        encode, f"`{id_column}` {kind}, token_ids binary, n_tokens bigint, parity_misses bigint, round_trip boolean"
    )
