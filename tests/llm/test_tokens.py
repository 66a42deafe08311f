"""Token ids equal those of the tokenizer libraries on whole texts, and token files read back what was written."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from recordflow.llm.sentencepiece_codec import codes_of, encode_documents
from recordflow.llm.token_files import read_corpus, write_corpus
from recordflow.llm.word_codes import ByteLevelCodes

ODD_TEXTS = [
    None, "", " ", "a", " a", "a ", "a  b", "\n x", "\t\ta \n b  c", "it's 'tis don't l'été «x»", "a　 b\xa0c", "x <|endoftext|> y",
    "12 3a 4,5", "a_b __ c", "a ́b", "x\x1c y \x1cz", "end.\nStart, again.\nThen", "日本語 😀 é ü", "word " * 3000, "x" * 5000, "a\n\nb\r\n c",
]


@pytest.fixture(scope="session")
def tokenizer_dir():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


@pytest.fixture(scope="session")
def byte_level(tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    return ByteLevelCodes(path), Tokenizer.from_file(path)


@settings(max_examples=300, deadline=None)
@given(text=st.text(alphabet=st.sampled_from("ab é'.,!_1²\n\t \xa0\x1cßÅ日"), max_size=40))
def test_byte_level_ids_equal_whole_text(byte_level, text):
    codes, whole = byte_level
    assert codes.encode(text) == codes.pack(whole.encode(text, add_special_tokens=False).ids)


def test_names_of_special_tokens(byte_level, tokenizer_dir):
    """They give the token itself, as the library does, unless they are to be ordinary text."""
    codes, whole = byte_level
    plain = ByteLevelCodes(os.path.join(tokenizer_dir, "byte_bpe_50k.json"), plain_names=True)
    for text in ("a <|endoftext|> b", "<|endoftext|>", "x<|endoftext|><|endoftext|>y  z", "<|endoftext"):
        ids = whole.encode(text, add_special_tokens=False).ids
        assert codes.encode(text) == codes.pack(ids) and (50256 in ids) == ("|>" in text)
        assert len(plain.encode(text)) // plain.width >= 5
    assert len(codes.encode("a <|endoftext|> b")) // codes.width == 4


@settings(max_examples=300, deadline=None)
@given(text=st.text(alphabet=st.sampled_from("ab é'.,!_1²\n\t \xa0▁ßÅ日"), max_size=40))
def test_rebuilt_sentencepiece_equals_the_library(tokenizer_dir, text):
    path = os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    codes = codes_of(path)
    ids, misses = codes.encode_batch([text])[0]
    assert ids == codes.pack(codes.reference.encode(text)) and misses == 0
    assert codes.tokenizer.encode(text).ids == codes.reference.encode(text)
    assert codes.decode(ids) == codes.reference.decode(codes.reference.encode(text))


def test_sentencepiece_documents(spark, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    rows = [(i, text, "x") for i, text in enumerate(ODD_TEXTS)] + [(1, "a", "x"), (None, "no id", None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    got = {(r.doc_id, bytes(r.token_ids)) for r in encode_documents(frame, path).collect()}
    reference = sentencepiece.SentencePieceProcessor(model_file=path)
    assert got == {(i, np.array(reference.encode(text or ""), "<u2").tobytes()) for i, text, _ in rows}
    assert encode_documents(frame.where("text is null or text not like '%▁%'"), path).where("not round_trip").count() == 0
    assert encode_documents(frame.limit(0), path).count() == 0


def test_token_files_round_trip(spark, tokenizer_dir, tmp_path, byte_level):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    rows = [(7 * i % 101, text) for i, text in enumerate(ODD_TEXTS)]
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    folder = str(tmp_path / "corpus")
    write_corpus(frame, folder, path, end_id=2)
    start, want = 0, []
    for key, text in sorted(rows):
        ids = byte_level[1].encode(text or "", add_special_tokens=False).ids + [2]
        want.append((key, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(tuple(r) for r in read_corpus(spark, folder).collect()) == want


def test_token_files_of_no_documents_and_of_equal_or_missing_ids(spark, tokenizer_dir, tmp_path):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    frame = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "c")], "doc_id long, text string")
    write_corpus(frame, str(tmp_path / "some"), path, end_id=2)
    got = read_corpus(spark, str(tmp_path / "some")).orderBy("start").collect()
    assert [r.doc_id for r in got] == [None, 1, 1] and [r.start for r in got] == [0, 2, 5]
    write_corpus(frame.where(F.lit(False)), str(tmp_path / "none"), path, end_id=2)
    assert read_corpus(spark, str(tmp_path / "none")).count() == 0
