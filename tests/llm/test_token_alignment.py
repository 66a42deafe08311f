"""Aligned tokens against a plain byte-by-byte alignment of what the two libraries give for whole texts."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from recordflow.llm import corpus_jobs, token_alignment

BYTE_LEVEL, PIECES = corpus_jobs.tokenizer_path("byte_bpe_50k.json"), corpus_jobs.tokenizer_path("piece_bpe_32k.model")


def byte_of_letter() -> dict[str, int]:
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}


@pytest.fixture(scope="module")
def libraries():
    tokenizer = Tokenizer.from_file(BYTE_LEVEL)
    tokenizer.encode_special_tokens = True
    return tokenizer, sentencepiece.SentencePieceProcessor(model_file=PIECES), byte_of_letter()


def plain(text, libraries):
    """(A ids, B ids, groups, links) by marking every byte with the tokens that cover it."""
    tokenizer, pieces, letters = libraries
    if not text:
        return [], [], "", Counter()
    ids_a, ids_b = tokenizer.encode(" " + text, add_special_tokens=False).ids, pieces.encode(text)
    spelt_a = [bytes(letters[c] for c in tokenizer.id_to_token(i)) for i in ids_a]
    spelt_b = [
        bytes([int(p[3:-1], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode() for i in ids_b for p in [pieces.id_to_piece(i)]
    ]
    if not b"".join(spelt_a) == b"".join(spelt_b) == (" " + text).encode():
        return [], [], "", Counter()
    owner_a = [n for n, word in enumerate(spelt_a) for _ in word]
    owner_b = [n for n, word in enumerate(spelt_b) for _ in word]
    links = Counter((ids_a[a], ids_b[b]) for a, b in set(zip(owner_a, owner_b)))
    groups, group_a, group_b = [], [], []
    for at, (a, b) in enumerate(zip(owner_a, owner_b)):
        last_a, last_b = at + 1 == len(owner_a) or owner_a[at + 1] != a, at + 1 == len(owner_b) or owner_b[at + 1] != b
        group_a += [str(ids_a[a])] * last_a
        group_b += [str(ids_b[b])] * last_b
        if last_a and last_b:
            groups.append(",".join(group_a) + "|" + ",".join(group_b))
            group_a, group_b = [], []
    return ids_a, ids_b, ";".join(groups), links


ODD = [
    None, "", " ", "\n", "  two  spaces\n\n and lines ", "a<|endoftext|> b </s> <unk> <0x41>", "▁ is the mark", "½ ﬁ Ⅷ é é",
    "日本語 のテキスト", "emoji 👩‍👩‍👧 and \x00 \t tabs", "word " * 30_000, "x" * 5_000, "antidisestablishmentarianism's don't", "same", "same",
]


def test_odd_texts_equal_a_plain_alignment(spark, libraries):
    rows = [(None if n == 3 else n // 2, text, "kept apart", 5) for n, text in enumerate(ODD)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, groups string, n_a int")
    found = token_alignment.align_documents(docs.coalesce(1), BYTE_LEVEL, PIECES).collect()
    assert [row["doc_id"] for row in found] == [row[0] for row in rows]
    for text, row in zip(ODD, found):
        ids_a, ids_b, groups, links = plain(text, libraries)
        assert (row["n_a"], row["n_b"], row["groups"]) == (len(ids_a), len(ids_b), groups), repr(text)[:50]
        assert {(link["a"], link["b"]): link["n"] for link in row["links"]} == links
        assert row["n_groups"] == (groups.count(";") + 1 if groups else 0) and row["n_links"] == sum(links.values())
    assert token_alignment.align_documents(docs.limit(0), BYTE_LEVEL, PIECES).collect() == []


def test_words_between_odd_white_space_equal_a_plain_alignment(spark, libraries):
    """Made-up texts of words, marks and white space in any order."""
    rng = random.Random(5)
    parts = [" ", " ", "\n", "\t", "\xa0", "▁", "word", "Don't", "'s", "é", "12", "...", "日本", "</s>", " the", " and,"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(1, 9))) for _ in range(800)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for row in token_alignment.align_documents(docs, BYTE_LEVEL, PIECES).collect():
        ids_a, ids_b, groups, links = plain(texts[row["doc_id"]], libraries)
        assert (row["n_a"], row["n_b"], row["groups"]) == (len(ids_a), len(ids_b), groups), repr(texts[row["doc_id"]])
        assert {(link["a"], link["b"]): link["n"] for link in row["links"]} == links


def test_texts_of_known_words_are_not_encoded_again(monkeypatch):
    windows = token_alignment.windows_of(BYTE_LEVEL, PIECES)
    first, again = windows.of(["one word,\nand another one", None])[0], []
    monkeypatch.setattr(windows, "pieces", type("Pieces", (), {"encode": lambda self, texts, num_threads: again.extend(texts) or []})())
    assert windows.of(["one another word,\nand one one"])[0].tolist() == first[[0, 3, 1, 2, 4, 4]].tolist()
    assert again == []


@pytest.mark.parametrize("broadcast_pairs", [token_alignment.BROADCAST_PAIRS, 0])
def test_corpus_counts_equal_a_plain_count(spark, data_root, libraries, broadcast_pairs):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
    docs = docs.unionByName(docs.where("doc_id < 20")).unionByName(docs.limit(1).withColumn("text", F.lit(None).cast("string")))
    aligned = token_alignment.align_documents(docs, BYTE_LEVEL, PIECES)
    got = Counter(map(tuple, token_alignment.with_corpus_counts(aligned, broadcast_pairs).select("doc_id", "n_best", "count_sum").collect()))
    links = [(row["doc_id"], plain(row["text"], libraries)[3]) for row in docs.collect()]
    counts = sum((found for _, found in links), Counter())
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    assert got == Counter(
        (key, sum(n for pair, n in found.items() if counts[pair] == highest[pair[1]]), sum(n * counts[pair] for pair, n in found.items()))
        for key, found in links
    )
