"""Ready-made jobs over a folder of corpus tables, each ``job(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm import exact_duplicates, language_id, mixing, passages, phrases, secret_scan, sentencepiece_codec, simhash, token_alignment, token_files, vector_search
from recordflow.session import job_dir
from recordflow.sources.exports import read_table

# The id that closes each document in token files.
END_ID = 2


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document with a SentencePiece model run by the ``tokenizers`` library."""
    return sentencepiece_codec.encode_documents(read_table(spark, data_dir, "documents"), tokenizer_path("piece_bpe_32k.model"))


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as memory-mapped token files and return each document's place, as read back."""
    folder = job_dir(spark, "token_files")
    token_files.write_corpus(read_table(spark, data_dir, "documents"), folder, tokenizer_path("byte_bpe_50k.json"), END_ID)
    return token_files.read_corpus(spark, folder)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, by SimHash fingerprints of four-word shingles."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=4, max_distance=4)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of equal texts of every document; the latest document of each group stays."""
    return exact_duplicates.exact_duplicates(read_table(spark, data_dir, "documents"), keep="largest")


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document, and how usual those links are in the corpus."""
    found = token_alignment.align_documents(
        read_table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")
    )
    digest = F.when(F.col("n_a") == 0, "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    counted = token_alignment.with_corpus_counts(found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "links", digest))
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language by byte contexts learned from four fifths of the labelled documents."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language_id.train(documents.where(~held_out))
    found = language_id.predict(documents.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets and linked parts of credentials in every document."""
    return secret_scan.report(secret_scan.find_secrets(read_table(spark, data_dir, "documents")))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents repeated so that small sources weigh more, in random order."""
    documents = read_table(spark, data_dir, "documents")
    return mixing.mix(documents, mixing.source_rates(documents))


def phrase_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited text, with their likeness."""
    return phrases.compare_neighbours(read_table(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five closest embeddings, by inner product, of every fiftieth one."""
    rows = read_table(spark, data_dir, "embeddings")
    vectors = rows.select("vec_id", vector_search.whole_numbers(F.col("embedding"), 256).alias("vector"))
    return vector_search.top_products(vectors, vectors.where(F.col("vec_id") % 50 == 0), 5)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that a document shares with an earlier one."""
    return passages.shared_passages(read_table(spark, data_dir, "documents"))
