"""From raw documents to token ids: a training corpus in five stages.

Each stage takes ``(spark, documents, data_dir)`` and returns a DataFrame, which is written and read back as the
next stage's documents. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm import language_id, mixing, secret_scan, sentencepiece_codec, simhash
from recordflow.llm.corpus_jobs import tokenizer_path
from recordflow.session import stored
from recordflow.sources.exports import read_table


# The columns that stages read or change.
USED = ("doc_id", "text", "source", "n_chars")


def _narrow(documents: DataFrame) -> DataFrame:
    """The columns in ``USED``, and all others in one, so that no stage meets a name it did not expect."""
    others = [name for name in documents.columns if name not in USED]
    fields = [F.col(f"`{name}`").alias(f"_{at}") for at, name in enumerate(others)]
    return documents.select(*(name for name in documents.columns if name in USED), F.struct(F.lit(None).cast("int").alias("none"), *fields).alias("others"))


def _widened(rows: DataFrame, documents: DataFrame) -> DataFrame:
    """``rows`` with the columns of ``documents`` again."""
    others = {name: F.col(f"others._{at}").alias(name) for at, name in enumerate(name for name in documents.columns if name not in USED)}
    return rows.select(*[others.get(name, name) for name in documents.columns])


def known_languages(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents in a language that the labelled ones speak: texts without a letter go, and those that
    no learned language explains."""
    found = language_id.predict(_narrow(documents), language_id.train(documents))
    return _widened(found.where(language_id.is_known()), documents)


def one_of_each(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates: the one with the smallest id. A row without an id is kept where
    its whole group has none, and of rows with the same id and text one stays."""
    keyed = _narrow(documents).withColumn("_key", F.xxhash64("doc_id", "text"))
    groups = simhash.near_duplicates(keyed, shingle_words=4, max_distance=4, id_column="_key")
    members = groups.select(F.col("doc_id").alias("_key"), "component_id").distinct().join(keyed.select("_key", "doc_id").distinct(), "_key")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "_key"))
    kept = members.groupBy("component_id").agg(first.alias("first")).select("first._key")
    # Rows are the same only if their ids and texts are, and not if merely their keys collide.
    rows = keyed.join(kept, "_key", "left_semi").withColumn("_digest", F.md5("text"))
    return _widened(rows.dropDuplicates(["_key", "doc_id", "_digest"]), documents)


def without_secrets(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Replace every secret, and every linked part of a credential, by a mark. Every row comes back once, whether its id
    is null or repeated."""
    found = secret_scan.find_secrets(documents).where("size(base_spans) + size(linked_spans) > 0")
    spans = found.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), F.concat("base_spans", "linked_spans").alias("_spans"))
    spans = spans.dropDuplicates(["_id", "_hash"])
    text = secret_scan.redacted(F.col("text"), F.coalesce("_spans", F.array().cast(spans.schema["_spans"].dataType)))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64(F.coalesce("text", F.lit(""))) == F.col("_hash"))
    rows = _narrow(documents).join(spans, same, "left").withColumn("text", text)
    return _widened(rows.withColumn("n_chars", F.length("text").cast("bigint")), documents)


def mixed(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents so that small sources weigh more, and shuffle them."""
    return _widened(mixing.mix(_narrow(documents), mixing.source_rates(documents)), documents)


def tokenized(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every document."""
    return sentencepiece_codec.encode_documents(documents, tokenizer_path("piece_bpe_32k.model"))


STAGES = [
    ("language ID", known_languages),
    ("near-duplicates", one_of_each),
    ("secrets", without_secrets),
    ("source mixing", mixed),
    ("tokenization", tokenized),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each result written before the next stage begins."""
    documents = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        documents = stored(stage(spark, documents, data_dir), "corpus_pipeline")
    return documents
