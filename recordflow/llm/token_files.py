"""Tokenized corpora as flat binary files that training code can memory-map.

A corpus is a folder with pairs of files, one pair per task that wrote:

- ``<name>.bin``: the token ids of its documents one after the other, unsigned little-endian integers;
- ``<name>.idx``: three runs of little-endian 64-bit integers: the document count, the document ids in
  ascending order, and one more offset than documents, counted in tokens from the start of the file.

The ``manifest`` table beside them has a row per pair, with its token count and, by a prefix sum over the
pairs, the number of tokens in all pairs before it. A document's place in the whole corpus is that base
plus its offset. A task that is repeated on another executor writes files of a new name; only those in
the manifest belong to the corpus.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.llm.word_codes import ByteLevelCodes

# Documents read or written at a time by one task.
STEP = 2_000
# Stands for a missing document id, which the files cannot hold. It sorts first, like the null it replaces.
NO_ID = -(1 << 63)


@lru_cache(maxsize=2)
def codes_of(tokenizer_file: str) -> ByteLevelCodes:
    """One table of words per worker process and tokenizer."""
    return ByteLevelCodes(tokenizer_file)


def _place(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("/") else f"file:{uri}")


def write_corpus(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Tokenize ``documents`` into a new corpus under ``folder``, in ascending order of the integer ``id_column``.

    Each document gets its ids, special tokens among them where a text holds their names, and then ``end_id``; a null or empty text has ``end_id`` alone. Rows with
    equal ids follow each other in any order, and rows without an id come first. ``folder`` is a path or
    URI that every executor can write, and ``tokenizer_file`` a byte-level BPE file that each can read.
    """
    spark = documents.sparkSession

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = codes_of(tokenizer_file)
        end = codes.pack([end_id])
        name = uuid.uuid4().hex
        store, path = _place(folder)
        ids, ends = [], [0]
        data = None
        for batch in batches:
            for at in range(0, batch.num_rows, STEP):
                part = batch.slice(at, STEP)
                if data is None:
                    data = store.open_output_stream(f"{path}/{name}.bin", buffer_size=1 << 20)
                for key, text in zip(part.column(0).to_pylist(), part.column(1)):
                    packed = codes.encode(text.as_py()) + end
                    data.write(packed)
                    ids.append(key)
                    ends.append(ends[-1] + len(packed) // codes.width)
        if data is not None:
            data.close()
            with store.open_output_stream(f"{path}/{name}.idx") as index:
                index.write(np.array([len(ids), *ids, *ends], "<i8").tobytes())
            yield pa.RecordBatch.from_pydict(
                {"name": [name], "first_id": [ids[0]], "n_docs": [len(ids)], "n_tokens": [ends[-1]], "width": [codes.width]},
                schema=pa.schema([("name", pa.string()), *((c, pa.int64()) for c in ("first_id", "n_docs", "n_tokens", "width"))]),
            )

    store, path = _place(folder)
    store.create_dir(path, recursive=True)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        documents.select(F.coalesce(F.col(id_column).cast("bigint"), F.lit(NO_ID)).alias("id"), F.col(text_column).alias("text"))
        .repartitionByRange(tasks, "id")
        .sortWithinPartitions("id")
    )
    pairs = ordered.mapInArrow(write, "name string, first_id bigint, n_docs bigint, n_tokens bigint, width bigint")
    pairs.write.parquet(f"{folder}/pairs")
    # One row per writing task, so that this window is small whatever the corpus.
    before = Window.orderBy("first_id", "name").rowsBetween(Window.unboundedPreceding, -1)
    written = spark.read.parquet(f"{folder}/pairs")
    written.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0))).write.parquet(f"{folder}/manifest")


def _mapped(store: fs.FileSystem, path: str) -> memoryview:
    """A file's bytes: memory-mapped on a mounted disk, else read from the store."""
    if isinstance(store, fs.LocalFileSystem):
        with pa.memory_map(path) as file:
            return memoryview(file.read_buffer())
    with store.open_input_file(path) as file:
        return memoryview(file.readall())


def read_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a corpus: ``doc_id``, ``start`` (tokens of all documents before it), ``n_tokens`` and
    ``ids_crc32`` (unsigned CRC-32 of the ids as little-endian unsigned 32-bit integers)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _place(folder)
        for batch in batches:
            for row in batch.to_pylist():
                index = np.frombuffer(_mapped(store, f"{path}/{row['name']}.idx"), "<i8")
                count = int(index[0])
                ids, ends = index[1 : count + 1], index[count + 1 :]
                tokens = np.frombuffer(_mapped(store, f"{path}/{row['name']}.bin"), f"<u{row['width']}")
                for at in range(0, count, STEP):
                    cut = ends[at : at + STEP + 1]
                    sums = [zlib.crc32(tokens[a:b].astype("<u4")) for a, b in zip(cut[:-1], cut[1:])]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(ids[at : at + STEP], pa.int64(), mask=ids[at : at + STEP] == NO_ID),
                            pa.array(cut[:-1] + row["base"], pa.int64()),
                            pa.array(np.diff(cut), pa.int64()),
                            pa.array(sums, pa.int64()),
                        ],
                        names=["doc_id", "start", "n_tokens", "ids_crc32"],
                    )

    manifest = spark.read.parquet(f"{folder}/manifest").select("name", "width", "base")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return manifest.repartition(tasks).mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
