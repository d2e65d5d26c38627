"""Token ids as ORC files that training readers can open in parallel.

Documents are written in ascending ``doc_id`` order, one row each. ORC
run-length encodes the integers, keeps a row index of each column and, for
``doc_id``, a Bloom filter, so a reader takes single stripes and skips those
that can't hold the documents it looks for.

A file knows only its own tokens. Each row holds the number of its file part
and the tokens before it in that part; the tokens before the part itself come
from the parts' totals when the files are read.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brigade.llm.encoding import ID_TYPE, TEXTS_AT_ONCE, checksums, id_lists, share_file, text_encoder, tokenizer_file
from brigade.llm.words import slices
from brigade.session import work_dir
from brigade.sources.tables import table_path

END_ID = 2
STRIPE_BYTES = 64 * 1024 * 1024
ROWS_PER_INDEX = 1000

ROW_SCHEMA = "doc_id bigint, part int, start_in_part bigint, n_tokens bigint, ids array<int>"


def write_token_files(docs: DataFrame, path: str, vocabulary_file: str, end_id: int = END_ID) -> str:
    """Encode ``docs`` (doc_id, text) and write their ids to a new folder.

    A null or empty text has only the end id. Rows that repeat a ``doc_id``
    are written one after another, ordered by their text's hash; null ids come
    first. Other columns are ignored."""
    vocabulary = share_file(docs.sparkSession, vocabulary_file)
    end = np.array([end_id], ID_TYPE).tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, start = text_encoder(vocabulary.value), TaskContext.get().partitionId(), 0
        for batch in slices(batches, TEXTS_AT_ONCE):
            encoded = [ids + end for ids in encoder.encode(batch["text"].to_pylist())]
            lengths = np.array([len(ids) // ID_TYPE.itemsize for ids in encoded], np.int64)
            starts = start + np.cumsum(lengths) - lengths
            start += int(lengths.sum())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.full(len(lengths), part, np.int32)), pa.array(starts), pa.array(lengths), id_lists(encoded)],
                names=["doc_id", "part", "start_in_part", "n_tokens", "ids"],
            )

    order = ["doc_id", "text_hash"]
    texts = docs.select(F.col("doc_id").cast("bigint"), "text", F.xxhash64("text").alias("text_hash"))
    ordered = texts.repartitionByRange(*order).sortWithinPartitions(*order)
    (
        ordered.mapInArrow(encode, ROW_SCHEMA)
        .write.option("orc.bloom.filter.columns", "doc_id")
        .option("orc.create.index", "true")
        .option("orc.row.index.stride", ROWS_PER_INDEX)
        .option("orc.stripe.size", STRIPE_BYTES)
        .option("compression", "zstd")
        .orc(path)
    )
    return path


def read_token_files(spark: SparkSession, path: str, doc_ids: Iterable[int] | None = None) -> DataFrame:
    """Rows of the files; ``doc_ids`` are looked up through the row index and
    the Bloom filters."""
    rows = spark.read.schema(ROW_SCHEMA).orc(path)
    return rows if doc_ids is None else rows.where(F.col("doc_id").isin(list(doc_ids)))


def part_starts(spark: SparkSession, path: str) -> DataFrame:
    """``part`` and the tokens in all parts before it: one row a file part."""
    totals = read_token_files(spark, path).groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return totals.select("part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("part_start"))


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept = ["doc_id", "part", "start_in_part", "n_tokens"]
        yield pa.RecordBatch.from_arrays(
            [*(batch[c] for c in kept), pa.array(checksums(batch["ids"]), pa.int64())], names=[*kept, "ids_crc32"]
        )


def token_file_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write every document's ids and return, read back from the files, where
    each document starts, its length and its checksum."""
    path = work_dir(spark, "token-files")
    write_token_files(spark.read.parquet(table_path(sf_dir, "documents")), path, tokenizer_file("word_bpe_49k.json"))
    digests = read_token_files(spark, path).mapInArrow(
        _digest, "doc_id bigint, part int, start_in_part bigint, n_tokens bigint, ids_crc32 bigint"
    )
    return digests.join(part_starts(spark, path), "part").select(
        "doc_id", (F.col("part_start") + F.col("start_in_part")).alias("start"), "n_tokens", "ids_crc32"
    )
