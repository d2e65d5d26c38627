"""From raw documents to packed training sequences, in four stages.

Each stage reads what the one before it wrote, so a run that loses executors
repeats no finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brigade.llm.encoding import tokenizer_file
from brigade.llm.packing import pack_documents, piece_index
from brigade.llm.repeated_lines import drop_repeated_lines
from brigade.llm.similar_sets import similar_documents
from brigade.llm.toxicity import TOXIC_SEVERITY, score_toxicity, train_toxicity
from brigade.session import work_dir
from brigade.sources.tables import table_path


def _aside(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns but doc_id and text renamed, so that operators
    which add columns of the same names leave them alone."""
    return docs.withColumnsRenamed({c: f"own_{c}" for c in docs.columns if c not in ("doc_id", "text")})


def _back(result: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` under their own names again."""
    return result.select(*(F.col(c if c in ("doc_id", "text") else f"own_{c}").alias(c) for c in docs.columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the model, trained on ``labels``, doesn't find toxic."""
    model = train_toxicity(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    return _back(score_toxicity(_aside(docs), model).where(F.col("severity") < TOXIC_SEVERITY), docs)


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that many of them repeat."""
    rest = _back(drop_repeated_lines(_aside(docs)), docs)
    return rest.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest
    doc_id. Documents without a doc_id are all kept, repeated rows once."""
    kept = similar_documents(docs).where(F.col("doc_id") == F.col("component_id")).select("doc_id").distinct()
    known = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return known.unionByName(docs.where("doc_id is null")).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of the documents lies in the training sequences."""
    return piece_index(pack_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken")))


STAGES = [
    ("toxicity", drop_toxic),
    ("repeated lines", drop_lines),
    ("near-duplicates", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``.

    A null text counts as an empty one and is packed as an end id alone. Repeated
    rows and copies are dropped with the near-duplicates, an empty table gives no
    rows, texts may have any length, and further columns pass until the packing."""
    folder = work_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
