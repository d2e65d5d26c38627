"""The corpus pipeline's filtering stages, on documents with columns that the
operators also add."""

from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import data_dir


def test_stages_keep_the_documents_own_columns(spark):
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumns({c: F.col("doc_id").cast("int") for c in ("severity", "n_lines", "n_dropped", "component_id")})
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns and 0.8 * docs.count() < kept.count() <= docs.count()
        assert kept.where("severity <> doc_id or n_lines <> doc_id or n_dropped <> doc_id or component_id <> doc_id").isEmpty()


def test_near_duplicates_leave_one_document_of_each_group(spark):
    words = [f"w{k}" for k in range(80)]
    rows = [(4, " ".join(words)), (2, " ".join([*words[:-1], "x"])), (9, " ".join(words)), (5, "something else entirely"), (7, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()) == [2, 5, 7]
