"""Drawing documents that resemble a target corpus.

Documents and target are compared by hashed features: their words and pairs of
neighbouring words. A bucket that the target fills more often than the
documents do is a gain, and a document's weight is the mean gain of its
features. Noise drawn from the document's own id turns the highest scores
into a random sample by weight.

Corpora repeat many lines, so features are counted by line: each distinct line
once, times how often it occurs. Pairs that span a line break are added
separately.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brigade.llm.words import slices
from brigade.operators.keys import assign_dense_ids
from brigade.session import checkpointed
from brigade.sources.tables import table_path

BUCKETS = 10_000
LEAST_WORDS = 20
PERCENT = 25
SEED = 7

#: Lowers A-Z and turns ASCII characters other than letters and digits into spaces.
_PLAIN = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()
#: The same, but line breaks stay.
_PLAIN_LINES = _PLAIN[:10] + b"\n" + _PLAIN[11:]


def _features(words: list[bytes]) -> list[int]:
    """Checksums of all words and of all pairs, joined by a space."""
    single = list(map(crc32, words))
    return single + list(map(crc32, [b" " + word for word in words[1:]], single))


def _line_features(batch: pa.RecordBatch) -> tuple[list[int], np.ndarray]:
    """Features of distinct lines, each standing for all its occurrences."""
    found = [_features(line.translate(_PLAIN).split()) for line in batch["line"].to_pylist()]
    return [f for line in found for f in line], np.repeat(batch["times"].to_numpy(), [len(line) for line in found])


def _joint_features(batch: pa.RecordBatch) -> tuple[list[int], None]:
    """Pairs of a line's last word and the next word after the line break."""
    found = []
    for text in batch["text"].to_pylist():
        last = None
        for line in text.translate(_PLAIN_LINES).split(b"\n"):
            if line := line.strip():
                if last is not None:
                    found.append(crc32(last + b" " + line.split(None, 1)[0]))
                last = line.rsplit(None, 1)[-1]
    return found, None


def _by_bucket(features: Callable[[pa.RecordBatch], tuple[list[int], np.ndarray | None]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in slices(batches):
            found, times = features(batch)
            total += np.bincount(np.array(found, np.int64) % BUCKETS, times, BUCKETS).astype(np.int64)
        filled = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(filled, pa.int32()), pa.array(total[filled])], names=["bucket", "times"])

    return count


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all ``texts`` (text) fall into each bucket."""
    texts = texts.where("text is not null")
    lines = texts.select(F.explode(F.split("text", "\n")).alias("line")).groupBy("line").agg(F.count("*").alias("times"))
    within = lines.select(F.col("line").cast("binary"), "times").mapInArrow(_by_bucket(_line_features), "bucket int, times bigint")
    across = texts.select(F.col("text").cast("binary")).mapInArrow(_by_bucket(_joint_features), "bucket int, times bigint")
    counts = np.zeros(BUCKETS, np.int64)
    for row in within.unionByName(across).groupBy("bucket").agg(F.sum("times").alias("times")).collect():
        counts[row.bucket] = row.times
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The log ratio of each bucket's smoothed shares in both corpora, in thousandths."""
    both = float(source.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1.0) * both[0] / ((s + 1.0) * both[1]))) for s, t in zip(source.tolist(), target.tolist(), strict=True)], np.int64)


def _noise(doc_id: int, seed: int) -> int:
    """Gumbel noise that depends on the document alone, in thousandths."""
    drawn = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2**32)))


def sample_like(docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """Draw ``percent`` of the ``docs`` (doc_id, text) with ``least_words`` words or
    more, preferring those that resemble ``target`` (text).

    Returns a row per document: doc_id, n_features, weight, score and, for drawn
    ones, rank from 1. A null text has no features and weight 0, and so has an
    empty one. Rows that repeat a doc_id are drawn separately; rows without one
    have no score and are never drawn. Empty tables give no rows, an empty
    target no preference but for rare features. Other columns are ignored, and
    texts may have any length."""
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                words = (text or b"").translate(_PLAIN).split()
                found = np.array(_features(words), np.int64) % BUCKETS
                weight = int(gains[found].sum()) // max(1, len(found))
                rows.append((doc_id, len(words), len(found), weight, None if doc_id is None else weight + _noise(doc_id, seed)))
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], names=["doc_id", "n_words", "n_features", "weight", "score"])

    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary"))
    scored = checkpointed(texts.mapInArrow(weigh, "doc_id bigint, n_words bigint, n_features bigint, weight bigint, score bigint"))
    eligible = (F.col("n_words") >= least_words) & F.col("doc_id").isNotNull()
    drawn = percent * scored.where(eligible).count() // 100
    ranked = assign_dense_ids(scored.where(eligible).withColumn("down", -F.col("score")), ["down", "doc_id", "n_features", "weight"], "rank")
    columns = ["doc_id", "n_features", "weight", "score"]
    return ranked.select(*columns, F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank")).unionByName(
        scored.where(~eligible).select(*columns, F.lit(None).cast("bigint").alias("rank"))
    )


def documents_like_benchmark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Draw a quarter of the documents, preferring those like the benchmark's texts."""
    docs, target = (spark.read.parquet(table_path(sf_dir, t)) for t in ("documents", "benchmark"))
    return sample_like(docs, target)
