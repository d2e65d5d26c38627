"""Toxicity grades by ordinal regression on sparse text features.

A document's features are its words and the beginnings of its words, which
catch inflected forms. One weight per feature serves every grade; ordered
thresholds cut the weighted sum into grades (a cumulative-link model). The
expected grade is the document's severity.

The model learns from a bounded sample of labelled documents; every document
is then scored by its whole text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brigade.session import checkpointed
from brigade.sources.tables import table_path

#: Labelled documents to learn from, at most, for each of toxic and not toxic.
MOST_LABELLED = 8_000
MOST_FEATURES = 20_000
LEAST_DOCUMENTS = 3
PREFIXES = (4, 5, 6)
#: Documents whose severity reaches this are toxic.
TOXIC_SEVERITY = 0.5
#: A worker forgets the features of words beyond this count.
MOST_WORDS = 300_000

WORD = re.compile(r"[^\W\d_]+")


def word_features(word: str) -> list[str]:
    """The word and its beginnings; "^" marks those."""
    return [word, *("^" + word[:n] for n in PREFIXES if len(word) > n)]


def text_features(text: str | None) -> set[str]:
    return {feature for word in set(WORD.findall((text or "").lower())) for feature in word_features(word)}


class OrdinalModel(NamedTuple):
    """P(grade > k) = sigmoid(sum of the text's weights - thresholds[k])."""

    weights: dict[str, float]
    thresholds: np.ndarray

    def severity(self, totals: np.ndarray) -> np.ndarray:
        """The expected grade for sums of weights."""
        return _sigmoid(np.asarray(totals)[:, None] - self.thresholds).sum(axis=1)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


def fit_ordinal(rows: list[tuple[int, list[int]]], counts: np.ndarray, n_features: int, grades: int, penalty: float = 1e-4, steps: int = 400) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ascending thresholds for (grade, features) rows, by gradient
    steps on the penalised likelihood of the cumulative-link model. Each row
    stands for as many documents as ``counts`` says."""
    share = counts / counts.sum()
    grade = np.array([g for g, _ in rows])
    row = np.repeat(np.arange(len(rows)), [len(f) for _, f in rows])
    feature = np.array([f for _, own in rows for f in own], np.int64)
    edges = np.arange(grades - 1)
    weights = np.zeros(n_features)
    # The first threshold, then the logarithms of the gaps to the next ones.
    cuts = np.zeros(grades - 1)
    state = [np.zeros(n_features + grades - 1) for _ in range(2)]
    for step in range(1, steps + 1):
        thresholds = np.cumsum(np.concatenate([cuts[:1], np.exp(cuts[1:])]))
        above = _sigmoid(np.bincount(row, weights[feature], len(rows))[:, None] - thresholds)
        ends = np.hstack([np.ones((len(rows), 1)), above, np.zeros((len(rows), 1))])
        at = np.arange(len(rows))
        chance = np.maximum(ends[at, grade] - ends[at, grade + 1], 1e-12)
        slope = ends * (1 - ends)
        by_sum = share * (slope[at, grade] - slope[at, grade + 1]) / chance
        by_threshold = np.array([(share * slope[:, k + 1] * ((grade == k).astype(float) - (grade == k + 1)) / chance).sum() for k in edges])
        by_cut = np.cumsum(by_threshold[::-1])[::-1]
        by_cut[1:] *= np.exp(cuts[1:])
        gradient = np.concatenate([np.bincount(feature, by_sum[row], n_features) - penalty * weights, by_cut])
        state[0] = 0.9 * state[0] + 0.1 * gradient
        state[1] = 0.99 * state[1] + 0.01 * gradient**2
        move = 0.1 * (state[0] / (1 - 0.9**step)) / (np.sqrt(state[1] / (1 - 0.99**step)) + 1e-8)
        weights, cuts = weights + move[:n_features], cuts + move[n_features:]
    return weights, np.cumsum(np.concatenate([cuts[:1], np.exp(cuts[1:])]))


def known_labels(labels: DataFrame) -> DataFrame:
    return labels.where("doc_id is not null and toxic in (0, 1)").select(F.col("doc_id").alias("__doc_id"), F.col("toxic").alias("__toxic")).distinct()


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> DataFrame:
    """Texts with their toxic label: at most ``most`` documents of either kind,
    chosen by a hash of their id. Copies of a text count once."""
    known = known_labels(labels)
    order = F.xxhash64("__doc_id")
    chosen = known.where("__toxic = 1").orderBy(order).limit(most).unionByName(known.where("__toxic = 0").orderBy(order).limit(most))
    return (
        docs.join(F.broadcast(chosen), F.col("doc_id") == F.col("__doc_id"))
        .where("text is not null")
        .groupBy(F.xxhash64("text").alias("copy"))
        .agg(F.min("text").alias("text"), F.max("__toxic").alias("toxic"))
    )


def telling_features(sample: DataFrame, most: int = MOST_FEATURES) -> dict[str, float]:
    """The features whose documents differ most in toxicity, with their
    smoothed log odds."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: tuple[Counter[str], Counter[str]] = (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist(), strict=True):
                seen[toxic].update(text_features(text))
        names = list(seen[0] | seen[1])
        yield pa.RecordBatch.from_pydict(
            {"feature": pa.array(names, pa.string()), "clean": pa.array([seen[0][n] for n in names], pa.int64()), "toxic": pa.array([seen[1][n] for n in names], pa.int64())}
        )

    totals = {r.toxic: r.n for r in sample.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    clean_all, toxic_all = totals.get(0, 0) + 1.0, totals.get(1, 0) + 1.0
    odds = F.log((F.col("toxic") + 0.5) / toxic_all) - F.log((F.col("clean") + 0.5) / clean_all)
    counted = (
        sample.select("text", "toxic")
        .mapInArrow(count, "feature string, clean bigint, toxic bigint")
        .groupBy("feature")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .where(F.col("clean") + F.col("toxic") >= LEAST_DOCUMENTS)
        .withColumn("odds", odds)
    )
    best = counted.orderBy(F.desc(F.abs("odds") * F.sqrt(F.col("clean") + F.col("toxic"))), "feature").limit(most)
    return {row.feature: row.odds for row in best.collect()}


def train_toxicity(docs: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> OrdinalModel:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic), from
    at most ``most`` documents of either kind. These stand for all labelled ones
    of their kind, so severities don't depend on how many were left out.

    Grade 0 is not toxic. Toxic documents have grade 1, and grade 2 when
    their words are, for their length, more telling than the median's. Without
    both kinds of labels the model finds nothing toxic."""
    sample = checkpointed(labelled_sample(docs, labels, most))
    odds = telling_features(sample)
    names = list(odds)
    number = {name: k for k, name in enumerate(names)}

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            own = [sorted(number[f] for f in text_features(text) if f in number) for text in texts]
            words = [len(WORD.findall(text)) for text in texts]
            yield pa.RecordBatch.from_arrays(
                [batch["toxic"].cast(pa.int32()), pa.array(words, pa.int64()), pa.array(own, pa.list_(pa.int32()))], names=["toxic", "n_words", "features"]
            )

    # At most 2 * most short rows.
    rows = sample.select("text", "toxic").mapInArrow(encode, "toxic int, n_words bigint, features array<int>").collect()
    if {r.toxic for r in rows} != {0, 1}:
        return OrdinalModel({}, np.array([20.0, 21.0]))
    density = [sum(max(0.0, odds[names[f]]) for f in r.features) / max(1, r.n_words) for r in rows]
    middle = float(np.median([d for d, r in zip(density, rows, strict=True) if r.toxic]))
    graded = [(r.toxic + int(r.toxic and d > middle), list(r.features)) for d, r in zip(density, rows, strict=True)]
    stands_for = {r["__toxic"]: max(1.0, r["count"] / most) for r in known_labels(labels).groupBy("__toxic").count().collect()}
    weights, thresholds = fit_ordinal(graded, np.array([stands_for[r.toxic] for r in rows]), len(names), 3)
    return OrdinalModel({n: float(w) for n, w in zip(names, weights, strict=True) if w}, thresholds)


def score_toxicity(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """``docs`` (text, ...) with ``severity``, the expected grade from 0 to 2,
    in place of a column of that name. A null or empty text has no features and
    gets the severity of such a text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    known: dict[str, tuple[str, ...]] = {}

    @F.arrow_udf("double")
    def severity(texts: pa.Array) -> pa.Array:
        model = shared.value
        totals = []
        for text in texts.to_pylist():
            own: set[str] = set()
            for word in set(WORD.findall((text or "").lower())):
                found = known.get(word)
                if found is None:
                    if len(known) > MOST_WORDS:
                        known.clear()
                    found = known[word] = tuple(f for f in word_features(word) if f in model.weights)
                if found:
                    own.update(found)
            totals.append(sum(model.weights[f] for f in sorted(own)))
        return pa.array(model.severity(np.array(totals, float)), pa.float64())

    return docs.withColumn("severity", severity("text"))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The expected severity of every document, and whether it is toxic."""
    docs = spark.read.parquet(table_path(sf_dir, "documents")).select("doc_id", "text")
    model = train_toxicity(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", "severity", (F.col("severity") >= TOXIC_SEVERITY).alias("toxic"))
