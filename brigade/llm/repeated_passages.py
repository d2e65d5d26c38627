"""Dropping passages that an earlier document already has.

A passage counts as repeated from ``WINDOW`` words on. Suffix automata find
them: an automaton holds all parts of its reference passages and the first
document of each, and a passage that is read through it shows for every
window which document had it first.

An automaton of the whole corpus would fit nowhere, so the reference is cut
into shards. Every window belongs to its anchor, the smallest hash among the
short runs of words in it. Equal windows have equal anchors, so a shard of
anchors sees all places of its windows. Only anchors that several documents
share can have repeated windows; all other text stays where it is. Whole
copies of a text are told by its hash and never reach the automata.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brigade.llm.words import KeySet, run_hashes, slices, word_hashes
from brigade.session import checkpointed
from brigade.sources.tables import table_path

WINDOW = 13
#: Words in the runs that anchors are chosen from.
ANCHOR_WORDS = 5
#: Windows of an anchor with more passages than this are dealt out one by one,
#: by their own hash, so that no phrase fills a shard.
MOST_PASSAGES = 2000
#: About how many passages make a shard.
SHARD_PASSAGES = 2000
#: Windows in a passage at most, so that 32 bits can mark the repeated ones.
PASSAGE_WINDOWS = 32

PASSAGE_SCHEMA = "anchor bigint, passage binary, doc_id bigint, text_hash bigint, start int"


class SuffixAutomaton:
    """All parts of the passages added, and the smallest document with each."""

    def __init__(self) -> None:
        self.steps: list[dict[bytes, int]] = [{}]
        self.shorter = [-1]
        self.length = [0]
        self.first: list[float] = [float("inf")]

    def _state(self, length: int, steps: dict[bytes, int], shorter: int) -> int:
        self.steps.append(steps)
        self.shorter.append(shorter)
        self.length.append(length)
        self.first.append(float("inf"))
        return len(self.steps) - 1

    def _split(self, at: int, word: bytes) -> int:
        """The state for exactly the longest part of ``at`` and the word."""
        target = self.steps[at][word]
        if self.length[target] == self.length[at] + 1:
            return target
        short = self._state(self.length[at] + 1, dict(self.steps[target]), self.shorter[target])
        self.shorter[target] = short
        while at >= 0 and self.steps[at].get(word) == target:
            self.steps[at][word] = short
            at = self.shorter[at]
        return short

    def add(self, words: list[bytes], document: int) -> None:
        end = 0
        for word in words:
            if word in self.steps[end]:
                end = self._split(end, word)
            else:
                new, at = self._state(self.length[end] + 1, {}, 0), end
                while at >= 0 and word not in self.steps[at]:
                    self.steps[at][word] = new
                    at = self.shorter[at]
                if at >= 0:
                    self.shorter[new] = self._split(at, word)
                end = new
            self.first[end] = min(self.first[end], document)

    def settle(self) -> None:
        """Hands the first documents on to shorter parts, once all are added."""
        for state in sorted(range(1, len(self.steps)), key=self.length.__getitem__, reverse=True):
            shorter = self.shorter[state]
            self.first[shorter] = min(self.first[shorter], self.first[state])

    def first_documents(self, words: list[bytes], window: int) -> list[int | None]:
        """For each window of the words, the first document that has it."""
        found, at, matched = [], 0, 0
        for word in words:
            while at and word not in self.steps[at]:
                at = self.shorter[at]
                matched = self.length[at]
            if word in self.steps[at]:
                at = self.steps[at][word]
                matched += 1
            while at and self.length[self.shorter[at]] >= window:
                at = self.shorter[at]
                matched = self.length[at]
            found.append(int(self.first[at]) if matched >= window else None)
        return found[window - 1 :]


def _passages(words: np.ndarray, sizes: np.ndarray, window: int, shared: KeySet | None = None, frequent: KeySet | None = None) -> tuple[np.ndarray, ...]:
    """Runs of up to PASSAGE_WINDOWS windows with the same anchor: their first
    word, the number of windows and the anchor. ``sizes`` are the texts' numbers
    of words."""
    short = min(ANCHOR_WORDS, window)
    runs = run_hashes(words, short)
    windows = max(0, len(words) - window + 1)
    anchors = runs[:windows].copy()
    for at in range(1, window - short + 1):
        np.minimum(anchors, runs[at : at + windows], out=anchors)
    text = np.repeat(np.arange(len(sizes)), sizes)
    valid = text[:windows] == text[window - 1 :][:windows]
    if shared:
        valid &= shared.holds(anchors)
    if frequent:
        anchors = np.where(frequent.holds(anchors), run_hashes(words, window), anchors)
    at = np.flatnonzero(valid)
    anchors = anchors[at]
    new = np.flatnonzero(np.concatenate([[True], (np.diff(at) != 1) | (anchors[1:] != anchors[:-1])])[: len(at)])
    windows = np.diff(np.append(new, len(at)))
    parts = -(-windows // PASSAGE_WINDOWS)
    before = (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)) * PASSAGE_WINDOWS
    return np.repeat(at[new], parts) + before, np.minimum(np.repeat(windows, parts) - before, PASSAGE_WINDOWS), np.repeat(anchors[new], parts)


def _words(batch: pa.RecordBatch) -> tuple[list[bytes], np.ndarray]:
    """All words of a batch in one list, and how many each text has."""
    texts = [(text or b"").split() for text in batch["text"].to_pylist()]
    return [word for text in texts for word in text], np.array([len(text) for text in texts], np.int64)


def _shared_anchors(docs: DataFrame, window: int) -> DataFrame:
    """Anchors that several documents have, and in how many places."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, sizes = _words(batch)
            starts, _, anchors = _passages(word_hashes(words), sizes, window)
            ids = np.repeat(batch["doc_id"].to_numpy(), sizes)[starts]
            yield pa.RecordBatch.from_arrays([pa.array(anchors.view(np.int64)), pa.array(ids, pa.int64())], names=["anchor", "doc_id"])

    held = docs.select("doc_id", "text").mapInArrow(find, "anchor bigint, doc_id bigint")
    counts = held.groupBy("anchor").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.count("*").alias("places"))
    return counts.where("first < last").select("anchor", "places")


def _shared_passages(docs: DataFrame, window: int, shared: KeySet, frequent: KeySet) -> DataFrame:
    """The passages around shared anchors."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, sizes = _words(batch)
            starts, windows, anchors = _passages(word_hashes(words), sizes, window, shared, frequent)
            ends = (starts + windows + window - 1).tolist()
            text = np.repeat(np.arange(len(sizes)), sizes)[starts]
            before = np.cumsum(sizes) - sizes
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(anchors.view(np.int64)),
                    pa.array([b" ".join(words[a:b]) for a, b in zip(starts.tolist(), ends, strict=True)], pa.binary()),
                    batch["doc_id"].take(pa.array(text)),
                    batch["text_hash"].take(pa.array(text)),
                    pa.array(starts - before[text], pa.int32()),
                ],
                names=["anchor", "passage", "doc_id", "text_hash", "start"],
            )

    return docs.mapInArrow(cut, PASSAGE_SCHEMA)


def _first_documents(passages: DataFrame, window: int, shards: int) -> DataFrame:
    """For each distinct passage (anchor, passage_hash) the first document of
    each of its windows. Passages without an earlier document are left out."""

    def match(shard: pa.Table) -> pa.Table:
        automaton = SuffixAutomaton()
        passages = [passage.split(b" ") for passage in shard["passage"].to_pylist()]
        for words, first in zip(passages, shard["first"].to_pylist(), strict=True):
            automaton.add(words, first)
        automaton.settle()
        firsts = [automaton.first_documents(words, window) for words in passages]
        repeated = [min(found) < last for found, last in zip(firsts, shard["last"].to_pylist(), strict=True)]
        found = pa.table([shard["anchor"], shard["passage_hash"], pa.array(firsts, pa.list_(pa.int64()))], names=["anchor", "passage_hash", "firsts"])
        return found.filter(pa.array(repeated, pa.bool_()))

    distinct = passages.groupBy("anchor", "passage").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    sharded = distinct.select("*", F.xxhash64("passage").alias("passage_hash"), F.pmod(F.xxhash64("anchor"), F.lit(shards)).alias("shard"))
    return sharded.groupBy("shard").applyInArrow(match, "anchor bigint, passage_hash bigint, firsts array<bigint>")


def _among(keys: KeySet, column: str | Column) -> Column:
    """Whether a set may hold the hashes in a column."""
    return F.pandas_udf(lambda hashes: pd.Series(keys.holds(hashes.to_numpy().view(np.uint64))), "boolean")(column)


def later_copies(docs: DataFrame) -> DataFrame:
    """Documents whose whole text a smaller doc_id has too: doc_id and text_hash."""
    hashes = docs.select("doc_id", "text_hash", F.md5("text").alias("exact"))
    firsts = hashes.groupBy("text_hash", "exact").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    return hashes.join(firsts, ["text_hash", "exact"]).where("doc_id > first").select("doc_id", "text_hash").distinct()


def repeated_windows(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Where ``docs`` (doc_id, text, text_hash) have windows that a document with a
    smaller doc_id has too: doc_id, text_hash and marks. A mark holds a word's
    number and, in its lower 32 bits, which of the windows from there on repeat.
    A document that repeats a whole text has no marks."""
    known = docs.where("doc_id is not null")
    copies = checkpointed(later_copies(known))
    asked = _among(KeySet.of(copies, "text_hash"), "text_hash")
    known = known.where(~asked).unionByName(known.where(asked).join(copies, ["doc_id", "text_hash"], "left_anti"))
    anchors = checkpointed(_shared_anchors(known, window))
    shared, frequent = KeySet.of(anchors, "anchor"), KeySet.of(anchors.where(F.col("places") > MOST_PASSAGES), "anchor")
    shards = -(-(anchors.agg(F.sum("places")).first()[0] or 1) // SHARD_PASSAGES)
    # Cut twice: reading the texts again is cheaper than storing every passage.
    passages = _shared_passages(known, window, shared, frequent)
    places = passages.select("anchor", F.xxhash64("passage").alias("passage_hash"), "doc_id", "text_hash", "start")
    repeated = places.join(_first_documents(passages, window, shards), ["anchor", "passage_hash"])
    which = "aggregate(transform(firsts, (first, at) -> if(first < doc_id, shiftleft(1L, at), 0L)), 0L, (a, b) -> a | b)"
    marks = repeated.select("doc_id", "text_hash", "start", F.expr(which).alias("which")).where("which <> 0")
    marked = marks.groupBy("doc_id", "text_hash").agg(F.collect_list(F.expr("shiftleft(cast(start as bigint), 32) | which")).alias("marks"))
    return marked.unionByName(copies.withColumn("marks", F.expr("cast(array() as array<bigint>)")))


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` (doc_id, text, ...) without the words that lie in a window of
    ``window`` words which a document with a smaller doc_id has too.

    All columns stay. ``text`` becomes the words that are left, joined by single
    spaces; ``n_words`` (before) and ``n_removed`` are added, in place of columns
    of those names. A null text has no words. Rows that repeat a doc_id don't
    count as earlier than each other; rows without one keep all their words
    and take none from others. An empty table gives no rows, and texts may have
    any length."""

    added = ["text", "n_words", "n_removed"]
    columns = list(dict.fromkeys([*docs.columns, *added]))

    def rest(text: bytes | None, marks: list[int] | None) -> tuple[bytes, int, int]:
        words = kept = (text or b"").split()
        if marks == []:
            kept = [] if len(words) >= window else words
        elif marks:
            at, which = np.nonzero(np.array(marks)[:, None] >> np.arange(PASSAGE_WINDOWS) & 1)
            starts = (np.array(marks) >> 32)[at] + which
            covered = np.zeros(len(words) + 1, np.int64)
            np.add.at(covered, starts, 1)
            np.add.at(covered, starts + window, -1)
            kept = [word for word, times in zip(words, np.cumsum(covered).tolist(), strict=False) if not times]
        return b" ".join(kept), len(words), len(words) - len(kept)

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = [rest(text, marks) for text, marks in zip(batch["__text"].to_pylist(), batch["__marks"].to_pylist(), strict=True)]
            made = {c: pa.array(v, t) for c, v, t in zip(added, zip(*rows, strict=True), [pa.binary(), pa.int64(), pa.int64()], strict=True)}
            made["text"] = made["text"].cast(pa.string())
            yield pa.RecordBatch.from_arrays([made[c] if c in made else batch[c] for c in columns], names=columns)

    text_hash = F.xxhash64("text")
    keyed = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary"), text_hash.alias("text_hash"))
    marks = checkpointed(repeated_windows(keyed, window)).select(*(F.col(c).alias(f"__{c}") for c in ("doc_id", "text_hash", "marks")))
    asked = _among(KeySet.of(marks, "__text_hash"), text_hash)
    # Most texts have nothing to lose, and don't travel to the join.
    joined = docs.where(asked).join(marks, (F.col("doc_id").cast("bigint") == F.col("__doc_id")) & (text_hash == F.col("__text_hash")), "left")
    both = joined.unionByName(docs.where(~asked), allowMissingColumns=True).withColumn("__text", F.col("text").cast("binary"))
    types = {f.name: f.dataType for f in docs.schema} | {"text": T.StringType(), "n_words": T.LongType(), "n_removed": T.LongType()}
    return both.select(*(c for c in docs.columns if c not in added), "__text", "__marks").mapInArrow(drop, T.StructType([T.StructField(c, types[c]) for c in columns]))


def documents_without_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop passages that an earlier document has from every document; return
    how many words it had and lost, and the hash of the rest."""
    docs = spark.read.parquet(table_path(sf_dir, "documents")).select("doc_id", "text")
    return drop_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
