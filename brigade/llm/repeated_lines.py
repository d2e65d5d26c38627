"""Dropping lines that many documents repeat, with every step reversible.

The exact state is a table of references: which document holds which line.
From it follow each line's reference count and the last document that holds
it. Lines that reach the limit also stand in cuckoo filters, one a shard of
line keys. A scan asks the filters first, so only lines that are probably
repeated reach the join with the exact counts.

New documents add references, deleted ones take theirs away. A line that then
crosses the limit enters or leaves its filter, and a line that is no longer
repeated comes back in the documents that lost it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brigade.session import checkpointed
from brigade.sources.tables import table_path

LEAST_CHARS = 40
LEAST_DOCUMENTS = 5
WHITE_SPACE = " \t\n\v\f\r"
#: Line keys in a filter; their number decides how many shards there are.
SHARD_KEYS = 100_000
#: Filters are broadcast up to this size. Beyond it every line goes to the
#: exact counts, with the same result.
MOST_FILTER_BYTES = 64 * 1024 * 1024
SLOTS = 4
MOST_MOVES = 500


def line_keys(text: str | None) -> list[bytes | None]:
    """A 16-byte key for each line of at least LEAST_CHARS characters, else None.
    White space around a line and the case of A-Z don't count."""
    lines = pc.split_pattern(pa.array([text or ""]), "\n").values
    stripped = pc.utf8_trim(lines, WHITE_SPACE)
    long = pc.greater_equal(pc.utf8_length(stripped), LEAST_CHARS).to_pylist()
    if not any(long):
        return [None] * len(long)
    keys = pc.ascii_lower(stripped).to_pylist()
    return [hashlib.blake2b(key.encode(), digest_size=16).digest() if ok else None for key, ok in zip(keys, long, strict=True)]


def line_references(docs: DataFrame) -> DataFrame:
    """Which document (``doc_id``) holds which long line (``line``), once each.
    Rows without a doc_id count together as one document."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = [], []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                own = {key for key in line_keys(text) if key}
                keys += own
                ids += [doc_id] * len(own)
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(ids, pa.int64())], names=["line", "doc_id"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(find, "line binary, doc_id bigint").distinct()


def add_references(references: DataFrame, docs: DataFrame) -> DataFrame:
    """The references after ``docs`` were inserted; known ones don't count twice."""
    return references.unionByName(line_references(docs)).distinct()


def delete_references(references: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """The references after the documents in ``doc_ids`` (doc_id) were deleted."""
    return references.join(doc_ids.select("doc_id").distinct(), "doc_id", "left_anti").select("line", "doc_id")


def repeated_lines(references: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """Lines held by enough documents, with their count and last document."""
    counts = references.groupBy("line").agg(F.count("*").alias("n_documents"), F.max("doc_id").alias("last_doc_id"))
    return counts.where(F.col("n_documents") >= least_documents)


def _spread(values: np.ndarray) -> np.ndarray:
    """A fixed scramble of fingerprints into bucket numbers."""
    return (values.astype(np.uint64) * np.uint64(0x5BD1E995)) >> np.uint64(8)


class CuckooFilter:
    """A set of line keys as 16-bit fingerprints, in one of two buckets each.

    It never misses a key it holds and rarely claims one it doesn't. Keys can be
    deleted. ``buckets`` has a power of two rows."""

    def __init__(self, buckets: np.ndarray):
        self.buckets = buckets

    @classmethod
    def of(cls, keys: list[bytes]) -> CuckooFilter:
        """A filter of the keys, enlarged until all of them fit."""
        rows = 1 << max(1, int(np.ceil(np.log2(max(1, len(keys)) / SLOTS / 0.8))))
        while True:
            made = cls(np.zeros((rows, SLOTS), np.uint16))
            if all(made.insert(key) for key in keys):
                return made
            rows *= 2

    @staticmethod
    def places(keys: np.ndarray, rows: int | np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Fingerprints and both buckets of keys given as pairs of 64-bit numbers."""
        prints = (keys[:, 1] & np.uint64(0xFFFF)).astype(np.uint16)
        prints[prints == 0] = 1
        mask = np.asarray(rows, np.uint64) - np.uint64(1)
        first = (keys[:, 1] >> np.uint64(16)) & mask
        return prints, first.astype(np.int64), ((first ^ _spread(prints)) & mask).astype(np.int64)

    def _place(self, key: bytes) -> tuple[int, int, int]:
        prints, first, second = self.places(np.frombuffer(key, np.uint64).reshape(1, 2), len(self.buckets))
        return int(prints[0]), int(first[0]), int(second[0])

    def insert(self, key: bytes) -> bool:
        """False if the filter is full; then it must be built anew, larger."""
        mark, at, other = self._place(key)
        for bucket in (at, other):
            if (free := np.flatnonzero(self.buckets[bucket] == 0)).size:
                self.buckets[bucket, free[0]] = mark
                return True
        for move in range(MOST_MOVES):
            slot = move % SLOTS
            mark, self.buckets[at, slot] = int(self.buckets[at, slot]), mark
            at = (at ^ int(_spread(np.array([mark]))[0])) & (len(self.buckets) - 1)
            if (free := np.flatnonzero(self.buckets[at] == 0)).size:
                self.buckets[at, free[0]] = mark
                return True
        return False

    def delete(self, key: bytes) -> None:
        """Takes out a key that was inserted."""
        mark, *buckets = self._place(key)
        for bucket in buckets:
            if (found := np.flatnonzero(self.buckets[bucket] == mark)).size:
                self.buckets[bucket, found[0]] = 0
                return

    def holds(self, key: bytes) -> bool:
        mark, first, second = self._place(key)
        return bool((self.buckets[first] == mark).any() or (self.buckets[second] == mark).any())


FILTER_SCHEMA = "shard int, buckets binary"


def _shard(shards: int) -> Column:
    return F.pmod(F.xxhash64("line"), F.lit(shards)).cast("int").alias("shard")


def build_filters(repeated: DataFrame, shards: int) -> DataFrame:
    """A cuckoo filter for each shard of the repeated lines."""

    def build(keys: pa.Table) -> pa.Table:
        made = CuckooFilter.of(keys["line"].to_pylist())
        return pa.table({"shard": keys["shard"][:1], "buckets": pa.array([made.buckets.tobytes()], pa.binary())})

    return repeated.select(_shard(shards), "line").groupBy("shard").applyInArrow(build, FILTER_SCHEMA)


def update_filters(filters: DataFrame, before: DataFrame, after: DataFrame, shards: int) -> DataFrame:
    """The filters once the repeated lines changed from ``before`` to ``after``.

    Only lines that crossed the limit are inserted or deleted. A filter that
    is full is built anew from its exact lines."""
    change = (
        before.select("line", F.lit(1).alias("was"))
        .join(after.select("line", F.lit(1).alias("is")), "line", "full_outer")
        .select(_shard(shards), "line", F.col("was").isNotNull().alias("was"), F.col("is").isNotNull().alias("is"))
    )

    def update(old: pa.Table, lines: pa.Table) -> pa.Table:
        shard = (old if old.num_rows else lines)["shard"][:1]
        rows = lines.to_pylist()
        fits = old.num_rows > 0
        if fits:
            held = CuckooFilter(np.frombuffer(old["buckets"][0].as_py(), np.uint16).reshape(-1, SLOTS).copy())
            for row in rows:
                if row["was"] and not row["is"]:
                    held.delete(row["line"])
            fits = all(held.insert(row["line"]) for row in rows if row["is"] and not row["was"])
        if not fits:
            held = CuckooFilter.of([row["line"] for row in rows if row["is"]])
        return pa.table({"shard": shard, "buckets": pa.array([held.buckets.tobytes()], pa.binary())})

    return filters.groupBy("shard").cogroup(change.groupBy("shard")).applyInArrow(update, FILTER_SCHEMA)


def probably_repeated(references: DataFrame, filters: DataFrame, shards: int) -> DataFrame:
    """The references whose line its shard's filter may hold."""
    size = filters.agg(F.sum(F.length("buckets"))).first()[0] or 0
    if size > MOST_FILTER_BYTES:
        return references
    tables = {row.shard: np.frombuffer(row.buckets, np.uint16).reshape(-1, SLOTS) for row in filters.collect()}
    rows, starts = np.ones(shards, np.int64), np.zeros(shards, np.int64)
    for shard, table in tables.items():
        rows[shard] = len(table)
    starts[1:] = np.cumsum(rows)[:-1]
    buckets = np.zeros((int(rows.sum()), SLOTS), np.uint16)
    for shard, table in tables.items():
        buckets[starts[shard] : starts[shard] + len(table)] = table
    shared = references.sparkSession.sparkContext.broadcast(buckets)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.frombuffer(b"".join(batch["line"].to_pylist()), np.uint64).reshape(-1, 2)
            shard = batch["shard"].to_numpy()
            prints, first, second = CuckooFilter.places(keys, rows[shard])
            found = (shared.value[starts[shard] + first] == prints[:, None]).any(axis=1)
            found |= (shared.value[starts[shard] + second] == prints[:, None]).any(axis=1)
            yield batch.select(["line", "doc_id"]).filter(pa.array(found))

    return references.select("line", "doc_id", _shard(shards)).mapInArrow(ask, "line binary, doc_id bigint")


def _without(texts: pd.Series, dropped: pd.Series) -> pd.DataFrame:
    """The texts without the lines that have the given keys."""
    out = []
    for text, keys in zip(texts, dropped, strict=True):
        lines = (text or "").split("\n")
        if keys is None:
            out.append((text or "", len(lines), 0))
            continue
        gone = set(keys)
        kept = [line for line, key in zip(lines, line_keys(text), strict=True) if key not in gone]
        out.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
    return pd.DataFrame(out, columns=["text", "n_lines", "n_dropped"])


class LineState(NamedTuple):
    """What is known of a corpus' lines; written tables, ready to be kept."""

    references: DataFrame
    repeated: DataFrame
    filters: DataFrame
    shards: int
    least_documents: int


def line_state(references: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> LineState:
    """The repeated lines among ``references`` and their filters, built anew."""
    references = checkpointed(references)
    repeated = checkpointed(repeated_lines(references, least_documents))
    shards = max(1, -(-repeated.count() // SHARD_KEYS))
    return LineState(references, repeated, checkpointed(build_filters(repeated, shards)), shards, least_documents)


def changed_state(state: LineState, references: DataFrame) -> LineState:
    """``state`` once its references have become ``references``, by
    ``add_references`` or ``delete_references``. Filters take in and give up
    only the lines that crossed the limit, until the shards grow too large."""
    references = checkpointed(references)
    repeated = checkpointed(repeated_lines(references, state.least_documents))
    if repeated.count() > 2 * SHARD_KEYS * state.shards:
        return line_state(references, state.least_documents)
    filters = checkpointed(update_filters(state.filters, state.repeated, repeated, state.shards))
    return state._replace(references=references, repeated=repeated, filters=filters)


def drop_repeated_lines(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, state: LineState | None = None) -> DataFrame:
    """``docs`` (doc_id, text, ...) without the lines that at least
    ``least_documents`` documents hold; the largest doc_id keeps them.

    With a kept ``state``, its references decide what is repeated, so ``docs``
    may be any of the documents they came from; its own limit holds.

    All columns stay; ``text`` is the rest of the text, and ``n_lines`` and
    ``n_dropped`` are added, in place of columns of those names. A null text
    becomes an empty one, which has one empty line. Rows with the same doc_id
    are one document, and so are rows without any. Texts may have any length,
    and an empty table stays empty."""
    state = state or line_state(line_references(docs), least_documents)
    repeated = state.repeated
    candidates = probably_repeated(state.references, state.filters, state.shards)
    dropped = (
        candidates.join(repeated, "line")
        .where(~F.col("doc_id").eqNullSafe(F.col("last_doc_id")))
        .groupBy(F.col("doc_id").alias("__doc_id"))
        .agg(F.collect_list("line").alias("__dropped"))
    )
    rest = F.pandas_udf(_without, "text string, n_lines bigint, n_dropped bigint")("text", "__dropped")
    return (
        docs.join(dropped, F.col("doc_id").cast("bigint").eqNullSafe(F.col("__doc_id")), "left")
        .withColumn("__rest", rest)
        .withColumns({"text": F.col("__rest.text"), "n_lines": F.col("__rest.n_lines"), "n_dropped": F.col("__rest.n_dropped")})
        .drop("__doc_id", "__dropped", "__rest")
    )


def documents_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop repeated lines from every document and return, for each, how many
    lines it had and lost and the hash of the rest."""
    docs = spark.read.parquet(table_path(sf_dir, "documents")).select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
