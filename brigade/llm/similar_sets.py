"""Joining documents whose word n-grams overlap, without losing a link.

Documents are sets of n-word shingles; two are linked when their Jaccard
similarity reaches a limit. How a set looks for partners depends on its size:

* Light sets list all subsets of the sizes that a partner would have to share.
* Heavy sets scan the inverted lists of their rarest shingles. Among so many
  of its shingles, at least one stands in any partner's rarest ones too.

Enumeration grows steeply with the size and scanning with the lists' length,
so the boundary is where their expected costs meet.

A list names its members to a small set of about their size, never all pairs.
The sets that met under one such center are then compared exactly, in blocks of
bounded size that all hold the center. Only sets that aren't connected with their center
go on to the other blocks, so a large group of near copies costs about its own size.
Equal sets are joined before all this, and one document of each looks for partners.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brigade.llm.components import local_forest, smallest_reachable
from brigade.session import checkpointed, shuffle_partitions, work_dir
from brigade.sources.tables import table_path

WORDS = 5
#: Least similarity in hundredths.
LEAST_PERCENT = 80
#: Texts that a task takes apart at once.
TEXTS_AT_ONCE = 500
#: Shingles whose frequency all tasks know, the most frequent ones. The others
#: count as rare; that costs time, never a link.
MOST_KNOWN = 2_000_000
LEAST_KNOWN = 3
#: Sets that are compared in one group come from at most two blocks.
BLOCK_SETS = 100
#: Shingles, at four bytes each, that one task counts.
COUNTED_AT_ONCE = 20_000_000


def _least_common(a: int, b: int, percent: int) -> int:
    """Shingles that linked sets of these sizes share at least."""
    return -(-percent * (a + b) // (100 + percent))


def shingle_sets(texts: list[str | None], words: int = WORDS) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted 64-bit hashes. A-Z are lower-cased;
    a text with fewer words is one shingle, one without words has none."""
    split = [(text or "").encode().lower().split() for text in texts]  # bytes: ASCII white space and case alone
    flat = np.empty(sum(map(len, split)), object)
    flat[:] = [word for own in split for word in own]
    hashed = pd.util.hash_array(flat, categorize=False) if len(flat) else np.zeros(0, np.uint64)
    out, at = [], 0
    for own in split:
        h = hashed[at : at + len(own)]
        at += len(own)
        n = min(words, len(own))
        if not n:
            out.append(np.zeros(0, np.uint64))
            continue
        mixed = np.full(len(own) - n + 1, n, np.uint64)
        for k in range(n):
            mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + h[k : k + len(mixed)]
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        out.append(np.unique(mixed ^ (mixed >> np.uint64(32))))
    return out


def _key(shingles: np.ndarray) -> int | None:
    """A signed 64-bit key of a whole set."""
    return int(np.uint64(xxhash.xxh3_64_intdigest(shingles.tobytes())).astype(np.int64)) if len(shingles) else None


def _sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    for batch in batches:
        for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
            some = batch.slice(at, TEXTS_AT_ONCE)
            yield some, shingle_sets(some["text"].to_pylist(), words)


def _document_sets(docs: DataFrame, words: int) -> DataFrame:
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some, sets in _sets(batches, words):
            yield pa.RecordBatch.from_arrays(
                [some["doc_id"], pa.array([len(s) for s in sets], pa.int64()), pa.array([_key(s) for s in sets], pa.int64())], names=["doc_id", "n_shingles", "set_key"]
            )

    return docs.mapInArrow(measure, "doc_id bigint, n_shingles bigint, set_key bigint")


def frequent_shingles(docs: DataFrame, words: int = WORDS, total: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The upper halves of the most frequent shingles' hashes, sorted, and in
    how many documents each occurs. Every document is counted. The documents'
    ``total`` of shingles decides over how many tasks the counting spreads."""
    shards = max(64, shuffle_partitions(docs.sparkSession), total // COUNTED_AT_ONCE)
    edges = (np.arange(1, shards, dtype=np.uint64) << np.uint64(32)) // np.uint64(shards)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            halves = np.sort(np.concatenate([(s >> np.uint64(32)).astype(np.uint32) for _, sets in _sets(iter([batch]), words) for s in sets] or [np.zeros(0, np.uint32)]))
            parts = np.split(halves, np.searchsorted(halves, edges))
            # Differences of sorted numbers are small and compress well.
            rows = [(k, zstandard.compress(np.diff(p, prepend=np.uint32(0)).tobytes(), 1)) for k, p in enumerate(parts) if len(p)]
            yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in rows], pa.int32()), pa.array([p for _, p in rows], pa.binary())], names=["shard", "halves"])

    def count(shard: pa.Table) -> pa.Table:
        parts = [np.cumsum(np.frombuffer(zstandard.decompress(p), np.uint32), dtype=np.uint32) for p in shard["halves"].to_pylist()]
        half, n = np.unique(np.concatenate(parts), return_counts=True)
        known = n >= LEAST_KNOWN
        return pa.table([pa.array(half[known].astype(np.int64)), pa.array(n[known].astype(np.int64))], names=["half", "n"])

    counted = checkpointed(docs.select("text").mapInArrow(gather, "shard int, halves binary").groupBy("shard").applyInArrow(count, "half bigint, n bigint"))
    # The least count at which the known shingles stay within their bound.
    least, total = LEAST_KNOWN, 0
    by_count = counted.groupBy(F.floor(F.log2("n") * 4).alias("step")).agg(F.count("*").alias("shingles"), F.min("n").alias("n")).orderBy(F.desc("step"))
    for row in by_count.collect():
        total += row.shingles
        if total > MOST_KNOWN:
            break
        least = row.n
    known = counted.where(F.col("n") >= least).limit(MOST_KNOWN).toArrow().sort_by("half")
    return known["half"].to_numpy().astype(np.uint32), known["n"].to_numpy()


def _subset_sizes(size: int, boundary: int, percent: int) -> set[int]:
    """The sizes of the subsets that a light set shares with a light partner."""
    partners = range(-(-percent * size // 100), min(boundary, 100 * size // percent) + 1)
    return {_least_common(size, other, percent) for other in partners}


def size_boundary(counts: np.ndarray, percent: int = LEAST_PERCENT, most: int = 24) -> int:
    """The largest size for which listing subsets costs less than scanning lists.
    A scanned list is as long as the mean over occurrences of known shingles."""
    length = float((counts.astype(float) ** 2).sum() / counts.sum()) if len(counts) else 1.0
    boundary = 0
    for size in range(1, most + 1):
        listed = sum(math.comb(size, k) for k in _subset_sizes(size, size, percent))
        if listed > (size - -(-percent * size // 100) + 1) * max(length, 1.0):
            break
        boundary = size
    return boundary


def _signatures(shingles: np.ndarray, known: np.ndarray, counts: np.ndarray, boundary: int, percent: int) -> np.ndarray:
    """What a set shares with every partner: subsets, rare shingles or both."""
    size = len(shingles)
    found: list[np.ndarray] = []
    if size <= boundary:
        subsets = [np.array(c).tobytes() for k in _subset_sizes(size, boundary, percent) for c in combinations(shingles.tolist(), k)]
        found.append(np.array([xxhash.xxh3_64_intdigest(s, seed=1) for s in subsets], np.uint64))
    if 100 * size > percent * boundary:  # a partner may be heavy
        halves = (shingles >> np.uint64(32)).astype(np.uint32)
        frequency = np.zeros(size, np.int64)
        if len(known):
            at = np.minimum(np.searchsorted(known, halves), len(known) - 1)
            frequency = np.where(known[at] == halves, counts[at], 0)
        rarest = size - -(-percent * size // 100) + 1
        found.append(shingles[np.lexsort((shingles, frequency))[:rarest]])
    return np.concatenate(found)


def _written(ids: DataFrame) -> DataFrame:
    """``ids`` as a written table. Spark knows a table's size: it broadcasts a few
    ids to the documents, and only for many does it shuffle the texts."""
    path = work_dir(ids.sparkSession, "similar-sets")
    ids.write.parquet(path)
    return ids.sparkSession.read.parquet(path)


def _one_of_each_set(docs: DataFrame, known_sets: DataFrame, chosen: DataFrame) -> DataFrame:
    """``docs`` without those whose sets are all held by a chosen document."""
    copies = known_sets.select("doc_id").distinct().join(chosen, "doc_id", "left_anti")
    return docs.join(_written(copies), "doc_id", "left_anti")


def _meetings(docs: DataFrame, known_sets: DataFrame, chosen: DataFrame, words: int, percent: int) -> DataFrame:
    """Sets (``set_key``) and small sets of about their size with which they share
    a signature (``center``), once each."""
    total = known_sets.agg(F.sum("n_shingles")).first()[0] or 0
    known, counts = frequent_shingles(docs, words, total)
    shared = docs.sparkSession.sparkContext.broadcast((known, counts))  # MOST_KNOWN entries at most
    boundary = size_boundary(counts, percent)

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts = shared.value
        for _, sets in _sets(batches, words):
            sets = [s for s in sets if len(s)]
            signatures = [_signatures(s, known, counts, boundary, percent) for s in sets]
            times = [len(s) for s in signatures]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate(signatures or [np.zeros(0, np.uint64)]).astype(np.int64)),
                    pa.array(np.repeat(np.array([len(s) for s in sets], np.int32), times)),
                    pa.array(np.repeat(np.array([_key(s) for s in sets], np.int64), times)),
                ],
                names=["signature", "size", "set_key"],
            )

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Reads lists in order. Linked sets lie in the same band of sizes or in
        adjacent ones, so each set meets the first set of its own band and of
        the one below."""
        held: list[np.ndarray] = [np.zeros(0, np.int64)] * 3
        for batch in batches:
            signature, size, key = (np.concatenate([h, batch[c].to_numpy()]) for h, c in zip(held, ("signature", "size", "set_key"), strict=True))
            if not len(key):
                continue
            band = (np.log(size) / np.log(100.01 / percent)).astype(np.int64)
            start = np.flatnonzero(np.r_[True, (signature[1:] != signature[:-1]) | (band[1:] != band[:-1])])
            run = np.repeat(np.arange(len(start)), np.diff(np.r_[start, len(key)]))
            below = np.r_[False, (signature[start[1:]] == signature[start[:-1]]) & (band[start[1:]] == band[start[:-1]] + 1)]
            lower = np.where(below, np.r_[0, start[:-1]], start)
            centers, keys = np.concatenate([key[start][run], key[lower][run]]), np.tile(key, 2)
            meets = centers != keys
            pairs = np.unique(np.stack([centers[meets], keys[meets]]), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], names=["center", "set_key"])
            # The last list may go on: its bands' first sets stand for it.
            last = np.unique([lower[-1], start[-1]])
            held = [signature[last], size[last], key[last]]

    posted = _one_of_each_set(docs, known_sets, chosen).select("text").mapInArrow(post, "signature bigint, size int, set_key bigint")
    lists = posted.repartition("signature").sortWithinPartitions("signature", "size", "set_key")
    return lists.mapInArrow(meet, "center bigint, set_key bigint").distinct()


def connect_sets(keys: list[int], sets: list[np.ndarray], percent: int = LEAST_PERCENT) -> dict[int, int]:
    """Each linked key and the smallest key it is connected with, by exact
    comparison. Pairs that are connected already aren't compared again.

    Before two sets are compared, their parity sketches are: a bit tells
    whether the number of shingles hashed to it is odd. Differing bits never
    outnumber differing shingles."""
    sizes = np.array([len(s) for s in sets])
    bits = 1 << max(6, int(4 * sizes.max()).bit_length())
    sketches = np.stack([np.packbits(np.bincount((s & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1) for s in sets]).view(np.uint64)
    group = np.arange(len(sets))
    links = []
    for k in range(len(sets) - 1):
        both = sizes[k] + sizes[k + 1 :]
        apart = np.bitwise_count(sketches[k] ^ sketches[k + 1 :]).sum(axis=1)
        near = k + 1 + np.flatnonzero(apart * (100 + percent) <= both * (100 - percent))
        for other in near[np.argsort(apart[near - k - 1], kind="stable")]:
            if group[k] == group[other]:
                continue
            common = len(np.intersect1d(sets[k], sets[other], assume_unique=True))
            if 100 * common >= percent * (sizes[k] + sizes[other] - common):
                links.append((keys[k], keys[other]))
                group[group == group[other]] = group[k]
    return local_forest(links)


def _compared(dealt: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Compares the sets in each group of ``dealt`` (center, first, second, set_key,
    and the doc_id of a document that has the set).
    Returns each set as ``a`` with the smallest one it is connected with there, ``b``,
    and whether the center is connected with it too."""

    def connect(group: pa.Table) -> pa.Table:
        # Rows that repeat a doc_id may have other texts and so other sets.
        keys, sets = group["set_key"].to_pylist(), shingle_sets(group["text"].to_pylist(), words)
        own = {key: shingles for key, shingles in zip(keys, sets, strict=True) if _key(shingles) == key}
        found = connect_sets(list(own), list(own.values()), percent) if own else {}
        ends = [found.get(key, key) for key in own]
        center = group["center"][0].as_py()
        columns = {
            "center": pa.array([center] * len(own), pa.int64()),
            "block": pa.array([group["first"][0].as_py()] * len(own), pa.int32()),
            "a": pa.array(own, pa.int64()),
            "b": pa.array(ends, pa.int64()),
            "with_center": pa.array([end == found.get(center, center) for end in ends], pa.bool_()),
        }
        return pa.table(columns)

    # Texts travel rather than their shingles, which are larger and don't compress.
    texts = dealt.join(docs, "doc_id").select("center", "first", "second", "set_key", "text")
    schema = "center bigint, block int, a bigint, b bigint, with_center boolean"
    return texts.groupBy("center", "first", "second").applyInArrow(connect, schema)


def _between_blocks(compared: DataFrame, blocks: DataFrame) -> DataFrame:
    """What is left to compare after each block was: sets apart from their center
    with the sets in all other blocks."""
    members = compared.where("a <> center").join(blocks.where("blocks > 1"), "center")
    apart = members.where("not with_center")
    waiting = apart.select("center", F.col("block").alias("other")).distinct()
    to_all = apart.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    to_waiting = members.join(waiting, "center")
    pairs = to_all.select("center", "block", "other", "a").unionByName(to_waiting.select("center", "block", "other", "a"))
    return (
        pairs.where("block <> other")
        .select("center", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"), F.col("a").alias("set_key"))
        .distinct()
    )


def _links(docs: DataFrame, known_sets: DataFrame, chosen: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) that connect all sets with a linked partner. ``chosen`` has one
    document (doc_id) of each set (set_key)."""
    meetings = checkpointed(_meetings(docs, known_sets, chosen, words, percent))
    blocks = meetings.groupBy("center").agg(F.ceil((F.count("*") + 1) / BLOCK_SETS).cast("int").alias("blocks"))
    members = meetings.join(blocks, "center").select("center", "set_key", F.pmod(F.xxhash64("set_key"), F.col("blocks")).cast("int").alias("first"))
    centers = blocks.select("center", F.col("center").alias("set_key"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("first"))
    dealt = members.unionByName(centers).withColumn("second", F.col("first"))
    within = checkpointed(_compared(dealt.join(chosen, "set_key"), docs, words, percent))
    left = _written(_between_blocks(within, blocks).join(chosen, "set_key"))
    between = _compared(left, docs, words, percent)
    return within.unionByName(between).where("a <> b").select("a", "b")


def similar_documents(docs: DataFrame, words: int = WORDS, least_percent: int = LEAST_PERCENT) -> DataFrame:
    """Groups of documents connected by similarity, for ``docs`` (doc_id, text).

    Returns a row per row of ``docs``: doc_id, n_shingles and component_id, the
    smallest doc_id reachable by links, the document's own included. Null and
    empty texts and those without words are linked with nothing. Rows without a
    doc_id are left out of the search and have no component_id. Rows with the
    same doc_id get a component each. Other columns are ignored."""
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    sets = checkpointed(_document_sets(docs, words))
    usable = sets.where("doc_id is not null and set_key is not null")
    chosen = checkpointed(usable.groupBy("set_key").agg(F.min("doc_id").alias("doc_id")))
    components = smallest_reachable(_links(docs.where("doc_id is not null"), usable, chosen, words, least_percent))
    grouped = chosen.join(components, F.col("set_key") == F.col("node"), "left").select("set_key", F.coalesce("component", "set_key").alias("group"), "doc_id")
    smallest = grouped.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    by_set = grouped.join(smallest, "group").select("set_key", "component_id")
    return sets.join(by_set, "set_key", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")
    )


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's group of near-duplicates."""
    return similar_documents(spark.read.parquet(table_path(sf_dir, "documents")))
