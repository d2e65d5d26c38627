"""Packing documents into training sequences as a cutting-stock problem.

A sequence of ``capacity`` tokens is a stock length to cut pieces from. How
many pieces have each length is a small histogram, however many documents
there are. A linear program over it chooses cutting patterns; new patterns are
generated by a knapsack that prices lengths with the program's dual values.
The rounded patterns then say where the n-th piece of each length goes, so
every task places its own pieces by arithmetic and no piece is shuffled.

The program sees lengths rounded up to ``GRAIN`` tokens, which keeps it small;
the patterns are then filled with pieces of exact lengths.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brigade.llm.encoding import ID_TYPE, RankEncoder, id_lists, share_file, tokenizer_file
from brigade.llm.words import slices
from brigade.session import work_dir
from brigade.sources.tables import table_path

CAPACITY = 1024
END_ID = 0
GRAIN = 8
#: The patterns' program ends when at most this share of its sequences could still be saved.
GAP = 0.001
#: Per-part offsets are broadcast up to this size and joined by a shuffle beyond it.
MOST_BROADCAST_BYTES = 64 * 1024 * 1024


class Slots(NamedTuple):
    """Where pieces of one length go: runs of slots, by the pieces' rank.

    The slots of run i have ranks from ``ranks[i]``; each of its sequences,
    from ``sequences[i]`` on, takes ``copies[i]`` pieces from ``offsets[i]`` on."""

    ranks: np.ndarray
    sequences: np.ndarray
    copies: np.ndarray
    offsets: np.ndarray


def _best_pattern(lengths: np.ndarray, values: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable pieces that fit into the capacity, as counts by length."""
    best, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    ends = np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    for room in range(1, capacity + 1):
        best[room], last[room] = best[room - 1], -1
        if end := ends[room]:
            worth = best[room - lengths[:end]] + values[:end]
            k = int(worth.argmax())
            if worth[k] > best[room] + 1e-12:
                best[room], last[room] = worth[k], k
    pattern, room = np.zeros(len(lengths), np.int64), capacity
    while room > 0:
        if last[room] < 0:
            room -= 1
        else:
            pattern[last[room]] += 1
            room -= lengths[last[room]]
    return float(best[capacity]), pattern


def cutting_patterns(counts: Mapping[int, int], capacity: int = CAPACITY, grain: int = GRAIN, gap: float = GAP) -> list[tuple[dict[int, int], int]]:
    """Patterns ({length: pieces}, sequences) that together hold exactly
    ``counts`` pieces of each length, in nearly the fewest sequences."""
    grain = math.gcd(grain, capacity)
    exact: dict[int, list[list[int]]] = {}
    for length in sorted(k for k, n in counts.items() if n > 0):
        exact.setdefault(-(-length // grain), []).append([length, counts[length]])
    rounded = {k: sum(n for _, n in lengths) for k, lengths in exact.items()}
    chosen = []
    for pattern, times in _rounded_patterns(rounded, capacity // grain, gap):
        while times:
            # As many sequences as the exact lengths at hand fill in the same way.
            same = min([times, *(n // pattern[k] for k in pattern for _, n in exact[k][:1])])
            filled: dict[int, int] = {}
            for k, copies in pattern.items():
                left = copies * max(same, 1)
                while left:
                    length, n = exact[k][0]
                    taken = min(n, left)
                    filled[length] = filled.get(length, 0) + (taken // same if same else taken)
                    left -= taken
                    exact[k][0][1] -= taken
                    if exact[k][0][1] == 0:
                        exact[k].pop(0)
            chosen.append((filled, max(same, 1)))
            times -= max(same, 1)
    return chosen


def _rounded_patterns(counts: Mapping[int, int], capacity: int, gap: float) -> list[tuple[dict[int, int], int]]:
    lengths = np.array(sorted(k for k, n in counts.items() if n > 0), np.int64)
    if not len(lengths):
        return []
    need = np.array([counts[int(k)] for k in lengths], float)
    # The first basis: each length in sequences of its own.
    fits = capacity // lengths
    basis, inverse, amounts = np.diag(fits), np.diag(1.0 / fits), need / fits
    while True:
        prices = inverse.sum(axis=0)
        worth, pattern = _best_pattern(lengths, prices, capacity)
        # need @ prices / worth bounds the fewest sequences from below.
        if worth <= 1 + gap:
            break
        change = inverse @ pattern
        rising = change > 1e-9
        ratios = np.where(rising, amounts / np.where(rising, change, 1), np.inf)
        out = int(ratios.argmin())
        step = ratios[out]
        amounts = np.maximum(amounts - step * change, 0)
        amounts[out] = step
        row = inverse[out] / change[out]
        inverse -= np.outer(change, row)
        inverse[out] = row
        basis[:, out] = pattern
    chosen, left = [], need.astype(np.int64)
    for k in np.argsort(-amounts, kind="stable"):
        pattern = basis[:, k]
        used = pattern > 0
        times = min(int(amounts[k] + 1e-6), int((left[used] // pattern[used]).min()))
        if times > 0:
            left -= times * pattern
            chosen.append(({int(n): int(c) for n, c in zip(lengths[used], pattern[used], strict=True)}, times))
    return chosen + _fill(dict(zip(lengths.tolist(), left.tolist(), strict=True)), capacity)


def _fill(left: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Patterns for what rounding leaves over: the longest piece that fits comes
    next, and a pattern repeats while its pieces last."""
    left, chosen = {k: n for k, n in left.items() if n > 0}, []
    while left:
        pattern, room = {}, capacity
        for length in sorted(left, reverse=True):
            if take := min(left[length], room // length):
                pattern[length] = take
                room -= take * length
        times = min(left[k] // c for k, c in pattern.items())
        chosen.append((pattern, times))
        left = {k: n for k, n in ((k, n - times * pattern.get(k, 0)) for k, n in left.items()) if n > 0}
    return chosen


def slots_by_length(patterns: list[tuple[dict[int, int], int]]) -> dict[int, Slots]:
    runs: dict[int, list[tuple[int, int, int, int]]] = {}
    filled: dict[int, int] = {}
    sequence = 0
    for pattern, times in patterns:
        offset = 0
        for length, copies in sorted(pattern.items(), reverse=True):
            runs.setdefault(length, []).append((filled.get(length, 0), sequence, copies, offset))
            filled[length] = filled.get(length, 0) + copies * times
            offset += length * copies
        sequence += times
    return {length: Slots(*np.array(r, np.int64).T) for length, r in runs.items()}


PIECE_SCHEMA = "doc_id bigint, start bigint, length int, doc_tokens bigint, part int, nth bigint, ids array<int>, ids_crc32 bigint"


def _cut_documents(docs: DataFrame, rank_file: str, capacity: int, end_id: int) -> DataFrame:
    """Each document's ids in full pieces and one rest. ``nth`` counts the
    pieces of the same length before this one in the same part."""
    vocabulary = share_file(docs.sparkSession, rank_file)
    end = np.array([end_id], ID_TYPE).tobytes()
    step = capacity * ID_TYPE.itemsize

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, seen = RankEncoder(vocabulary.value), TaskContext.get().partitionId(), [0] * (capacity + 1)
        for batch in slices(batches):
            rows, pieces = [], []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"].to_pylist()), strict=True):
                ids += end
                for at in range(0, len(ids), step):
                    pieces.append(ids[at : at + step])
                    length = len(pieces[-1]) // ID_TYPE.itemsize
                    rows.append((doc_id, at // ID_TYPE.itemsize, length, len(ids) // ID_TYPE.itemsize, part, seen[length]))
                    seen[length] += 1
            types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64()]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True) if rows else [[]] * 6, types, strict=True)]
            names = ["doc_id", "start", "length", "doc_tokens", "part", "nth", "ids", "ids_crc32"]
            sums = pa.array(map(zlib.crc32, pieces), pa.int64())
            yield pa.RecordBatch.from_arrays([*columns, id_lists(pieces), sums], names=names)

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(cut, PIECE_SCHEMA)


def pack_documents(docs: DataFrame, rank_file: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Pack ``docs`` (doc_id, text) into sequences of at most ``capacity`` tokens.

    Returns a row per piece: doc_id, start, length, doc_tokens, ids, their
    checksum ids_crc32 (of little-endian 32-bit integers), sequence_id and offset. A null or empty text is one piece with the end id
    alone; repeated rows are packed like any others; an empty table gives no
    rows. Other columns are ignored."""
    spark = docs.sparkSession
    path = work_dir(spark, "packed-pieces")
    _cut_documents(docs, rank_file, capacity, end_id).write.option("compression", "zstd").parquet(path)
    pieces = spark.read.schema(PIECE_SCHEMA).parquet(path)

    # At most `capacity` rows for each part.
    tallies = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    counts = {r.length: r.n for r in tallies.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = slots_by_length(cutting_patterns(counts, capacity))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        tallies.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
        .groupBy("part")
        .agg(F.map_from_entries(F.collect_list(F.struct("length", "before"))).alias("before"))
    )
    parts = pieces.select("part").distinct().count()
    if parts * capacity * 12 <= MOST_BROADCAST_BYTES:
        offsets = F.broadcast(offsets)
    ranked = pieces.join(offsets, "part").withColumn("rank", F.col("nth") + F.col("before")[F.col("length")])

    kept = ["doc_id", "start", "length", "doc_tokens", "ids", "ids_crc32"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, ranks = batch["length"].to_numpy(), batch["rank"].to_numpy()
            sequences, places = np.zeros(len(ranks), np.int64), np.zeros(len(ranks), np.int64)
            for length in np.unique(lengths):
                own, s = lengths == length, slots[int(length)]
                run = np.searchsorted(s.ranks, ranks[own], side="right") - 1
                within = ranks[own] - s.ranks[run]
                sequences[own] = s.sequences[run] + within // s.copies[run]
                places[own] = s.offsets[run] + within % s.copies[run] * length
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in kept), pa.array(sequences), pa.array(places)], names=[*kept, "sequence_id", "offset"]
            )

    schema = "doc_id bigint, start bigint, length int, doc_tokens bigint, ids array<int>, ids_crc32 bigint, sequence_id bigint, offset bigint"
    return ranked.select(*kept, "rank").mapInArrow(place, schema)


def piece_index(packed: DataFrame) -> DataFrame:
    """Where each packed piece lies, with a checksum in place of its ids."""
    return packed.select("doc_id", "start", F.col("length").cast("bigint"), "ids_crc32", "doc_tokens", "sequence_id", "offset")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack every document and return where each of its pieces lies."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    return piece_index(pack_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken")))
