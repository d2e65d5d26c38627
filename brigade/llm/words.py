"""Words as numbers, and sets of them that every task can hold.

Counting something for each run of words would send the whole corpus through a
shuffle several times. The operators on phrases and passages therefore ask a
``KeySet`` first whether a run matters at all.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Texts whose words a task holds apart at once.
TEXTS_AT_ONCE = 200
#: Bits in a set for each key it holds, as long as it may grow.
BITS_A_KEY = 64
#: A set never takes more than 2 ** 30 bits, which are 128 MB. Beyond that it
#: claims more keys that it doesn't hold, and the operators send more rows.
MOST_BITS, LEAST_BITS = 30, 16
#: Bits in one row while a set is put together.
ROW_BITS = 15

_ODD = np.uint64(0x9E3779B97F4A7C15)
_HALF = np.uint64(32)


def slices(batches: Iterable[pa.RecordBatch], rows: int = TEXTS_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """The batches in pieces of few rows."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` words, given the words' hashes."""
    runs = np.zeros(max(0, len(words) - length + 1), np.uint64)
    for at in range(length):
        runs *= _ODD
        runs += words[at : at + len(runs)]
    runs ^= runs >> _HALF
    runs *= _ODD
    runs ^= runs >> _HALF
    return runs


class KeySet(NamedTuple):
    """A set of 64-bit hashes as a bitmap of their first bits.

    It holds every key put in, and claims few others."""

    bits: Broadcast
    size: int

    @classmethod
    def of(cls, keys: DataFrame, column: str) -> KeySet:
        """The set of the distinct hashes in a column."""
        size = int(np.clip(np.ceil(np.log2(BITS_A_KEY * max(1, keys.count()))), LEAST_BITS, MOST_BITS))
        at = F.shiftrightunsigned(column, 64 - size)
        # Dealt out by row first: bitmaps of parts of a row would take more space than the keys.
        places = keys.select(F.shiftright(at, ROW_BITS).alias("row"), at.bitwiseAND((1 << ROW_BITS) - 1).alias("place")).distinct().repartition("row")
        rows = places.groupBy("row").agg(F.bitmap_construct_agg("place").alias("bits")).collect()
        bits = np.zeros((1 << (size - ROW_BITS), (1 << ROW_BITS) // 8), np.uint8)
        for row in rows:
            bits[row["row"]] = np.frombuffer(row["bits"], np.uint8)
        return cls(keys.sparkSession.sparkContext.broadcast(bits.ravel()), size)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        at = hashes >> np.uint64(64 - self.size)
        return (self.bits.value[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1
