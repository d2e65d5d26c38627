"""Byte-level encoding that encodes each distinct word of the corpus once.

Texts are cut into words, and the words meet in a shuffle by word, where each
distinct one is encoded once. Its ids then go back to the texts by position.
Sending every occurrence through that shuffle would multiply the corpus, so
texts travel in blocks: a block names its distinct words once and keeps the
texts as positions in that list. Decoding looks ids up in the table of token
bytes, again once a distinct word.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brigade.llm.encoding import SPLIT_PATTERN, cut_at_spaces, read_ranks, share_file, tokenizer_file
from brigade.session import shuffle_partitions
from brigade.sources.tables import table_path

#: Characters of text in a block; one block's words and texts fit easily into a task.
BLOCK_CHARS = 16_000_000
#: Stands between words; no UTF-8 text holds this byte.
SEPARATOR = b"\xff"
#: The shard number of rows that hold a block's texts rather than words.
TEXTS = -1

BLOCK_COLUMNS = pa.schema(
    [("place", pa.int32()), ("block", pa.int64()), ("shard", pa.int32()), *((c, pa.binary()) for c in ("words", "doc_ids", "lengths", "positions", "shards"))]
)
BLOCK_SCHEMA = "place int, block bigint, shard int, words binary, doc_ids binary, lengths binary, positions binary, shards binary"


def _pack(values: np.ndarray) -> bytes:
    """Compressed numbers: all first bytes, then all second ones and so on,
    since the higher bytes are mostly zero."""
    return zstandard.compress(values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes(), 3)


def _unpack(data: bytes, kind: str) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _to_blocks(docs: DataFrame, shards: int) -> DataFrame:
    """Blocks of texts: a row with the texts as positions in the block's word
    list, and a row for each shard of its words. ``place`` deals the rows out:
    words of one shard meet, texts go anywhere."""
    def rows_of(block: int, ids: list[int | None], texts: list[list[str]]) -> pa.RecordBatch:
        counts = Counter(word for text in texts for word in text)
        words = [word for word, _ in counts.most_common()]
        at = {word: k for k, word in enumerate(words)}
        positions = np.fromiter((at[word] for text in texts for word in text), np.uint32, count=counts.total())
        encoded = [word.encode() for word in words]
        of = np.fromiter((zlib.crc32(word) % shards for word in encoded), np.uint16, count=len(words))
        known = np.array([i is not None for i in ids])
        rows = [
            {
                "place": block % shards, "block": block, "shard": TEXTS, "shards": _pack(of), "positions": _pack(positions),
                "doc_ids": _pack(np.concatenate([np.array([i or 0 for i in ids], np.int64), known.astype(np.int64)])),
                "lengths": _pack(np.array([len(t) for t in texts], np.int64)),
            }
        ]
        for shard in np.unique(of):
            own = SEPARATOR.join([encoded[k] for k in np.flatnonzero(of == shard)])
            rows.append({"place": int(shard), "block": block, "shard": int(shard), "words": zstandard.compress(own, 3)})
        return pa.RecordBatch.from_pylist(rows, schema=BLOCK_COLUMNS)

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, chars = TaskContext.get().partitionId() << 32, 0
        ids, texts = [], []
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                ids.append(doc_id)
                texts.append(cut_at_spaces(text or ""))
                chars += len(text or "")
                if chars >= BLOCK_CHARS:
                    yield rows_of(block, ids, texts)
                    block, chars, ids, texts = block + 1, 0, [], []
        if ids:
            yield rows_of(block, ids, texts)

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(to_blocks, BLOCK_SCHEMA)


def encode_by_word(docs: DataFrame, rank_file: str) -> DataFrame:
    """Encode ``docs`` (doc_id, text) and decode the ids again.

    Returns doc_id, n_tokens, ids (the ids as decimals joined by spaces, in bytes) and
    decoded (the bytes they decode to). A null text is an empty one and has no
    ids; repeated rows give repeated results. Other columns are ignored."""
    spark = docs.sparkSession
    vocabulary = share_file(spark, rank_file)
    shards = min(shuffle_partitions(spark), 65_536)
    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Puts each word's ids in the place of the word; texts pass."""
        import tiktoken

        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(vocabulary.value), special_tokens={})
        known: dict[bytes, bytes] = {}
        for batch in batches:
            for row in batch.to_pylist():
                if row["shard"] != TEXTS:
                    words = zstandard.decompress(row["words"]).split(SEPARATOR)
                    for word in words:
                        if word not in known:
                            known[word] = np.array(encoding.encode_ordinary(word.decode()), np.uint32).tobytes()
                    ids = [known[word] for word in words]
                    row["words"] = _pack(np.frombuffer(b"".join(ids), np.uint32))
                    row["lengths"] = _pack(np.array([len(i) // 4 for i in ids], np.uint32))
                yield pa.RecordBatch.from_pylist([row], schema=BLOCK_COLUMNS)

    def reassemble(block: pa.Table) -> pa.Table:
        """A block's texts from its words' ids."""
        token_bytes = {rank: token for token, rank in read_ranks(vocabulary.value).items()}
        rows = {row["shard"]: row for row in block.to_pylist()}
        texts = rows.pop(TEXTS)
        of = _unpack(texts["shards"], "uint16")
        numbers, decoded, tokens = np.empty(len(of), object), np.empty(len(of), object), np.zeros(len(of), np.int64)
        for shard, row in rows.items():
            ids = _unpack(row["words"], "uint32").tolist()
            ends = np.cumsum(_unpack(row["lengths"], "uint32")).tolist()
            own = np.flatnonzero(of == shard).tolist()
            for k, a, b in zip(own, [0, *ends], ends, strict=False):
                tokens[k] = b - a
                numbers[k] = " ".join(map(str, ids[a:b])).encode()
                decoded[k] = b"".join([token_bytes[i] for i in ids[a:b]])
        positions = _unpack(texts["positions"], "uint32")
        doc_ids, known = np.split(_unpack(texts["doc_ids"], "int64"), 2)
        ends = np.cumsum(_unpack(texts["lengths"], "int64"))
        out: dict[str, list] = {"n_tokens": [], "ids": [], "decoded": []}
        for a, b in zip([0, *ends[:-1]], ends, strict=True):
            out["n_tokens"].append(int(tokens[positions[a:b]].sum()))
            out["ids"].append(b" ".join([n for n in numbers[positions[a:b]] if n]))
            out["decoded"].append(b"".join(decoded[positions[a:b]]))
        return pa.table(
            [pa.array(doc_ids, mask=known == 0), pa.array(out["n_tokens"], pa.int64()), pa.array(out["ids"], pa.binary()), pa.array(out["decoded"], pa.binary())], names=["doc_id", "n_tokens", "ids", "decoded"]
        )

    met = _to_blocks(docs, shards).repartition(shards, "place")
    encoded = met.mapInArrow(encode_words, BLOCK_SCHEMA)
    return encoded.groupBy("block").applyInArrow(reassemble, "doc_id bigint, n_tokens bigint, ids binary, decoded binary")


def encoding_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode every document; return its number of tokens and the
    hashes of its ids and of its decoded bytes."""
    encoded = encode_by_word(spark.read.parquet(table_path(sf_dir, "documents")), tokenizer_file("byte_bpe_50k.tiktoken"))
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
