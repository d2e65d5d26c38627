"""Subword encoding of whole texts at corpus speed.

The tokenizers library spends most of its time on words it has already seen, so
``TextEncoder`` encodes each distinct word once per worker. ``RankEncoder`` is fast
enough to take whole texts. Both return the ids that the tokenizers library
gives for the whole text.
"""

from __future__ import annotations

import base64
import os
import re
import string
import zlib
from collections.abc import Iterable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession

#: Token ids inside tasks are little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")
#: Beyond this count a worker forgets encoded words, first those it has not used
#: again, which bounds its memory.
MOST_WORDS = 1_000_000
#: Characters that may follow a word without a space.
MARKS = string.punctuation.encode()
#: Texts whose words are held apart at once.
TEXTS_AT_ONCE = 1000

_SPACE_BEFORE_SPACE = re.compile(r" (?=\s|\Z)")
_SPACE_BEFORE_WORD = re.compile(r" (?=\S)")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file; the folder defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def share_file(spark: SparkSession, path: str) -> Broadcast:
    """A vocabulary file's bytes for every executor. Vocabularies are a few
    megabytes and don't grow with the data."""
    return spark.sparkContext.broadcast(Path(path).read_bytes())


def cut_at_spaces(text: str) -> list[str]:
    """Pieces that encode separately to the ids of the whole text. Every piece
    but the first starts with the space it was cut at."""
    pieces = _SPACE_BEFORE_WORD.split(text) if _SPACE_BEFORE_SPACE.search(text) else text.split(" ")
    return [pieces[0], *[" " + p for p in pieces[1:]]]


class TextEncoder:
    """Encodes texts to id bytes with a tokenizers vocabulary that drops white
    space and ignores case, so that each distinct lower-case word is encoded once.

    Strings that look like special tokens are ordinary text, and none are added."""

    def __init__(self, vocabulary: bytes, most_words: int = MOST_WORDS):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(vocabulary.decode())
        self._tokenizer.encode_special_tokens = True
        self._normalizer = self._tokenizer.normalizer
        suffix, ids = getattr(self._tokenizer.model, "end_of_word_suffix", None), self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(ids.values()) + 1, bool)
        self._ends_word[[i for token, i in ids.items() if suffix and token.endswith(suffix)]] = True
        self._most_words = most_words
        self._known: dict[bytes, bytes] = {}
        self._used_again: dict[bytes, bytes] = {}

    def _ids(self, words: list[bytes]) -> list[bytes]:
        """The ids of distinct words, which are encoded if they aren't known. Once
        three quarters of the room are taken, words that come again are noted, to stay known."""
        if len(self._known) > self._most_words:
            self._known, self._used_again = self._used_again, {}
        found = list(map(self._known.get, words))
        if len(self._known) > self._most_words * 3 // 4:
            self._used_again.update({word: ids for word, ids in zip(words, found, strict=True) if ids is not None})
        self._learn([word for word, ids in zip(words, found, strict=True) if ids is None])
        return [self._known[word] if ids is None else ids for word, ids in zip(words, found, strict=True)]

    def _learn(self, words: list[bytes]) -> None:
        """Encodes new words. Marks after an ASCII letter are tokens of their own,
        so that a word is the same one with and without them."""
        known = self._known
        marked = {word: stem for word in words if (stem := word.rstrip(MARKS)) != word and stem[-1:].isalpha()}
        parts = set(words).difference(marked)
        parts.update(marked.values(), [word[len(stem) :] for word, stem in marked.items()])
        self._encode(parts.difference(known))
        known.update({word: known[stem] + known[word[len(stem) :]] for word, stem in marked.items()})

    def _encode(self, words: set[bytes]) -> None:
        """Encodes words of ASCII letters, which are in lower case and need no
        normalizer, words of other letters, and the rest."""
        plain = [word for word in words if word.isalpha()]
        others = words.difference(plain)
        letters = [word for word in others if word.decode().isalpha()]
        self._tokenizer.normalizer = None
        left = self._cut_after_ends(plain)
        self._tokenizer.normalizer = self._normalizer
        left += self._cut_after_ends(letters)
        self._cut_by_places([*left, *others.difference(letters)])

    def _cut_after_ends(self, words: list[bytes]) -> list[bytes]:
        """Encodes words joined to one text and cuts the ids after each token that
        ends a word. Returns the words if they have more or fewer such tokens."""
        [encoded] = self._tokenizer.encode_batch_fast([b" ".join(words).decode()], add_special_tokens=False)
        ids = np.array(encoded.ids, ID_TYPE)
        ends = np.flatnonzero(self._ends_word[ids]) + 1
        if len(ends) != len(words):
            return words
        self._keep(words, ids, [0, *ends.tolist()])
        return []

    def _cut_by_places(self, words: list[bytes]) -> None:
        """The same for any words: their places in the text are slower to keep."""
        texts = [word.decode() for word in words]
        encoded = self._tokenizer.encode(" ".join(texts), add_special_tokens=False)
        starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
        bounds = np.searchsorted([start for start, _ in encoded.offsets], starts)
        self._keep(words, np.array(encoded.ids, ID_TYPE), bounds.tolist())

    def _keep(self, words: list[bytes], ids: np.ndarray, bounds: list[int]) -> None:
        data, size = ids.tobytes(), ID_TYPE.itemsize
        self._known.update({word: data[a * size : b * size] for word, a, b in zip(words, bounds[:-1], bounds[1:], strict=True)})

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """The ids of each text as bytes; a null text is an empty one."""
        texts, encoded = [text or "" for text in texts], []
        for at in range(0, len(texts), TEXTS_AT_ONCE):
            cut = pc.ascii_split_whitespace(pc.ascii_lower(pa.array(texts[at : at + TEXTS_AT_ONCE], pa.large_string())))
            places = cut.values.dictionary_encode()
            words = places.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()
            encoded += self._joined(self._ids(words), places.indices.to_numpy(), cut.offsets.to_numpy())
        return encoded

    @staticmethod
    def _joined(word_ids: list[bytes], places: np.ndarray, offsets: np.ndarray) -> list[bytes]:
        """The ids of texts, given the ids of the distinct words, which of them stands
        at each place, and each text's first place."""
        ids, size = np.frombuffer(b"".join(word_ids), ID_TYPE), ID_TYPE.itemsize
        lengths = np.fromiter(map(len, word_ids), np.int64, len(word_ids)) // size
        starts = np.cumsum(lengths) - lengths
        bounds = np.concatenate([[0], np.cumsum(lengths[places])])
        data = ids[np.repeat(starts[places] - bounds[:-1], lengths[places]) + np.arange(bounds[-1])].tobytes()
        cuts = (bounds[offsets] * size).tolist()
        return [data[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


@lru_cache(maxsize=1)
def text_encoder(vocabulary: bytes) -> TextEncoder:
    """This process's encoder, which keeps its words from one task to the next."""
    return TextEncoder(vocabulary)


SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(rank_file: bytes) -> dict[bytes, int]:
    """A .tiktoken file's token bytes and ids."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines()) if token}


class RankEncoder:
    """Encodes texts by the ranks of a byte-level vocabulary. Its ids are those of
    the same vocabulary in the tokenizers library, in a fraction of the time."""

    def __init__(self, rank_file: bytes):
        import tiktoken

        self._encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(rank_file), special_tokens={})

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """The ids of each text as bytes; a null text is an empty one."""
        return [np.array(self._encoding.encode_ordinary(text or ""), ID_TYPE).tobytes() for text in texts]


def id_lists(encoded: list[bytes]) -> pa.ListArray:
    """Id bytes, one entry a text, as an Arrow column of integer lists."""
    offsets = np.zeros(len(encoded) + 1, np.int32)
    np.cumsum([len(e) // ID_TYPE.itemsize for e in encoded], out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(encoded), np.int32)))


def checksums(ids: pa.ListArray) -> list[int]:
    """The unsigned crc32 of each list's ids as little-endian 32-bit integers."""
    values = np.ascontiguousarray(ids.values.to_numpy(zero_copy_only=False), ID_TYPE)
    offsets = ids.offsets.to_numpy()
    return [zlib.crc32(values[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
