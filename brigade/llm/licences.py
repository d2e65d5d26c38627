"""Finding licence notices with a positional index of rare words.

The index knows where each notice has its rarest words, by how many documents
of the corpus hold a word. It holds more of them than a copy may change, so every
copy keeps one. A text is looked up by those words alone: an index
entry and the word's position say where the notice would start. There its
other words are compared by relative position, and the phrases that a licence
can't do without are verified.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brigade.sources.tables import table_path

#: ASCII letters and digits, and every character beyond ASCII.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
#: The share of a notice's words that must stand in their places.
LEAST_SHARE = 0.8


class Notice(NamedTuple):
    label: str
    text: str
    #: Each must stand in the matched place, word for word.
    key_phrases: tuple[str, ...] = ()
    #: A plain mention of a licence's name rather than a notice.
    mention: bool = False


#: Names of licences; every place that has one counts.
MENTIONS = (
    Notice("mit", "mit license", ("mit license",), mention=True),
    Notice("apache", "apache license", ("apache license",), mention=True),
    Notice("gpl", "general public license", ("general public license",), mention=True),
)
#: The licences' own notices and the usual one-line grants.
NOTICES = (
    Notice("apache-2.0", "licensed under the apache license version 2 0", ("apache license version 2 0",)),
    Notice("mit-grant", "released under the mit license", ("mit license",)),
    Notice("gpl-3.0", "licensed under the gnu general public license version 3", ("general public license version 3",)),
    Notice("gpl-2.0", "licensed under the gnu general public license version 2", ("general public license version 2",)),
    Notice("cc-by-nc-4.0", "licensed under cc by nc 4 0", ("cc by nc 4 0",)),
    Notice("cc-by-4.0", "licensed under cc by 4 0", ("cc by 4 0",)),
    Notice("reserved", "all rights reserved", ("all rights reserved",)),
    Notice(
        "mit-text",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software "
        "to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell "
        "copies of the software",
        ("permission is hereby granted free of charge",),
    ),
    Notice(
        "bsd-text",
        "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
        ("redistribution and use in source and binary forms",),
    ),
    Notice(
        "gpl-text",
        "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free "
        "software foundation",
        ("gnu general public license",),
    ),
    Notice("mpl-text", "this source code form is subject to the terms of the mozilla public license v 2 0", ("mozilla public license",)),
)


def words_of(texts: pa.Array) -> Iterator[list[str]]:
    """The words of each text, with A-Z in lower case; a null text has none."""
    for text in pc.ascii_lower(texts).to_pylist():
        yield WORD.findall(text or "")


def document_frequencies(docs: DataFrame, notices: tuple[Notice, ...]) -> dict[str, int]:
    """How many documents hold each word of the notices."""
    wanted = {word for notice in notices for word in notice.text.split()}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for batch in batches:
            for words in words_of(batch["text"]):
                found.update(wanted.intersection(words))
        yield pa.RecordBatch.from_pydict({"word": pa.array(found, pa.string()), "n": pa.array(found.values(), pa.int64())})

    counted = docs.select("text").mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    return {row.word: row.n for row in counted.collect()}  # a row a word of the notices at most


def _stands(phrase: list[str], words: list[str], first: int, end: int) -> bool:
    return any(words[k : k + len(phrase)] == phrase for k in range(max(first, 0), min(end, len(words)) - len(phrase) + 1))


class RareWordIndex:
    """Where notices have their rarest words."""

    def __init__(self, notices: tuple[Notice, ...], frequencies: Mapping[str, int], least_share: float = LEAST_SHARE):
        self._least_share = least_share
        self._notices = [(n, n.text.split(), [p.split() for p in n.key_phrases]) for n in notices]
        self._places: dict[str, list[tuple[int, int]]] = {}
        for k, (notice, words, _) in enumerate(self._notices):
            # Words that may differ in a copy. Those that no document holds differ in every copy.
            spare = 0 if notice.mention else sum((len(words) - m) / len(words) >= least_share for m in range(1, len(words) + 1))
            spare -= sum(not frequencies.get(word) for word in words)
            for word in sorted({w for w in words if frequencies.get(w)}, key=lambda w: (frequencies[w], w)):
                if spare < 0:
                    break
                places = [(k, at) for at, w in enumerate(words) if w == word]
                self._places.setdefault(word, []).extend(places)
                spare -= len(places)

    def find(self, words: list[str]) -> list[dict]:
        """Every place of a notice, in order: label, mention, first_word, share."""
        places = self._places
        starts = {(at - offset, k) for at, word in enumerate(words) if word in places for k, offset in places[word]}
        found = []
        for first, k in sorted(starts):
            notice, own, phrases = self._notices[k]
            if notice.mention:
                share = float(first >= 0 and words[first : first + len(own)] == own)
            else:
                share = sum(0 <= first + i < len(words) and words[first + i] == word for i, word in enumerate(own)) / len(own)
            if share >= self._least_share and all(_stands(p, words, first, first + len(own)) for p in phrases):
                found.append({"label": notice.label, "mention": notice.mention, "first_word": first, "share": share})
        return found


PLACES = pa.list_(pa.struct([("label", pa.string()), ("mention", pa.bool_()), ("first_word", pa.int64()), ("share", pa.float64())]))


def find_licences(docs: DataFrame, notices: tuple[Notice, ...] = (*MENTIONS, *NOTICES)) -> DataFrame:
    """Every licence notice and mention in ``docs`` (doc_id, text).

    Returns a row per document: doc_id, n_words and places, an array of label,
    mention, first_word (from 0) and share (of the notice's words in place). A
    null or empty text has no words and no places; repeated rows are scanned
    like any others. Other columns are ignored."""
    frequencies = document_frequencies(docs, notices)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = RareWordIndex(notices, frequencies)
        for batch in batches:
            n_words, places = [], []
            for words in words_of(batch["text"]):
                n_words.append(len(words))
                places.append(index.find(words))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(n_words, pa.int64()), pa.array(places, PLACES)], names=["doc_id", "n_words", "places"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        scan, "doc_id bigint, n_words bigint, places array<struct<label:string,mention:boolean,first_word:bigint,share:double>>"
    )


def document_licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licences that each document names or grants, and where it names them."""
    found = find_licences(spark.read.parquet(table_path(sf_dir, "documents")))
    mentions = F.filter("places", lambda p: p["mention"])
    starts = F.transform(mentions, lambda p: p["first_word"])

    def labels(places):
        return F.concat_ws(",", F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))))

    return found.select(
        "doc_id",
        "n_words",
        F.size(mentions).cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(mentions).alias("base_labels"),
        labels(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda p: p["share"])), F.lit(0.0)).alias("score"),
    )
