"""Phrases whose words stand together more often than apart, by language.

Phrases of two or three words are counted in a suffix tree. Every word starts
a suffix, cut off after three words, so the tree's paths are the phrases and
the leaves below a path add up to its count. The tree is partitioned
vertically: suffixes that start with the same pair belong together, pairs are
dealt into groups of a bounded size, and each group builds its own subtrees. A
pair that would fill a group by itself is extended by the next word.

Pairs are tallied by hash beforehand. That gives their sizes, and shows which
suffixes can't hold a frequent phrase at all.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brigade.llm.words import KeySet, run_hashes, slices, word_hashes
from brigade.session import checkpointed
from brigade.sources.tables import table_path

LEAST_COUNT = 10
#: A phrase goes if a longer one has at least this percentage of its count.
COVERED_PERCENT = 50
TOP = 2000
#: Suffixes in a group, which bounds the memory for its subtrees.
GROUP_SUFFIXES = 200_000

#: Stands for the end of a piece of text; no UTF-8 text holds this byte.
BREAK = b"\xff"
#: Lowers A-Z and turns the characters that end a piece into BREAK.
_PLAIN = bytes(0xFF if chr(c) in ".,;:!?\n\v\f\r" else c for c in range(256)).lower()


def _words_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """All words of some texts in one language, with BREAK between pieces."""
    for batch in slices(batches):
        texts: dict[str, list[bytes]] = {}
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True):
            texts.setdefault(lang, []).append(text)
        for lang, own in texts.items():
            yield lang, BREAK.join([text.translate(_PLAIN) for text in own]).replace(BREAK, b" \xff ").split()


def _phrase_hashes(lang: str, words: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each run of words in this language, and whether it is whole."""
    hashes = word_hashes(words)
    ends = np.cumsum(np.concatenate([[0], hashes == word_hashes([BREAK])]))
    whole = ends[length:] == ends[: max(0, len(ends) - length)]
    return run_hashes(hashes, length) ^ word_hashes([lang.encode()]), whole


def _tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words, of pairs by hash, and of all words (with neither)."""
    for lang, words in _words_by_language(batches):
        counts = Counter(words)
        del counts[BREAK]
        pairs, whole = _phrase_hashes(lang, words, 2)
        pairs, times = np.unique(pairs[whole], return_counts=True)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([lang] * (len(counts) + 1) + [None] * len(pairs), pa.string()),
                pa.array([None, *(word.decode() for word in counts)] + [None] * len(pairs), pa.string()),
                pa.concat_arrays([pa.nulls(len(counts) + 1, pa.int64()), pa.array(pairs.view(np.int64))]),
                pa.array([counts.total(), *counts.values(), *times.tolist()], pa.int64()),
            ],
            names=["lang", "word", "pair", "n"],
        )


def _suffixes(texts: DataFrame, frequent: KeySet, heavy: KeySet, groups: int) -> DataFrame:
    """Suffixes that start with a frequent pair, with their group. A third word
    is left out if it makes no frequent pair with the second. ``split`` marks
    the suffixes of heavy pairs, which several groups share."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words in _words_by_language(batches):
            pairs, whole = _phrase_hashes(lang, words, 2)
            triples, _ = _phrase_hashes(lang, words, 3)
            known = np.append(frequent.holds(pairs) & whole, False)
            starts = np.flatnonzero(known)
            longer = known[starts + 1]
            prefixes, split = pairs[starts], heavy.holds(pairs[starts])
            extended = split & longer
            prefixes[extended] = triples[starts[extended]]
            cut = [b" ".join(words[at : at + 2 + more]) for at, more in zip(starts.tolist(), longer.tolist(), strict=True)]
            suffixes = Counter(zip((prefixes % np.uint64(groups)).tolist(), split.tolist(), cut, strict=True))
            columns = list(zip(*suffixes, strict=True)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(columns[0], pa.int32()), pa.array(columns[1], pa.bool_()), pa.array([lang] * len(suffixes), pa.string()),
                    pa.array([suffix.decode() for suffix in columns[2]], pa.string()), pa.array(list(suffixes.values()), pa.int64()),
                ],
                names=["part", "split", "lang", "suffix", "n"],
            )

    return texts.mapInArrow(find, "part int, split boolean, lang string, suffix string, n bigint")


def _subtrees(least: int, leaves: pa.Table) -> pa.Table:
    """The counts of all paths in a group's subtrees. Rare phrases are left out
    unless other groups hold more of them."""
    trees: dict[tuple[str, str], dict[str, int]] = {}
    shared = set()
    for row in leaves.to_pylist():
        first, second, *third = row["suffix"].split(" ")
        root = (row["lang"], f"{first} {second}")
        trees.setdefault(root, {})["".join(third)] = row["n"]
        if row["split"]:
            shared.add(root)
    paths = [(*root, n) for root, tree in trees.items() if (n := sum(tree.values())) >= least or root in shared]
    paths += [(lang, f"{pair} {third}", n) for (lang, pair), tree in trees.items() for third, n in tree.items() if third and n >= least]
    return pa.table([pa.array(c, t) for c, t in zip(zip(*paths, strict=True) if paths else [[]] * 3, [pa.string(), pa.string(), pa.int64()], strict=True)], names=["lang", "phrase", "n"])


def phrase_counts(texts: DataFrame, tallies: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """Every phrase of two or three words that ``texts`` (lang, text) hold at least
    ``least`` times: lang, phrase, n. ``tallies`` are the counts by ``_tally``."""
    pairs = tallies.where((F.col("n") >= least) & F.col("pair").isNotNull())
    groups = -(-(pairs.agg(F.sum("n")).first()[0] or 1) // GROUP_SUFFIXES)
    suffixes = _suffixes(texts, KeySet.of(pairs, "pair"), KeySet.of(pairs.where(F.col("n") > GROUP_SUFFIXES), "pair"), groups)
    leaves = suffixes.repartition("part").groupBy("part", "split", "lang", "suffix").agg(F.sum("n").alias("n"))
    paths = leaves.groupBy("part").applyInArrow(lambda group: _subtrees(least, group), "lang string, phrase string, n bigint")
    return paths.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def collocations(docs: DataFrame, least: int = LEAST_COUNT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language in ``docs`` (lang, text), by how much
    oftener their words stand together than their parts' counts suggest.

    Returns lang, rank, phrase, a (the phrase's count), l and r (those of its two
    parts, cut where they fit together worst), n (all words of the language) and
    score. A null text has no words, a null language is ``und``. Repeated rows
    count each time, equal scores are ordered by count and phrase, a language
    without frequent phrases and an empty table have no rows. Other columns are
    ignored, and texts may have any length."""
    texts = docs.where("text is not null").select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary"))
    tallied = texts.mapInArrow(_tally, "lang string, word string, pair bigint, n bigint").groupBy("lang", "word", "pair").agg(F.sum("n").alias("n"))
    tallies = checkpointed(tallied.where((F.col("n") >= least) | (F.col("word").isNull() & F.col("pair").isNull())))
    phrases = checkpointed(phrase_counts(texts, tallies, least))
    words = tallies.where("word is not null").select("lang", F.col("word").alias("phrase"), "n")
    counts = words.unionByName(phrases)

    def part(words: int) -> Column:
        """The phrase's first words, or its last ones if negative."""
        return F.substring_index("phrase", " ", words)

    triple = F.size(F.split("phrase", " ")) == 3
    longer = phrases.where(triple).select("lang", F.explode(F.array(part(2), part(-2))).alias("phrase"), "n")
    covered = longer.groupBy("lang", "phrase").agg(F.max("n").alias("longest"))
    candidates = phrases.join(covered, ["lang", "phrase"], "left").where(f"longest is null or 100 * longest < {COVERED_PERCENT} * n")

    def cut(k: int, left: Column, right: Column) -> Column:
        return F.struct(F.lit(k).alias("k"), left.alias("left"), right.alias("right"))

    cuts = F.when(triple, F.array(cut(1, part(1), part(-2)), cut(2, part(2), part(-1)))).otherwise(F.array(cut(1, part(1), part(-1))))
    scored = (
        candidates.select("lang", "phrase", F.col("n").alias("a"), F.inline(cuts))
        .join(counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
        .join(counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
        # Decimals, since the products may need more than 64 bits.
        .withColumn("score", F.expr("(cast(a as decimal(18)) * cast(a as decimal(18)) * 1000000) div (cast(l as decimal(18)) * cast(r as decimal(18)))"))
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct("score", "k", "l", "r")).alias("lowest"))
        .select("lang", "phrase", "a", "lowest.l", "lowest.r", "lowest.score")
    )
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    totals = tallies.where("word is null and pair is null").select("lang", "n")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).join(totals, "lang")
    return ranked.select("lang", F.col("rank").cast("bigint"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The strongest collocations of each language in all documents."""
    return collocations(spark.read.parquet(table_path(sf_dir, "documents")))
