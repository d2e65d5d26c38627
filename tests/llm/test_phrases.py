"""Operators on passages, features and phrases against plain versions, on small
tables made up for the tests."""

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from brigade.llm import collocations, repeated_passages, target_sampling
from brigade.llm.words import KeySet

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def random_texts(seed, n, words, most=60):
    rng = np.random.default_rng(seed)
    marks = [" ", " ", " ", "  ", ". ", ",", "\n", "\t"]
    return ["".join(f"{'Wé'[k % 2]}{k}{marks[m]}" for k, m in zip(rng.integers(0, words, size), rng.integers(0, 8, size))) for size in rng.integers(0, most, n)]


def table(spark, rows, schema="doc_id bigint, text string, lang string"):
    """Documents with extra columns whose names the operators use too."""
    return spark.createDataFrame([(*row, 1, "x") for row in rows], schema + ", n_words int, score string")


@pytest.fixture
def odd_rows():
    texts = random_texts(1, 40, 4) + random_texts(2, 40, 40)
    shared = " ".join(f"s{k}" for k in range(30))
    texts += [f"a b {shared} c", f"{shared} d", f"x {shared[:70]}", None, "", " \n ", texts[3], "long " * 30_000]
    rows = [(i, text, "de" if i % 3 else None) for i, text in enumerate(texts)]
    return [*rows, rows[5], (7, f"other text {shared}", "de"), (None, shared, None)]


def plain_passages(rows, window):
    split = [[w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w] for _, text, _ in rows]
    first = {}
    for (doc_id, _, _), words in zip(rows, split):
        for k in range(len(words) - window + 1 if doc_id is not None else 0):
            key = tuple(words[k : k + window])
            first[key] = min(first.get(key, doc_id), doc_id)
    for (doc_id, _, _), words in zip(rows, split):
        gone = set()
        for k in range(len(words) - window + 1 if doc_id is not None else 0):
            if first[tuple(words[k : k + window])] < doc_id:
                gone.update(range(k, k + window))
        yield doc_id, " ".join(w for k, w in enumerate(words) if k not in gone), len(words), len(gone)


@pytest.mark.parametrize(("window", "most_passages"), [(13, 2000), (13, 1), (4, 3)])
def test_repeated_passages_match_all_windows(spark, odd_rows, monkeypatch, window, most_passages):
    monkeypatch.setattr(repeated_passages, "MOST_PASSAGES", most_passages)
    monkeypatch.setattr(repeated_passages, "SHARD_PASSAGES", 20)
    got = repeated_passages.drop_repeated_passages(table(spark, odd_rows), window)
    assert got.columns == ["doc_id", "text", "lang", "n_words", "score", "n_removed"]
    found = Counter((r.doc_id, r.text, r.n_words, r.n_removed) for r in got.collect())
    assert found == Counter(plain_passages(odd_rows, window))
    assert any(removed for _, _, _, removed in found)


def test_an_automaton_knows_the_first_document_of_every_part():
    rng = np.random.default_rng(3)
    passages = [[b"%d" % w for w in rng.integers(0, 3, size)] for size in rng.integers(1, 12, 60)]
    automaton = repeated_passages.SuffixAutomaton()
    for document, words in enumerate(passages):
        automaton.add(words, 100 - document)
    automaton.settle()
    for window in (1, 2, 4):
        for words in passages:
            parts = [words[k : k + window] for k in range(len(words) - window + 1)]
            want = [min(100 - d for d, other in enumerate(passages) for k in range(len(other)) if other[k : k + window] == part) for part in parts]
            assert automaton.first_documents(words, window) == want


def features(text):
    words = WORD.findall((text or "").translate(LOWER))
    return len(words), [zlib.crc32(f.encode()) % 10_000 for f in [*words, *(f"{a} {b}" for a, b in zip(words, words[1:]))]]


def test_sampling_matches_whole_texts(spark, odd_rows):
    target = random_texts(5, 10, 9) + [None]
    source, wanted = Counter(), Counter()
    for _, text, _ in odd_rows:
        source.update(features(text)[1])
    for text in target:
        wanted.update(features(text)[1])
    both = source.total() + 10_000, wanted.total() + 10_000
    gains = [math.floor(1000 * math.log((wanted[b] + 1) * both[0] / ((source[b] + 1) * both[1]))) for b in range(10_000)]
    rows = []
    for doc_id, text, _ in odd_rows:
        n_words, found = features(text)
        weight = sum(gains[b] for b in found) // len(found) if found else 0
        drawn = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        score = None if doc_id is None else weight + math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2**32)))
        rows.append([doc_id, len(found), weight, score, None, n_words])
    eligible = sorted((r for r in rows if r[5] >= 20 and r[0] is not None), key=lambda r: (-r[3], *r[:3]))
    for rank, row in enumerate(eligible[: 25 * len(eligible) // 100], 1):
        row[4] = rank
    got = target_sampling.sample_like(table(spark, odd_rows), spark.createDataFrame([(t,) for t in target], "text string"))
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert Counter(map(tuple, got.collect())) == Counter(tuple(r[:5]) for r in rows)


def plain_collocations(rows, top):
    totals, counts = Counter(), defaultdict(Counter)
    for _, text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = [w for w in re.split(r"[\x20\x09]+", piece) if w]
            totals[lang or "und"] += len(words)
            for k in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        scored = []
        for phrase, a in f.items():
            longer = [n for other, n in f.items() if len(other) == 3 and len(phrase) == 2 and phrase in (other[:2], other[1:]) and n >= 10]
            if len(phrase) > 1 and a >= 10 and not any(100 * n >= 50 * a for n in longer):
                score, k = min((1_000_000 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase)))
                scored.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            yield lang, rank, phrase.decode(), -a, left, right, totals[lang], -score


@pytest.mark.parametrize("group", [200_000, 15])
def test_collocations_match_plain_counts(spark, odd_rows, monkeypatch, group):
    monkeypatch.setattr(collocations, "GROUP_SUFFIXES", group)
    rows = odd_rows + [(i, text, "fr") for i, text in enumerate(random_texts(8, 60, 5))]
    got = collocations.collocations(table(spark, rows), top=25)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    want = Counter(plain_collocations(rows, 25))
    assert len(want) > 25 and Counter(map(tuple, got.collect())) == want


def test_empty_tables_give_no_rows(spark):
    empty = table(spark, [(1, "x", "de")]).limit(0)
    assert repeated_passages.drop_repeated_passages(empty).isEmpty()
    assert target_sampling.sample_like(empty, empty).isEmpty()
    assert collocations.collocations(empty).isEmpty()


def test_a_key_set_holds_its_keys_and_few_others(spark):
    keys = np.random.default_rng(0).integers(-(2**63), 2**63 - 1, 20_000)
    held = KeySet.of(spark.createDataFrame([(int(k),) for k in keys[:10_000]], "key bigint"), "key").holds(keys.view(np.uint64))
    assert held[:10_000].all() and held[10_000:].mean() < 0.03
