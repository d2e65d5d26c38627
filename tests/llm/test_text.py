"""Text operators against plain versions, on small tables made up for the tests."""

import hashlib
import time
import zlib
from collections import Counter

import numpy as np
import pytest

from brigade.llm import encoding, licences, main_text, packing, repeated_lines, similar_sets, token_files, toxicity, word_encoding
from brigade.session import work_dir

LONG = "A line that is long enough to count as one that many documents repeat"
TEXTS = [
    (5, "The quick  brown fox.\nIt's   late, isn't it? \n"),
    (1, None),
    (3, ""),
    (2, "Released under the MIT License. " + "word " * 3000),
    (4, "äöü ÇA va 12 345 <|endoftext|> \t\n\n end"),
    (4, "äöü ÇA va 12 345 <|endoftext|> \t\n\n end"),
    (None, "no id here"),
]


def table(spark, rows, more="part string, n_tokens string"):
    """A documents table with extra columns whose names the operators use too."""
    return spark.createDataFrame([(i, t, "x", "y") for i, t in rows], f"doc_id bigint, text string, {more}")


def ids_of(name, text):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(encoding.tokenizer_file(name))
    tokenizer.encode_special_tokens = True
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_token_files_read_back_in_order(spark):
    path = token_files.write_token_files(table(spark, TEXTS), work_dir(spark, "test"), encoding.tokenizer_file("word_bpe_49k.json"))
    rows = token_files.read_token_files(spark, path).join(token_files.part_starts(spark, path), "part").collect()
    assert Counter((r.doc_id, tuple(r.ids)) for r in rows) == Counter((i, (*ids_of("word_bpe_49k.json", t), 2)) for i, t in TEXTS)
    at = 0
    for r in sorted(rows, key=lambda r: r.part_start + r.start_in_part):
        assert r.part_start + r.start_in_part == at
        at += r.n_tokens
    assert [r.doc_id for r in token_files.read_token_files(spark, path, [3]).collect()] == [3]


def test_words_in_use_are_encoded_once_when_others_are_forgotten(monkeypatch):
    """Made-up words: some come in every text, the others only once."""
    name, learned = "word_bpe_49k.json", Counter()
    with open(encoding.tokenizer_file(name), "rb") as file:
        encoder = encoding.TextEncoder(file.read(), most_words=1000)
    encode = encoder._encode
    monkeypatch.setattr(encoder, "_encode", lambda words: (learned.update(words), encode(words)))
    letters = "abcdefghijklmnopqrstuvwxyz"
    texts = [f" The\tcafé's É%%% don't### x2y, {' '.join(a + b + 'q***' for b in letters)}\u00a0end... " for a in letters]
    for text in texts:
        assert np.frombuffer(encoder.encode([text])[0], encoding.ID_TYPE).tolist() == ids_of(name, text)
    assert learned[b"the"] == 1 and learned[b"aaq"] == 1 and len(encoder._known) < 1000


def test_words_encode_and_decode(spark):
    rows = word_encoding.encode_by_word(table(spark, TEXTS), encoding.tokenizer_file("byte_bpe_50k.tiktoken")).collect()
    want = Counter((i, " ".join(map(str, ids_of("byte_bpe_50k.json", t))), (t or "").encode()) for i, t in TEXTS)
    assert Counter((r.doc_id, bytes(r.ids).decode(), bytes(r.decoded)) for r in rows) == want


def test_packing_places_every_token_once(spark):
    packed = packing.pack_documents(table(spark, TEXTS), encoding.tokenizer_file("byte_bpe_50k.tiktoken"), capacity=64).persist()
    assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in packed.collect())
    rows = packing.piece_index(packed).collect()
    whole = {i: np.array([*ids_of("byte_bpe_50k.json", t), 0], "<u4") for i, t in TEXTS}
    for r in rows:
        assert r.ids_crc32 == zlib.crc32(whole[r.doc_id][r.start : r.start + r.length].tobytes())
    assert sum(r.length for r in rows) == sum(len(whole[i]) for i, _ in TEXTS)
    for sequence in {r.sequence_id for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 64


def test_patterns_hold_all_pieces_with_little_room_left():
    counts = Counter((np.random.default_rng(1).lognormal(5, 1, 20_000).astype(int) % 1023 + 1).tolist())
    patterns = packing.cutting_patterns(counts)
    held = Counter()
    for pattern, times in patterns:
        assert sum(k * n for k, n in pattern.items()) <= 1024
        for length, n in pattern.items():
            held[length] += n * times
    assert held == counts
    assert sum(k * n for k, n in counts.items()) > 0.97 * 1024 * sum(times for _, times in patterns)


def test_licences_are_found_in_place(spark):
    rows = {r.doc_id: r for r in licences.find_licences(table(spark, TEXTS)).collect()}
    assert [(p.label, p.first_word) for p in rows[2].places] == [("mit-grant", 0), ("mit", 3)]
    assert rows[1].n_words == rows[3].n_words == 0 and rows[1].places == []


def test_every_copy_of_a_notice_is_found(spark):
    """Against a comparison at every word; the copies have made-up changes, rare words first."""
    docs = []
    rng = np.random.default_rng(3)
    for notice in licences.NOTICES:
        words = notice.text.split()
        docs.append(notice.text)
        for changed in range(1, len(words) // 4 + 1):
            for rarest in (True, False):
                order = sorted(range(len(words)), key=lambda i: (words.count(words[i]), -len(words[i]))) if rarest else rng.permutation(len(words))
                swapped = set(list(order)[:changed])
                docs.append("intro " * changed + " ".join("other" if i in swapped else w for i, w in enumerate(words)) + " outro")
    found = {r.doc_id: r.places for r in licences.find_licences(table(spark, list(enumerate(docs)))).collect()}
    for k, text in enumerate(docs):
        words = text.split()
        want = set()
        for notice in (*licences.MENTIONS, *licences.NOTICES):
            own = notice.text.split()
            for first in range(-len(own) + 1, len(words)):
                share = sum(0 <= first + i < len(words) and words[first + i] == w for i, w in enumerate(own)) / len(own)
                within = f" {' '.join(words[max(0, first) : first + len(own)])} "
                if share >= (1 if notice.mention else licences.LEAST_SHARE) and all(f" {p} " in within for p in notice.key_phrases):
                    want.add((notice.label, first))
        assert {(p.label, p.first_word) for p in found[k]} == want


def test_kept_line_state_follows_inserts_and_deletes(spark):
    """Made-up documents that share lines; the result must be that of a rebuild."""
    rng = np.random.default_rng(4)
    pool = [f"{LONG} number {k}" for k in range(60)]
    docs = [(i, "\n".join([*rng.choice(pool, 6), f"own {i}"])) for i in range(60)]
    first, later, rest = docs[:40], docs[40:], docs[10:]
    state = repeated_lines.line_state(repeated_lines.line_references(table(spark, first)))
    state = repeated_lines.changed_state(state, repeated_lines.add_references(state.references, table(spark, later)))
    gone = spark.createDataFrame([(i,) for i in range(10)], "doc_id bigint")
    state = repeated_lines.changed_state(state, repeated_lines.delete_references(state.references, gone))
    got = {r.doc_id: r.text for r in repeated_lines.drop_repeated_lines(table(spark, rest), state=state).collect()}

    holders = {line: [i for i, text in rest if line in text.split("\n")] for line in pool}
    dropped = {(line, i) for line, ids in holders.items() if len(ids) >= 5 for i in ids[:-1]}
    assert len({line for line, _ in dropped}) not in (0, len(pool))
    assert got == {i: "\n".join(line for line in text.split("\n") if (line, i) not in dropped) for i, text in rest}


def test_repeated_lines_go_and_come_back(spark):
    docs = [(i, f"{LONG.upper() if i % 2 else LONG} \nown {i}") for i in range(6)] + [(9, None)]
    rows = {r.doc_id: r for r in repeated_lines.drop_repeated_lines(table(spark, docs)).collect()}
    assert [rows[i].text for i in range(5)] == [f"own {i}" for i in range(5)] and rows[5].n_dropped == 0
    assert (rows[9].text, rows[9].n_lines) == ("", 1)
    before = repeated_lines.line_references(table(spark, docs))
    after = repeated_lines.delete_references(before, spark.createDataFrame([(0,), (1,)], "doc_id bigint"))
    assert repeated_lines.repeated_lines(before).count() == 1 and repeated_lines.repeated_lines(after).count() == 0
    restored = repeated_lines.add_references(after, table(spark, docs))
    assert restored.exceptAll(before).isEmpty() and before.exceptAll(restored).isEmpty()


def test_a_filter_forgets_deleted_lines_only():
    keys = [hashlib.md5(str(k).encode()).digest() for k in range(3000)]
    held = repeated_lines.CuckooFilter.of(keys)
    for key in keys[:1000]:
        held.delete(key)
    assert all(held.holds(key) for key in keys[1000:])
    assert sum(held.holds(key) for key in keys[:1000]) < 20


@pytest.mark.parametrize("length, block", [(3, 100), (12, 100), (60, 100), (12, 3), (60, 3)])
def test_similar_documents_match_all_pairs(spark, monkeypatch, length, block):
    monkeypatch.setattr(similar_sets, "BLOCK_SETS", block)  # with 3, groups span many blocks
    rng = np.random.default_rng(length)
    base = [f"w{k}" for k in range(length)]
    docs = []
    for i in range(60):
        words = list(base) if i % 3 else [f"v{i % 4}{k}" for k in range(length)]
        for at in rng.integers(0, length, rng.integers(0, 3)):
            words[at] = f"x{rng.integers(0, 4)}"
        docs.append((i, " ".join(words)))
    docs += [(100, None), (101, " \n"), (102, docs[0][1]), (None, docs[0][1])]
    # Each of these is similar to its neighbours but not to those further on.
    docs += [(200 + i, " ".join(f"y{k}" for k in range(4 * i, 4 * i + 60))) for i in range(20)]
    # A repeated doc_id whose rows are a copy and a text of its own.
    docs += [(300, docs[1][1]), (300, "a text that nobody else has written before"), (301, "a text that nobody else has written before")]
    sets = [set(s.tolist()) for s in similar_sets.shingle_sets([t for _, t in docs])]
    group = list(range(len(docs)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if None not in (docs[i][0], docs[j][0]) and a and b and 100 * len(a & b) >= 80 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    want = {(d, len(sets[i]), None if d is None else min(e for k, (e, _) in enumerate(docs) if group[k] == group[i] and e is not None)) for i, (d, _) in enumerate(docs)}
    assert {tuple(r) for r in similar_sets.similar_documents(table(spark, docs)).collect()} == want


def test_main_text_leaves_page_furniture_out(spark):
    page = (
        "<html><head><title>T</title><script>var a='</p>'</script></head><body><nav><a href=/>Home</a></nav><div class='cookie-notice'>We use cookies</div>"
        "<article><h1>A &amp; B</h1><p>One<b>two</b>\n three<br>four<p>Yes.</p><form><input>Mail</form></article><div id=comments>First!</div><footer>End</footer></body></html>"
    )
    pages = spark.createDataFrame([(1, page), (2, None), (3, "")], "page_id bigint, html string")
    assert {r.page_id: r.text for r in main_text.extract_main_text(pages).collect()} == {1: "A & B Onetwo three four Yes.", 2: "", 3: ""}


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<article><p>one two</p><p class=promo>Buy<p>Text three</article>", "one two Text three"),
        ("<article><p>A</p><section id=comments><article><p>First!</article></section></article>", "A"),
        ("<article>A<article class='comment'>no</article> B</article>", "A B"),
        ("<ul><li class=promo>Buy<ul><li>x</ul><li>Yes</ul>", "Yes"),
        ("<div class=cookie-notice>Cookies<article>Main</article>", "Main"),
    ],
)
def test_furniture_ends_where_html_ends_it(page, text):
    """Made-up pages with comments and unclosed elements."""
    assert " ".join(" ".join(p.text for p in main_text.parse_page(page) if p.text and not p.furniture).split()) == text


@pytest.mark.parametrize("unit", ["<a ", "<a x='", "<!-- ", "<p class=promo>", "= <a = "])
def test_long_broken_pages_take_little_time(unit):
    start = time.monotonic()
    main_text.parse_page(unit * (1_000_000 // len(unit)) + ">")
    assert time.monotonic() - start < 5


def test_severity_keeps_the_labels_mix_when_learning_from_a_part(spark):
    # Made-up texts with the same words, one in ten labelled toxic.
    docs = table(spark, [(i, f"plain words {i}") for i in range(600)])
    labels = spark.createDataFrame([(i, int(i % 10 == 0)) for i in range(600)], "doc_id bigint, toxic int")
    for most in (600, 30):
        scored = toxicity.score_toxicity(docs.limit(1), toxicity.train_toxicity(docs, labels, most))
        assert abs(scored.first().severity - 0.1) < 0.03


def test_toxic_documents_are_told_apart_on_unseen_rows(spark):
    rng = np.random.default_rng(0)
    docs = [(i, " ".join([*(f"w{k}" for k in rng.integers(0, 300, 40)), *(["grumbling"] if i % 4 == 0 else [])])) for i in range(400)]  # made-up insult
    docs += [(500, None), (501, "")]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id bigint, toxic int")
    scored = toxicity.score_toxicity(table(spark, docs), toxicity.train_toxicity(table(spark, docs), labels))
    found = {r.doc_id: r.severity >= toxicity.TOXIC_SEVERITY for r in scored.collect()}
    assert np.mean([found[i] == (i % 4 == 0) for i in range(300, 400)]) > 0.97 and not found[500] and not found[501]
