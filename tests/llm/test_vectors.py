"""Vector operators against comparisons of all pairs, on made-up vectors."""

from collections import Counter

import numpy as np

from brigade.llm import nearest, similar_vectors

SCHEMA = "vec_id bigint, embedding array<float>, label int, rank string"


def vectors(spark):
    rng = np.random.default_rng(0)
    near = rng.normal(size=16) + 0.03 * rng.normal(size=(300, 16))  # one large group
    x = np.vstack([rng.normal(size=(600, 16)), near, near[:5]]).astype(np.float32)
    rows = [(i, v.tolist(), i % 2, "") for i, v in enumerate(x)]
    odd = [(2000, None, 1, ""), (2001, [0.0] * 16, 1, ""), (2002, [float("nan")] * 16, 1, ""), (2003, [None] * 16, 1, ""), (2004, x[0].tolist(), None, "")]
    return x.astype(float), spark.createDataFrame(rows + odd, SCHEMA)


def test_close_vectors_match_all_pairs(spark):
    x, table = vectors(spark)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    label = np.arange(len(x)) % 2
    close = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(close, False)
    found = {r.vec_id: r for r in similar_vectors.close_vectors(table).collect()}
    assert len(found) == len(x) + 5
    assert [found[i].n_links for i in range(len(x))] == close.sum(axis=1).tolist()
    group = np.arange(len(x))
    while ((lower := np.minimum(group, np.where(close, group, len(x)).min(axis=1))) < group).any():
        group = lower
    assert [found[i].component_id for i in range(len(x))] == group.tolist()
    assert all(found[i].kept and found[i].n_links == 0 for i in range(2000, 2005))


def test_every_link_within_and_between_shards_is_found(spark, monkeypatch):
    monkeypatch.setattr(similar_vectors, "SHARD_VECTORS", 300)
    v = np.random.default_rng(1).normal(size=64)
    # Different lengths, one direction: everyone is linked with everyone.
    table = spark.createDataFrame([(i, ((i + 1) * v).tolist(), 0, "") for i in range(600)], SCHEMA.replace("float", "double"))
    found = similar_vectors.close_vectors(table).collect()
    assert Counter((r.n_links, r.component_id) for r in found) == {(599, 0): 600}


def test_copies_are_linked_at_the_highest_limit(spark):
    x = np.random.default_rng(2).normal(size=(40, 64))
    rows = [(i, x[max(0, i - 20)].tolist(), 0, "") for i in range(60)]  # 21 copies of the first, 39 others
    found = similar_vectors.close_vectors(spark.createDataFrame(rows, SCHEMA.replace("float", "double")), least=1.0).collect()
    assert Counter((r.n_links, r.component_id == 0) for r in found) == {(20, True): 21, (0, False): 39}


def test_nearest_neighbours_match_all_pairs(spark):
    x, table = vectors(spark)
    points = nearest.scaled_integers(table)
    found = nearest.nearest_neighbours(points, points.where("vec_id % 50 = 0")).collect()
    whole = np.vstack([np.floor(256 * x), np.zeros(16), np.floor(256 * x[0])])
    ids = [*range(len(x)), 2001, 2004]
    want = Counter()
    for q, row in zip(ids, whole, strict=True):
        if q % 50 == 0:
            best = sorted((-int(s), i) for s, i in zip(whole @ row, ids, strict=True) if i != q)[:5]
            want.update((q, k + 1, i, -s) for k, (s, i) in enumerate(best))
    assert Counter(tuple(r) for r in found) == want


def test_neighbours_are_exact_for_large_values_and_any_length(spark):
    rng = np.random.default_rng(5)
    rows = [[float(v) for v in rng.integers(-(2**20), 2**20, size=n)] for n in [8] * 150 + [3] * 40 + [0]]
    rows += [[v + (k == 0) for k, v in enumerate(rows[0])]] * 2  # scores that differ in their last digits
    table = spark.createDataFrame([(i, v, 0, "") for i, v in enumerate(rows)], SCHEMA.replace("float", "double"))
    points = nearest.scaled_integers(table)
    found = nearest.nearest_neighbours(points, points.where("vec_id % 50 = 0")).collect()
    whole = [[int(256 * v) for v in row] for row in rows]
    want = set()
    for q in range(0, len(rows), 50):
        best = sorted((-sum(a * b for a, b in zip(whole[q], other, strict=False)), i) for i, other in enumerate(whole) if i != q)[:5]
        want |= {(q, k + 1, i, -s) for k, (s, i) in enumerate(best)}
    assert {tuple(r) for r in found} == want and max(s for *_, s in want) > 2**53


def test_empty_tables_give_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert similar_vectors.close_vectors(empty).count() == 0
    points = nearest.scaled_integers(empty)
    assert nearest.nearest_neighbours(points, points).count() == 0
