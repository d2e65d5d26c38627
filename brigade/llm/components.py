"""Connected components of links that don't fit into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from brigade.session import checkpointed


def _to_smallest(links: DataFrame) -> DataFrame:
    """``links`` (a, b) with the smallest of each a's neighbours and itself."""
    smallest = links.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("smallest"))
    return links.join(smallest, F.col("a") == F.col("of")).select("a", "b", F.least("a", "smallest").alias("smallest"))


def _summary(links: DataFrame) -> Row:
    """The number of distinct links and two checksums over them."""
    return links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first()


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For ``links`` (a, b) between ids, each id that has a link and the smallest
    id reachable from it: node and component.

    Every round hangs larger neighbours, then smaller ones, onto the smallest
    neighbour, until each component is a star around its smallest id. Minima are
    combined before the shuffle, so an id with very many links is no bottleneck."""
    stars = checkpointed(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    summary = _summary(stars)
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("smallest").alias("b")).distinct()
        smaller = _to_smallest(larger)
        hung = smaller.select(F.col("b").alias("a"), F.col("smallest").alias("b")).unionByName(smaller.select("a", F.col("smallest").alias("b")))
        stars, before = checkpointed(hung.where("a <> b").distinct()), summary
        summary = _summary(stars)
        # Stars no longer change: every id has one link, to an id that has none.
        if summary == before:
            break
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def local_forest(pairs: list[tuple[int, int]] | zip) -> dict[int, int]:
    """Each id in ``pairs`` and the smallest one it is connected with. The few
    links (id, smallest) connect the same ids as all pairs do."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while parent.setdefault(x, x) != x:
            parent[x] = x = parent[parent[x]]
        return x

    for a, b in pairs:
        a, b = root(a), root(b)
        if a != b:
            parent[max(a, b)] = min(a, b)
    return {x: root(x) for x in list(parent)}
