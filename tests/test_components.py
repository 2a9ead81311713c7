"""Components kept current over many drops, against a union-find that takes one drop after another."""

import random

import pytest
from graphsync.operators.graph import component_roots
from graphsync.plans import components


def _one_by_one(nodes, edges):
    """Changes and final components of ``(key, drop)`` and ``(key, key, drop)`` rows."""
    root, size, changes = {}, {}, set()

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for drop in sorted({d for *_, d in nodes + edges}):
        before = {v: size[v] for v in root if root[v] == v}
        for v, d in nodes:
            if d == drop:
                root[v], size[v] = v, 1
        for a, b, d in edges:
            if d == drop and (a := find(a)) != (b := find(b)):
                a, b = min(a, b), max(a, b)
                root[b], size[a] = a, size[a] + size[b]
        if drop:
            changes |= {(drop, v, find(v), n, size[find(v)]) for v, n in before.items() if root[v] != v}
    return changes, {v: find(v) for v in root}


@pytest.mark.parametrize("drops", [1, 2, 9])
def test_growing_by_many_drops_at_once(spark, scratch, drops):
    rng = random.Random(drops)
    nodes = [((rng.choice("ab"), f"n{i:03d}"), rng.randrange(drops + 1)) for i in range(120)]
    born = dict(nodes)
    pairs = [rng.sample(list(born), 2) for _ in range(110)]
    edges = [(a, b, max(born[a], born[b], rng.randrange(drops + 1))) for a, b in pairs]
    want, final = _one_by_one(nodes, edges)
    start = _one_by_one([x for x in nodes if not x[1]], [x for x in edges if not x[2]])[1]
    K = components.KEY
    got = components.grow(
        spark, spark.createDataFrame(list(start.items()), f"v {K}, root {K}"), spark.createDataFrame([x for x in nodes if x[1]], f"v {K}, drop bigint"),
        spark.createDataFrame([x for x in edges if x[2]], f"x {K}, y {K}, drop bigint"), scratch)
    assert {(r["drop"], tuple(r["old"]), tuple(r["new"]), r["old_size"], r["new_size"]) for r in got.changes.collect()} == want and want
    assert {tuple(r["v"]): tuple(r["root"]) for r in got.nodes.collect()} == final


def test_roots_of_many_graphs_at_once(spark):
    """The same numbers in another part are other nodes, and may be joined otherwise."""
    edges = spark.createDataFrame([(0, 1, 2), (0, 3, 2), (1, 2, 3), (1, 4, 5)], "part int, v bigint, u bigint")
    got = {(r["part"], r["v"]): r["root"] for r in component_roots(edges, ("part",)).collect()}
    assert got == {(0, 1): 1, (0, 2): 1, (0, 3): 1, (1, 2): 2, (1, 3): 2, (1, 4): 4, (1, 5): 4}
