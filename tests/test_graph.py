"""Graph algorithms against brute-force versions on the stored tables."""

import collections

from graphsync.operators import graph
from graphsync.sources import tables


def _load(spark, data_dir, sf="sf0.001"):
    base = f"{data_dir}/{sf}"
    return tables.graph_nodes(spark, base), tables.graph_edges(spark, base)


def test_components_equal_union_find(spark, data_dir):
    nodes, edges = _load(spark, data_dir)
    ids = [r[0] for r in nodes.select("nodeId").collect()]
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges.select("nodeIdFrom", "nodeIdTo").collect():
        if a in parent and b in parent:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    members = collections.defaultdict(list)
    for i in ids:
        members[find(i)].append(i)
    want = {i: (min(m), len(m)) for m in members.values() for i in m}
    got = {r["nodeId"]: (r["component"], r["size"]) for r in graph.connected_components(nodes, edges).collect()}
    assert got == want


def test_components_ignore_direction_and_duplicates(spark):
    nodes = spark.createDataFrame([(x,) for x in "abcdef"], "nodeId string")
    e1 = spark.createDataFrame([("a", "b"), ("c", "b"), ("d", "c"), ("e", "f"), ("f", "e"), ("e", "e"), ("a", "zz")],
                               "nodeIdFrom string, nodeIdTo string")
    got = {r["nodeId"]: (r["component"], r["size"]) for r in graph.connected_components(nodes, e1).collect()}
    assert got == {"a": ("a", 4), "b": ("a", 4), "c": ("a", 4), "d": ("a", 4), "e": ("e", 2), "f": ("e", 2)}


def test_two_hops_equal_breadth_first_search(spark, data_dir):
    nodes, edges = _load(spark, data_dir)
    start = nodes.where("nodeLabel = 'person'").orderBy("nodeId").first()
    adj = collections.defaultdict(set)
    for a, b in edges.select("nodeIdFrom", "nodeIdTo").collect():
        adj[a].add(b)
        adj[b].add(a)
    dist = {start["nodeId"]: 0}
    frontier = [start["nodeId"]]
    for h in (1, 2):
        nxt = []
        for x in frontier:
            for y in adj[x]:
                if y not in dist:
                    dist[y] = h
                    nxt.append(y)
        frontier = nxt
    stored = {r[0] for r in nodes.select("nodeId").collect()}
    want = {k: v for k, v in dist.items() if k in stored}
    got = {r["nodeId"]: r["hops"] for r in graph.neighborhood(nodes, edges, start["nodeLabel"], start["nodeName"]).collect()}
    assert got == want
    assert graph.neighborhood(nodes, edges, "person", "no such name").count() == 0


def test_degrees_and_isolated_agree(spark, data_dir):
    nodes, edges = _load(spark, data_dir, "odd")
    d = graph.degrees(nodes, edges)
    zero = {r[0] for r in d.where("degree = 0").select("nodeId").collect()}
    iso = {r[0] for r in graph.isolated(nodes, edges).select("nodeId").collect()}
    assert zero == iso
    top = graph.top_hubs(nodes, edges, 100).collect()
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1))
    assert all((a["degree"], b["nodeId"]) >= (b["degree"], a["nodeId"]) for a, b in zip(top, top[1:]))
