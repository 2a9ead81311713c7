"""Create, update and delete requests: as if applied one by one."""

import random

import pytest

from graphsync.plans import requests as R
from graphsync.schema import EDGE, EDGE_KEY, NODE, NODE_KEY, STORED_EDGE_SCHEMA, STORED_NODE_SCHEMA
from graphsync.sources import tables

REQUEST = "task string, request_id bigint, delivery_id bigint, nodeLabel string, nodeName string, nodeLabelFrom string, " \
    "nodeNameFrom string, nodeLabelTo string, nodeNameTo string, edgeLabelTo string, properties array<struct<name:string,value:string>>, timestamp bigint"


def one_by_one(requests, nodes, edges):
    """Status messages by (task, request id), and the timestamps by key of both tables afterwards."""
    nodes, edges, out = dict(nodes), dict(edges), {}
    for r in sorted(requests, key=lambda r: (r["delivery_id"], R.TASKS.index(r["task"]), r["request_id"])):
        on_nodes = r["task"].endswith("Nodes")
        key, table = (tuple(r[c] for c in NODE_KEY), nodes) if on_nodes else (tuple(r[c] for c in EDGE_KEY), edges)
        if None in key:
            message = "null_key"
        elif r["task"] == "InsertEdges" and not (key[:2] in nodes and key[2:4] in nodes):
            message = "missing_endpoint"
        elif r["task"].startswith("Insert"):
            message = "already_exists" if key in table else None
        else:
            message = None if key in table else "not_found"
        out[r["task"], r["request_id"]] = message
        if message is None and r["task"].startswith("Delete"):
            del table[key]
            if on_nodes:
                edges = {k: t for k, t in edges.items() if key not in (k[:2], k[2:4])}
        elif message is None:
            table[key] = r["timestamp"]
    return out, nodes, edges


def applied(asked, nodes, edges):
    states = R.node_states(asked, nodes)
    node_acks = R.acknowledged(asked, states, NODE)
    edge_acks = R.acknowledged(asked, R.edge_states(asked, edges, states), EDGE)
    return node_acks, edge_acks, R.nodes_after(nodes, node_acks), R.edges_after(edges, edge_acks, node_acks)


def check(asked, nodes, edges):
    by_key = lambda table, key: {tuple(r[c] for c in key): r["timestamp"] for r in table}
    node_acks, edge_acks, new_nodes, new_edges = [t.collect() for t in applied(asked, nodes, edges)]
    old_nodes, old_edges = nodes.collect(), edges.collect()
    want, want_nodes, want_edges = one_by_one(asked.collect(), by_key(old_nodes, NODE_KEY), by_key(old_edges, EDGE_KEY))
    acks = node_acks + edge_acks
    assert len(acks) == len(want)
    assert {(r["task"], r["request_id"]): r["statusMessage"] for r in acks} == want
    assert by_key(new_nodes, NODE_KEY) == want_nodes and len(new_nodes) == len(want_nodes)
    assert by_key(new_edges, EDGE_KEY) == want_edges and len(new_edges) == len(want_edges)
    for rows, name in ((node_acks, "nodeId"), (edge_acks, "edgeId")):
        assert all((r[name] is None) == (r["status"] == "FAILURE") for r in rows)
    ids = {tuple(r[c] for c in NODE_KEY): r["nodeId"] for r in new_nodes}
    assert len(set(ids.values())) == len(ids)
    kept = {r["edgeId"] for r in old_edges}
    for r in new_edges:
        ends = [ids.get((r["nodeLabelFrom"], r["nodeNameFrom"])), ids.get((r["nodeLabelTo"], r["nodeNameTo"]))]
        assert r["edgeId"] in kept or [r["nodeIdFrom"], r["nodeIdTo"]] == ends


@pytest.mark.parametrize("seed", range(3))
def test_random_requests(spark, seed):
    rng = random.Random(seed)
    names = ["a", "b", "c", "d", None]
    rows = []
    for i in range(600):
        task, drop = rng.choice(R.TASKS), rng.randrange(12)
        node = ["n", rng.choice(names)] if task.endswith("Nodes") else [None, None]
        edge = ["n", rng.choice(names), "n", rng.choice(names), "e"] if task.endswith("Edges") else [None] * 5
        rows.append((task, i, drop, *node, *edge, [("k", str(i))], i))
    nodes = spark.createDataFrame([("1", "n", "a", [], -1), ("2", "n", "x", [], -1)], STORED_NODE_SCHEMA)
    edges = spark.createDataFrame([("1", "n", "a", "n", "a", "e", [], -1, "1", "1"), ("2", "n", "x", "n", "a", "e", [], -1, "2", "1")], STORED_EDGE_SCHEMA)
    check(spark.createDataFrame(rows, REQUEST), nodes, edges)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_logged_requests(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    check(R.logged_requests(tables.write_outbox(spark, base), tables.delete_requests(spark, base)), tables.graph_nodes(spark, base), tables.graph_edges(spark, base))


def test_no_requests_change_nothing(spark):
    nodes = spark.createDataFrame([("1", "n", "a", [], -1)], STORED_NODE_SCHEMA)
    *acks, new_nodes, new_edges = applied(spark.createDataFrame([], REQUEST), nodes, spark.createDataFrame([], STORED_EDGE_SCHEMA))
    assert new_nodes.collect() == nodes.collect() and new_edges.count() == 0 and all(a.count() == 0 for a in acks)
