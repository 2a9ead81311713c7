"""The hand-written graph: every delivered row ends as pinned, and a reload changes nothing."""

from pyspark.sql import functions as F

from graphsync.operators import mutate
from graphsync.operators.changes import classify
from graphsync.plans import load as L
from tests.small_graph import DELIVERED_EDGES, DELIVERED_NODES, expected_counts, frames


def _outcomes(res):
    return {(r["entity"], r["outcome"]): r["n"] for r in L.outcome_counts(res).collect()}


def test_node_and_edge_outcomes(spark, scratch):
    nd, ed, gn, ge = frames(spark)
    res = L.load_graph(spark, nd, ed, gn, ge, scratch)
    got = _outcomes(res)
    want = {("node", k): v for k, v in expected_counts(DELIVERED_NODES, 4).items()}
    want.update({("edge", k): v for k, v in expected_counts(DELIVERED_EDGES, 7).items()})
    assert got == want
    assert res.nodes.count() == 13
    assert res.edges.count() == 7


def test_each_node_key_classified_as_pinned(spark):
    nd, _, gn, _ = frames(spark)
    c = classify(L.latest_nodes(nd), gn, "node")
    got = {(r["nodeLabel"], r["nodeName"]): r["action"] for r in c.collect()}
    for label, name, _, _, outcome in DELIVERED_NODES:
        if outcome in ("create", "update", "skip"):
            assert got[(label, name)] == outcome, (label, name)


def test_reload_changes_nothing(spark, scratch):
    nd, ed, gn, ge = frames(spark)
    first = L.load_graph(spark, nd, ed, gn, ge, f"{scratch}/first")
    second = L.load_graph(spark, nd, ed, first.nodes, first.edges, f"{scratch}/second")
    actions = {r["action"] for r in second.node_changes.select("action").distinct().collect()}
    assert actions == {"skip"}
    outcomes = {r["outcome"] for r in second.edge_changes.select("outcome").distinct().collect()}
    # The edge to a node that is never created stays refused; everything else skips.
    assert outcomes == {"skip", "missing_endpoint"}
    assert sorted(map(tuple, second.nodes.collect())) == sorted(map(tuple, first.nodes.collect()))
    assert sorted(map(tuple, second.edges.collect())) == sorted(map(tuple, first.edges.collect()))


def test_updates_keep_ids_and_take_delivered_properties(spark, scratch):
    nd, ed, gn, ge = frames(spark)
    res = L.load_graph(spark, nd, ed, gn, ge, scratch)
    eve = res.nodes.where(F.col("nodeName") == "eve").first()
    assert eve["nodeId"] == "id-eve" and eve["timestamp"] == 10
    assert [tuple(e) for e in eve["properties"]] == [("age", "51")]
    ann = res.nodes.where((F.col("nodeLabel") == "person") & (F.col("nodeName") == "ann")).first()
    assert ann["timestamp"] == 50  # skipped rows keep the stored row


def test_rerun_after_stop_reuses_committed_steps(spark, scratch):
    nd, ed, gn, ge = frames(spark)
    part = L.upsert_nodes_steps(spark, nd, gn, scratch)
    full = L.load_graph(spark, nd, ed, gn, ge, scratch)
    assert full.paths["nodes"] == part.paths["nodes"]
    assert full.edges.count() == 7


def test_delete_node_cascades_to_edges(spark):
    _, _, gn, ge = frames(spark)
    keys = spark.createDataFrame([("person", "bob"), ("person", "bob"), ("person", "nobody"), (None, "x")],
                                 "nodeLabel string, nodeName string")
    acks, nodes, edges = mutate.delete_nodes(gn, ge, keys)
    got = {(r["nodeName"], r["status"], r["statusMessage"], r["edges_removed"]) for r in acks.collect()}
    assert got == {("bob", "SUCCESS", None, 2), ("nobody", "FAILURE", "not_found", 0)}
    assert nodes.count() == 9
    assert [r["edgeId"] for r in edges.collect()] == ["e-2"]


def test_delete_edge_needs_exact_direction(spark):
    _, _, _, ge = frames(spark)
    keys = spark.createDataFrame([("person", "ann", "person", "bob", "knows"), ("person", "bob", "person", "ann", "knows")],
                                 "nodeLabelFrom string, nodeNameFrom string, nodeLabelTo string, nodeNameTo string, edgeLabelTo string")
    acks, edges = mutate.delete_edges(ge, keys)
    got = {(r["nodeNameFrom"], r["status"]) for r in acks.collect()}
    assert got == {("ann", "SUCCESS"), ("bob", "FAILURE")}
    assert edges.count() == 2


def test_clear_keeps_schema(spark):
    _, _, gn, ge = frames(spark)
    assert mutate.cleared(gn).count() == 0
    assert mutate.cleared(ge).schema == ge.schema


def test_empty_delivery_changes_nothing(spark, scratch):
    nd, ed, gn, ge = frames(spark)
    res = L.load_graph(spark, nd.limit(0), ed.limit(0), gn, ge, scratch)
    assert L.outcome_counts(res).count() == 0
    assert res.nodes.count() == 10 and res.edges.count() == 3
