"""Reports on small graphs and logs with known faults."""

from graphsync.operators.graph import integrity_violations
from graphsync.operators.writes import reconciliation


def test_every_kind_of_broken_graph_is_found(spark):
    nodes = spark.createDataFrame(
        [("n1", "p", "a"), ("n2", "p", "b"), ("n3", "p", "c"), ("n4", "p", "c")], "nodeId string, nodeLabel string, nodeName string")
    edges = spark.createDataFrame([
        ("right", "p", "a", "p", "b", "e", "n1", "n2"),
        ("no source", "p", "x", "p", "b", "e", "n9", "n2"),
        ("no target", "p", "a", "p", "x", "e", "n1", None),
        ("other name", "p", "A", "p", "b", "e", "n1", "n2"),
        ("twice 1", "p", "b", "p", "a", "e", "n2", "n1"),
        ("twice 2", "p", "b", "p", "a", "e", "n2", "n1"),
        ("other label", "p", "b", "p", "a", "f", "n2", "n1"),
    ], "edgeId string, nodeLabelFrom string, nodeNameFrom string, nodeLabelTo string, nodeNameTo string, edgeLabelTo string, nodeIdFrom string, nodeIdTo string")
    assert sorted(map(tuple, integrity_violations(nodes, edges).collect())) == [
        ("duplicate_edge_key", "twice 1"), ("duplicate_edge_key", "twice 2"),
        ("duplicate_node_key", "n3"), ("duplicate_node_key", "n4"),
        ("edge_key_mismatch", "other name"), ("edge_missing_source", "no source"), ("edge_missing_target", "no target")]


def test_acknowledgements_are_reconciled_with_what_was_sent(spark):
    keys = "nodeLabel string, nodeName string, nodeLabelFrom string, nodeNameFrom string, nodeLabelTo string, nodeNameTo string, edgeLabelTo string"

    def log(rows, more=""):
        return spark.createDataFrame([(1, "InsertNodes", 1, 5, "p", name, *[None] * 5, *rest) for name, *rest in rows],
                                     f"delivery_id bigint, task string, attempt int, timestamp bigint, {keys}{more}")

    sent = log([("ok",), ("failed",), ("lost",), ("ok twice",)])
    acks = log([("ok", "SUCCESS", None), ("failed", "FAILURE", None), ("ok twice", "SUCCESS", None), ("ok twice", "SUCCESS", None),
                ("never sent", "SUCCESS", None)], ", status string, acked_at timestamp")
    row = reconciliation(sent, acks).first().asDict()
    assert {k: row[k] for k in ("sent", "ok", "failed", "unacked", "repeated", "stray")} == {
        "sent": 4, "ok": 2, "failed": 1, "unacked": 1, "repeated": 1, "stray": 1}
