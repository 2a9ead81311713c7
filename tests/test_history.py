"""The graph that keeps every version: loads in parts, reads as of a drop, and drops taken back."""

import re

import pytest
from pyspark.sql import functions as F
from graphsync.plans import retract as R
from graphsync.schema import EDGE, NODE
from graphsync.sources import tables
from graphsync.sources.sinks import write_and_read
from tests.compare import diff


def _small(spark):
    """Node a is stored under two ids; b comes with drops 1 and 3, an edge from a to b with drop 1, one back with drop 2."""
    props = '[{"name": "p", "value": "%s"}]'
    raw = "properties string, timestamp bigint, delivery_id bigint"
    nodes = spark.createDataFrame([("L", "b", props % "x", 5, 1), ("L", "b", props % "x", 6, 3)], f"nodelabel string, nodename string, {raw}")
    edges = spark.createDataFrame([("L", *ends, "E", props % "y", 5, drop) for ends, drop in ((("a", "L", "b"), 1), (("b", "L", "a"), 2))],
                                  f"nodelabelfrom string, nodenamefrom string, nodelabelto string, nodenameto string, edgelabelto string, {raw}")
    stored = [spark.createDataFrame([(i, "L", "a", None, 1) for i in ("n1", "n2")], NODE.stored_schema), spark.createDataFrame([], EDGE.stored_schema)]
    return nodes, edges, *stored


def test_retracting_keeps_stored_ids_and_has_each_edge_once(spark, scratch):
    nodes, edges = R.retract(spark, *_small(spark), F.col("delivery_id") == 1, scratch)
    assert [(r["nodeName"], r["change"], r["timestamp"]) for r in nodes.collect()] == [("b", "restore", 6)]
    assert [(r["nodeNameFrom"], r["change"]) for r in edges.collect()] == [("a", "remove")]
    ids = {r["nodeId"]: r["nodeName"] for r in spark.read.parquet(f"{scratch}/nodes").collect()}
    assert sorted(ids.values()) == ["a", "a", "b"] and {"n1", "n2"} < ids.keys()
    assert [(ids[r["nodeIdFrom"]], r["nodeIdTo"]) for r in spark.read.parquet(f"{scratch}/edges").collect()] == [("b", "n1")]


def _moving_texts(spark, rows):
    """How many shuffles in the plan of ``rows`` carry property texts."""
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    moved = re.findall(r"\) Exchange\nInput \[\d+\]: \[([^\]]*)", rows._jdf.queryExecution().explainString(mode))
    return len([columns for columns in moved if "properties_text" in columns])


def test_retracting_moves_each_text_once(spark, scratch):
    nodes, edges, stored_nodes, stored_edges = _small(spark)
    retracted = F.col("delivery_id") == 1
    ready = write_and_read(spark, R.node_states(nodes, stored_nodes, retracted), scratch)
    states = R.edge_states(edges, stored_edges, ready, retracted)
    assert _moving_texts(spark, states) == 1


LATE = "epoch_ms(ingested_at) - epoch_ms(strptime(CAST(delivery_id AS VARCHAR), '%Y%m%d%H')) > 86400000"
