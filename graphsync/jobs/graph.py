"""Jobs over the stored graph's structure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphsync.operators import graph
from graphsync.sources import tables
from graphsync.sources.sinks import shared_root


def _g(spark: SparkSession, base_dir: str):
    return tables.graph_nodes(spark, base_dir), tables.graph_edges(spark, base_dir)


def node_degrees(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per stored node: outgoing, incoming and total edges and distinct edge labels."""
    return graph.degrees(*_g(spark, base_dir))


def top_hub_nodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 100 stored nodes with the most incident edges, ranked, with their share of edge ends."""
    return graph.top_hubs(*_g(spark, base_dir), n=100)


def isolated_nodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored nodes that no stored edge touches."""
    return graph.isolated(*_g(spark, base_dir))


def edge_label_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Edges per (source label, edge label, target label) with distinct endpoints and the busiest source."""
    return graph.label_matrix(tables.graph_edges(spark, base_dir))


def graph_integrity_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Broken endpoint references, endpoint key mismatches and repeated keys in the stored graph."""
    return graph.integrity_violations(*_g(spark, base_dir))


def connected_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each stored node's connected component (its smallest nodeId) and the component's size."""
    shared_root(spark)
    nodes, edges = _g(spark, base_dir)
    return graph.connected_components(nodes, edges)


def k_hop_neighborhood(spark: SparkSession, base_dir: str, label: str | None = None, name: str | None = None) -> DataFrame:
    """Nodes within two hops of a start key; by default the 'person' node with the
    smallest nodeId."""
    nodes, edges = _g(spark, base_dir)
    if label is None:
        row = nodes.where(F.col("nodeLabel") == "person").orderBy("nodeId").select("nodeLabel", "nodeName").limit(1).collect()
        if not row:
            return graph.neighborhood(nodes, edges, "person", "", hops=2).limit(0)
        label, name = row[0]
    return graph.neighborhood(nodes, edges, label, name, hops=2)
