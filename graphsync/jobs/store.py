"""Jobs on the stored graph as a key-value store: lookups, point reads, deletes, clear."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphsync.functions.keys import no_null_part
from graphsync.operators import changes, mutate
from graphsync.plans import requests as plan
from graphsync.schema import EDGE, EDGE_KEY, NODE, NODE_KEY, RAW_EDGE_KEY, RAW_NODE_KEY
from graphsync.sources import tables
from graphsync.sources.sinks import new_run_dir, read_back, write_and_read, write_table

# Example point-read keys: the marketplace hub merchant, and the reverse of a stored edge.
HUB_NODE = ("merchant", "mrc-hub-00001")


def lookup_nodes_bulk(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct delivered node key with the stored node, if any."""
    nd = tables.node_deliveries(spark, base_dir)
    keys = nd.select(*[F.col(r).alias(c) for r, c in zip(RAW_NODE_KEY, NODE_KEY)])
    return changes.lookup(keys, tables.graph_nodes(spark, base_dir), NODE).select(
        *NODE_KEY, "found", "nodeId", "properties", "timestamp"
    )


def lookup_edges_bulk(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct delivered edge key with the stored edge and endpoint ids, if any."""
    ed = tables.edge_deliveries(spark, base_dir)
    keys = ed.select(*[F.col(r).alias(c) for r, c in zip(RAW_EDGE_KEY, EDGE_KEY)])
    return changes.lookup(keys, tables.graph_edges(spark, base_dir), EDGE).select(
        *EDGE_KEY, "found", "edgeId", "nodeIdFrom", "nodeIdTo", "properties", "timestamp"
    )


def get_node(spark: SparkSession, base_dir: str, label: str = HUB_NODE[0], name: str = HUB_NODE[1]) -> DataFrame:
    """One stored node by exact key, with a status."""
    return changes.get_one(spark, tables.graph_nodes(spark, base_dir), NODE, (label, name))


def get_edge(spark: SparkSession, base_dir: str, key=None) -> DataFrame:
    """One stored edge by exact five-part key, with a status. Without ``key``, the key of
    the stored edge with the smallest edgeId is used."""
    ge = tables.graph_edges(spark, base_dir)
    if key is None:
        first = ge.orderBy("edgeId").select(*EDGE_KEY).limit(1).collect()
        key = tuple(first[0]) if first else ("", "", "", "", "")
    return changes.get_one(spark, ge, EDGE, key)


def delete_nodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply node delete requests; write both tables without the deleted nodes and their
    incident edges; one acknowledgement per distinct requested key."""
    req = tables.delete_requests(spark, base_dir).where(F.col("entity") == "node")
    acks, nodes_after, edges_after = mutate.delete_nodes(
        tables.graph_nodes(spark, base_dir), tables.graph_edges(spark, base_dir), req
    )
    run = new_run_dir(spark, "delete_nodes")
    write_table(nodes_after, f"{run}/nodes")
    write_table(edges_after, f"{run}/edges")
    return write_and_read(spark, acks, f"{run}/acks")


def delete_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply edge delete requests; write the edge table without the matched edges."""
    req = tables.delete_requests(spark, base_dir).where(F.col("entity") == "edge")
    acks, edges_after = mutate.delete_edges(tables.graph_edges(spark, base_dir), req)
    run = new_run_dir(spark, "delete_edges")
    write_table(edges_after, f"{run}/edges")
    return write_and_read(spark, acks, f"{run}/acks")


def clear_graph(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write empty node and edge tables with the stored schemas; return the node table."""
    run = new_run_dir(spark, "clear_graph")
    write_table(mutate.cleared(tables.graph_nodes(spark, base_dir)), f"{run}/nodes")
    write_table(mutate.cleared(tables.graph_edges(spark, base_dir)), f"{run}/edges")
    return read_back(spark, f"{run}/nodes", tables.graph_nodes(spark, base_dir).schema)


def apply_write_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all logged create, update and delete requests in order, one acknowledgement each.

    Writes the new node table, then the new edge table, and the counts by task as ``summary``.
    """
    nodes, edges = tables.graph_nodes(spark, base_dir), tables.graph_edges(spark, base_dir)
    asked = plan.logged_requests(tables.write_outbox(spark, base_dir), tables.delete_requests(spark, base_dir))
    run = new_run_dir(spark, "apply_write_requests")
    states = write_and_read(spark, plan.node_states(asked, nodes), f"{run}/node_states")
    node_acks = write_and_read(spark, plan.acknowledged(asked, states, NODE), f"{run}/node_acks")
    edge_acks = write_and_read(spark, plan.acknowledged(asked, plan.edge_states(asked, edges, states), EDGE), f"{run}/edge_acks")
    write_table(plan.nodes_after(nodes, node_acks), f"{run}/nodes")
    write_table(plan.edges_after(edges, edge_acks, node_acks), f"{run}/edges")
    columns = ["task", "request_id", "status", "statusMessage", "nodeId", "edgeId"]
    acks = node_acks.unionByName(edge_acks, allowMissingColumns=True).select(*columns)
    write_table(plan.summary(acks), f"{run}/summary")
    return acks


_ENDS = (EDGE_KEY[:2], EDGE_KEY[2:4])
_RAW_ENDS = (RAW_EDGE_KEY[:2], RAW_EDGE_KEY[2:4])
#: Tables that name nodes, and the pairs of columns they do it in.
NAMING = {
    "graph_nodes": (NODE_KEY,),
    "graph_edges": _ENDS,
    "node_deliveries": (RAW_NODE_KEY,),
    "edge_deliveries": _RAW_ENDS,
    "write_outbox": (NODE_KEY, *_ENDS),
    "write_acks": (NODE_KEY, *_ENDS),
}


def erase_nodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Erase nodes asked to be deleted from every table, so that no load or retry brings them back.

    Writes all six tables without the rows that name such a node, and returns for each
    requested key how many rows of each table that were.
    """
    asked = tables.delete_requests(spark, base_dir).where((F.col("entity") == "node") & no_null_part(NODE_KEY))
    run = new_run_dir(spark, "erase_nodes")
    keys = write_and_read(spark, asked.select(*NODE_KEY).distinct(), f"{run}/keys")
    counts = keys
    for name, row_keys in NAMING.items():
        table = spark.read.parquet(tables.table_path(base_dir, name))
        write_table(mutate.without_named(table, row_keys, keys), f"{run}/{name}")
        found = mutate.naming_counts(table, row_keys, keys).withColumnRenamed("n", name)
        counts = counts.join(found, list(NODE_KEY), "left")
    return counts.fillna(0, list(NAMING))
