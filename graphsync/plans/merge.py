"""Change sets and merges of delivered records into stored tables (no writes here).

A change set has one row per latest delivered key with its ``action`` and the stored
values it replaces. New tables are the stored table with updates replaced and creates
added; stored rows that were not delivered, or were skipped, are kept unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphsync.functions.keys import stable_id
from graphsync.operators.changes import CREATE, UPDATE, classify
from graphsync.schema import EDGE, EDGE_KEY, NODE, NODE_KEY

MISSING_ENDPOINT = "missing_endpoint"


def _drop_of(records: DataFrame) -> list:
    return [c for c in records.columns if c == "last_drop"]


def node_changes(latest_nodes: DataFrame, stored_nodes: DataFrame) -> DataFrame:
    """Classified node records: key, action, nodeId (stored id, new id for creates),
    old/new properties and timestamps, versions, and ``last_drop`` if the records have it."""
    c = classify(latest_nodes, stored_nodes, NODE)
    return c.select(
        *NODE_KEY,
        "action",
        F.coalesce(F.col("stored_nodeId"), stable_id("n-", *[F.col(k) for k in NODE_KEY])).alias("nodeId"),
        F.col("stored_properties").alias("old_properties"),
        F.col("properties").alias("new_properties"),
        F.col("stored_timestamp").alias("old_ts"),
        F.col("timestamp").alias("new_ts"),
        F.col("properties_text").alias("new_text"),
        "versions",
        *_drop_of(c),
    )


def apply_node_changes(stored_nodes: DataFrame, changes: DataFrame) -> DataFrame:
    """The node table after a load: updates replace properties and timestamp, creates add rows."""
    upd = changes.where(F.col("action") == UPDATE).select(
        *NODE_KEY, F.col("new_properties").alias("_p"), F.col("new_ts").alias("_t"), F.lit(True).alias("_u")
    )
    kept = stored_nodes.join(upd, list(NODE_KEY), "left").select(
        "nodeId",
        *NODE_KEY,
        F.when(F.col("_u").isNotNull(), F.col("_p")).otherwise(F.col("properties")).alias("properties"),
        F.when(F.col("_u").isNotNull(), F.col("_t")).otherwise(F.col("timestamp")).alias("timestamp"),
    )
    created = changes.where(F.col("action") == CREATE).select(
        "nodeId", *NODE_KEY, F.col("new_properties").alias("properties"), F.col("new_ts").alias("timestamp")
    )
    return kept.unionByName(created)


def resolve_endpoints(creates: DataFrame, node_table: DataFrame) -> DataFrame:
    """Create records with ``nodeIdFrom`` / ``nodeIdTo`` from the node table (null if absent)."""
    ids = node_table.select("nodeId", *NODE_KEY)
    src = ids.select(F.col("nodeLabel").alias("nodeLabelFrom"), F.col("nodeName").alias("nodeNameFrom"),
                     F.col("nodeId").alias("nodeIdFrom"))
    tgt = ids.select(F.col("nodeLabel").alias("nodeLabelTo"), F.col("nodeName").alias("nodeNameTo"),
                     F.col("nodeId").alias("nodeIdTo"))
    return creates.join(src, ["nodeLabelFrom", "nodeNameFrom"], "left").join(tgt, ["nodeLabelTo", "nodeNameTo"], "left")


def edge_changes(latest_edges: DataFrame, stored_edges: DataFrame, node_table: DataFrame) -> DataFrame:
    """Classified edge records with endpoint ids resolved for creates.

    Columns: key, action, outcome (``missing_endpoint`` for creates lacking an endpoint in
    ``node_table``, else the action), edgeId, nodeIdFrom, nodeIdTo, old/new properties and
    timestamps, versions, and ``last_drop`` if the records have it.

    Endpoints are looked up for the keys alone, so that properties are moved only once.
    """
    key = list(EDGE_KEY)
    new = latest_edges.select(*key).join(stored_edges.select(*key), key, "left_anti")
    ends = resolve_endpoints(new, node_table).select(*key, F.col("nodeIdFrom").alias("_from"), F.col("nodeIdTo").alias("_to"))
    c = classify(latest_edges, stored_edges, EDGE).join(ends, key, "left")
    is_new, ok = F.col("action") == CREATE, F.col("_from").isNotNull() & F.col("_to").isNotNull()
    return c.select(
        *EDGE_KEY,
        "action",
        F.when(is_new & ~ok, F.lit(MISSING_ENDPOINT)).otherwise(F.col("action")).alias("outcome"),
        F.when(~is_new, F.col("stored_edgeId")).when(ok, stable_id("e-", *[F.col(k) for k in EDGE_KEY])).alias("edgeId"),
        F.when(is_new, F.col("_from")).otherwise(F.col("stored_nodeIdFrom")).alias("nodeIdFrom"),
        F.when(is_new, F.col("_to")).otherwise(F.col("stored_nodeIdTo")).alias("nodeIdTo"),
        F.col("stored_properties").alias("old_properties"),
        F.col("properties").alias("new_properties"),
        F.col("stored_timestamp").alias("old_ts"),
        F.col("timestamp").alias("new_ts"),
        F.col("properties_text").alias("new_text"),
        "versions",
        *_drop_of(c),
    )


def apply_edge_changes(stored_edges: DataFrame, changes: DataFrame) -> DataFrame:
    """The edge table after a load: updates keep ids and take the new properties and
    timestamp; creates with both endpoints are added."""
    upd = changes.where(F.col("action") == UPDATE).select(
        *EDGE_KEY, F.col("new_properties").alias("_p"), F.col("new_ts").alias("_t"), F.lit(True).alias("_u")
    )
    kept = stored_edges.join(upd, list(EDGE_KEY), "left").select(
        "edgeId",
        *EDGE_KEY,
        F.when(F.col("_u").isNotNull(), F.col("_p")).otherwise(F.col("properties")).alias("properties"),
        F.when(F.col("_u").isNotNull(), F.col("_t")).otherwise(F.col("timestamp")).alias("timestamp"),
        "nodeIdFrom",
        "nodeIdTo",
    )
    created = changes.where(F.col("outcome") == CREATE).select(
        "edgeId", *EDGE_KEY, F.col("new_properties").alias("properties"), F.col("new_ts").alias("timestamp"),
        "nodeIdFrom", "nodeIdTo",
    )
    return kept.unionByName(created)
