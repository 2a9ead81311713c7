"""Deletes and clearing of stored tables (no writes here; callers write new versions)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphsync.functions.keys import no_null_part
from graphsync.schema import EDGE_KEY, NODE_KEY


def _ack(found: F.Column) -> list:
    return [
        F.when(found, F.lit("SUCCESS")).otherwise(F.lit("FAILURE")).alias("status"),
        F.when(found, F.lit(None).cast("string")).otherwise(F.lit("not_found")).alias("statusMessage"),
    ]


def delete_nodes(nodes: DataFrame, edges: DataFrame, keys: DataFrame):
    """Delete nodes by exact key and cascade to their edges.

    Returns ``(acks, nodes_after, edges_after)``. Requests with a null part are ignored and
    repeats count once. An edge is incident when its ``nodeIdFrom`` or ``nodeIdTo`` is the
    deleted node's id; ``edges_removed`` counts each incident edge once (self-loops too).
    """
    req = keys.select(*NODE_KEY).where(no_null_part(NODE_KEY)).distinct()
    hit = req.join(nodes.select("nodeId", *NODE_KEY), list(NODE_KEY), "left")
    deleted_ids = hit.where(F.col("nodeId").isNotNull()).select("nodeId")
    incident_src = edges.select("edgeId", F.col("nodeIdFrom").alias("nodeId"))
    incident_tgt = edges.select("edgeId", F.col("nodeIdTo").alias("nodeId"))
    incident = incident_src.unionByName(incident_tgt).join(deleted_ids, "nodeId", "left_semi").distinct()
    removed = incident.groupBy("nodeId").agg(F.count(F.lit(1)).alias("edges_removed"))
    acks = hit.join(removed, "nodeId", "left").select(
        *NODE_KEY,
        *_ack(F.col("nodeId").isNotNull()),
        "nodeId",
        F.coalesce(F.col("edges_removed"), F.lit(0)).cast("bigint").alias("edges_removed"),
    )
    nodes_after = nodes.join(deleted_ids, "nodeId", "left_anti")
    edges_after = (
        edges.join(deleted_ids.select(F.col("nodeId").alias("nodeIdFrom")), "nodeIdFrom", "left_anti")
        .join(deleted_ids.select(F.col("nodeId").alias("nodeIdTo")), "nodeIdTo", "left_anti")
        .select(*edges.columns)
    )
    return acks, nodes_after, edges_after


def delete_edges(edges: DataFrame, keys: DataFrame):
    """Delete edges by exact five-part key. Returns ``(acks, edges_after)``."""
    req = keys.select(*EDGE_KEY).where(no_null_part(EDGE_KEY)).distinct()
    hit = req.join(edges.select("edgeId", *EDGE_KEY), list(EDGE_KEY), "left")
    acks = hit.select(*EDGE_KEY, *_ack(F.col("edgeId").isNotNull()), "edgeId")
    edges_after = edges.join(req, list(EDGE_KEY), "left_anti").select(*edges.columns)
    return acks, edges_after


def cleared(table: DataFrame) -> DataFrame:
    """An empty table with the same columns and types."""
    return table.limit(0)


def _named(row_keys) -> F.Column:
    """The distinct node keys that a row names, given pairs of label and name columns."""
    return F.array_distinct(F.array(*[F.struct(F.col(a).alias(NODE_KEY[0]), F.col(b).alias(NODE_KEY[1])) for a, b in row_keys]))


def naming_counts(table: DataFrame, row_keys, keys: DataFrame) -> DataFrame:
    """For each of ``keys`` that ``table`` names, the number ``n`` of rows that do."""
    named = table.select(F.explode(_named(row_keys)).alias("key")).select("key.*").where(no_null_part(NODE_KEY))
    return named.groupBy(*NODE_KEY).agg(F.count(F.lit(1)).alias("n")).join(keys, list(NODE_KEY), "left_semi")


def without_named(table: DataFrame, row_keys, keys: DataFrame) -> DataFrame:
    """The rows of ``table`` that name none of ``keys``, whatever else is null or invalid in them."""
    out = table
    for pair in row_keys:
        gone = keys.select(*[F.col(k).alias(f"_{k}") for k in NODE_KEY])
        out = out.join(gone, (F.col(pair[0]) == F.col("_nodeLabel")) & (F.col(pair[1]) == F.col("_nodeName")), "left_anti")
    return out
