"""Report jobs on deliveries and stored properties."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphsync.functions import properties as P
from graphsync.functions.text import nfc, normal_form
from graphsync.operators import deliveries, profile, sketches
from graphsync.operators.records import keep_where, validate
from graphsync.schema import EDGE, NODE, RAW_EDGE_KEY, RAW_NODE_KEY
from graphsync.sources import tables
from graphsync.sources.sinks import new_run_dir, write_table

# Start of the delivery window, 2026-10-01T00:00Z, in epoch milliseconds.
WINDOW_START_MS = 1790812800000


def delivery_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per drop and entity: rows, keys, repeated rows, version span, landing span and late rows."""
    n = deliveries.drop_stats(tables.node_deliveries(spark, base_dir), RAW_NODE_KEY, "node")
    e = deliveries.drop_stats(tables.edge_deliveries(spark, base_dir), RAW_EDGE_KEY, "edge")
    return n.unionByName(e)


def duplicate_node_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Node keys delivered more than once: rows, distinct rows, versions, timestamp conflicts."""
    return deliveries.repeated_keys(tables.node_deliveries(spark, base_dir), RAW_NODE_KEY)


def duplicate_edge_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Edge keys delivered more than once: rows, distinct rows, versions, timestamp conflicts."""
    return deliveries.repeated_keys(tables.edge_deliveries(spark, base_dir), RAW_EDGE_KEY)


def key_normalization_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact node keys that share a normal form (NFC, stripped, lower case) with another key."""
    return deliveries.key_collisions(
        tables.graph_nodes(spark, base_dir), tables.node_deliveries(spark, base_dir), normal_form
    )


def missing_endpoint_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Edge endpoint keys that are neither delivered nor stored, with their use as source and target."""
    return deliveries.missing_endpoints(
        tables.edge_deliveries(spark, base_dir), tables.node_deliveries(spark, base_dir),
        tables.graph_nodes(spark, base_dir),
    )


def stale_nodes(spark: SparkSession, base_dir: str, cutoff_ms: int = WINDOW_START_MS) -> DataFrame:
    """Stored nodes no delivery touched whose version predates the delivery window."""
    return deliveries.stale(tables.graph_nodes(spark, base_dir), tables.node_deliveries(spark, base_dir), cutoff_ms)


def label_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per label: delivered rows and names, stored nodes, edge rows from and to it."""
    return deliveries.label_inventory(
        tables.node_deliveries(spark, base_dir), tables.edge_deliveries(spark, base_dir),
        tables.graph_nodes(spark, base_dir),
    )


def node_properties_long(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored node properties as one row per entry, in list order."""
    return profile.properties_long(tables.graph_nodes(spark, base_dir))


def find_nodes_by_property(spark: SparkSession, base_dir: str, name: str = "city", value: str = nfc("Zürnbach")) -> DataFrame:
    """Stored nodes holding an entry equal to (name, value), with the number of such entries."""
    return profile.find_by_property(tables.graph_nodes(spark, base_dir), name, value)


def property_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per label and property name: nodes, entries, distinct and null values, coverage."""
    return profile.profile(tables.graph_nodes(spark, base_dir))


def property_value_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """JSON types of delivered node property values, per label and name."""
    v = keep_where(validate(tables.node_deliveries(spark, base_dir), NODE, keep_parsed=True), F.col("reason").isNull())
    return profile.value_types(v.select("nodeLabel", P.entry_types(F.col("_parsed")).alias("types")))


def reserved_property_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where bookkeeping property names occur, stored and delivered, per label."""
    gn, ge = tables.graph_nodes(spark, base_dir), tables.graph_edges(spark, base_dir)
    dn = keep_where(validate(tables.node_deliveries(spark, base_dir), NODE), F.col("reason").isNull())
    de = keep_where(validate(tables.edge_deliveries(spark, base_dir), EDGE), F.col("reason").isNull())
    parts = [
        profile.reserved_usage(gn, "stored_node", "nodeLabel"),
        profile.reserved_usage(ge, "stored_edge", "edgeLabelTo"),
        profile.reserved_usage(dn, "delivered_node", "nodeLabel"),
        profile.reserved_usage(de, "delivered_edge", "edgeLabelTo"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def new_property_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered property names that no stored node of the same label carries yet."""
    dn = keep_where(validate(tables.node_deliveries(spark, base_dir), NODE), F.col("reason").isNull())
    return profile.new_names(dn, tables.graph_nodes(spark, base_dir))


def strip_reserved_properties(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored nodes without bookkeeping entries. The cleaned node table is written as a new
    version; the result lists each node's cleaned properties and how many were removed."""
    cleaned = profile.stripped(tables.graph_nodes(spark, base_dir))
    path = f"{new_run_dir(spark, 'strip_reserved_properties')}/nodes"
    write_table(cleaned.select("nodeId", "nodeLabel", "nodeName", "properties", "timestamp"), path)
    return cleaned.select("nodeId", "properties", "removed")


def approx_distinct_keys_per_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct delivered node names per label (HyperLogLog++)."""
    return sketches.distinct_names_per_label(tables.node_deliveries(spark, base_dir))


def approx_heavy_endpoints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Edge target keys receiving at least 1% of delivered edge rows."""
    return sketches.heavy_targets(tables.edge_deliveries(spark, base_dir))


def approx_ingestion_lag_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated 50th, 90th and 99th percentiles of landing delay per entity."""
    return sketches.lag_quantiles(tables.node_deliveries(spark, base_dir), tables.edge_deliveries(spark, base_dir))
