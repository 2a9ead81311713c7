"""Table readers.

Every reader selects the columns it needs by name, so shards with reordered or extra
columns load correctly and Parquet scans read only those columns. Paths may be any
Hadoop-compatible URI; several paths are read as one multi-path scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from graphsync.schema import (
    RAW_EDGE_COLS,
    RAW_NODE_COLS,
    STORED_EDGE_COLS,
    STORED_NODE_COLS,
    require_columns,
)

DELIVERY_EXTRA = ("delivery_id", "ingested_at")

OUTBOX_COLS = (
    "request_id", "delivery_id", "task", "attempt", "batch_no", "nodeLabel", "nodeName",
    "nodeLabelFrom", "nodeNameFrom", "nodeLabelTo", "nodeNameTo", "edgeLabelTo",
    "properties", "timestamp", "sent_at",
)
ACK_COLS = (
    "ack_id", "delivery_id", "task", "attempt", "status", "statusMessage", "nodeId", "edgeId",
    "nodeIdFrom", "nodeIdTo", "nodeLabel", "nodeName", "nodeLabelFrom", "nodeNameFrom",
    "nodeLabelTo", "nodeNameTo", "edgeLabelTo", "timestamp", "acked_at",
)
DELETE_COLS = (
    "request_id", "delivery_id", "entity", "nodeLabel", "nodeName", "nodeLabelFrom",
    "nodeNameFrom", "nodeLabelTo", "nodeNameTo", "edgeLabelTo", "requested_at",
)

TABLE_COLUMNS = {
    "node_deliveries": RAW_NODE_COLS + DELIVERY_EXTRA,
    "edge_deliveries": RAW_EDGE_COLS + DELIVERY_EXTRA,
    "graph_nodes": STORED_NODE_COLS,
    "graph_edges": STORED_EDGE_COLS,
    "write_outbox": OUTBOX_COLS,
    "write_acks": ACK_COLS,
    "delete_requests": DELETE_COLS,
}


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir`` (``<base>/<name>.parquet``)."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, paths, columns, what: str) -> DataFrame:
    """Read one or more Parquet paths and select ``columns`` by name, checking they exist."""
    if isinstance(paths, str):
        paths = [paths]
    df = spark.read.parquet(*paths)
    require_columns(df, columns, what)
    return df.select(*columns)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a named table of a graph folder with exactly its documented columns."""
    return read_parquet(spark, table_path(base_dir, name), TABLE_COLUMNS[name], name)


def node_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "node_deliveries")


def edge_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "edge_deliveries")


def graph_nodes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "graph_nodes")


def graph_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "graph_edges")


def write_outbox(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "write_outbox")


def write_acks(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "write_acks")


def delete_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "delete_requests")
