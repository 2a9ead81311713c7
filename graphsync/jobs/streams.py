"""Streaming jobs: each reads the delivery tables as file streams, processes everything
available (``availableNow``) and returns the final state. Pass ``state_dir`` again to
continue a stream after a stop or when new files have landed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from graphsync.schema import EDGE_KEY, NODE_KEY
from graphsync.sources import buckets, tables
from graphsync.sources.sinks import new_run_dir
from graphsync.streaming import counts, feed, upserts
from graphsync.streaming.sources import file_stream


def _streams(spark: SparkSession, base_dir: str, max_files_per_trigger=None):
    """Both delivery tables as streams."""
    def stream(name: str, batch: DataFrame) -> DataFrame:
        return file_stream(spark, tables.table_path(base_dir, name), batch.schema, max_files_per_trigger).select(*batch.columns)

    return (stream("node_deliveries", tables.node_deliveries(spark, base_dir)),
            stream("edge_deliveries", tables.edge_deliveries(spark, base_dir)))


def stream_node_upserts(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Node table kept current from streamed node rows; canonical properties per key."""
    state = state_dir or new_run_dir(spark, "stream_node_upserts")
    ns, _ = _streams(spark, base_dir)
    upserts.run_node_stream(spark, ns, state, tables.graph_nodes(spark, base_dir))
    return upserts.canonical_table(buckets.read(spark, f"{state}/node_table"), NODE_KEY)


def stream_edge_upserts(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Edge table kept current from streamed edge rows, each held until its endpoints have
    arrived among streamed node rows; canonical properties per key."""
    state = state_dir or new_run_dir(spark, "stream_edge_upserts")
    ns, es = _streams(spark, base_dir)
    upserts.run_edge_stream(spark, ns, es, state)
    table = upserts.current_edges(spark, tables.graph_nodes(spark, base_dir), tables.graph_edges(spark, base_dir), state)
    return upserts.canonical_table(table, EDGE_KEY)


def stream_reject_counts(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Accepted and rejected rows per landing hour, entity and reason."""
    state = state_dir or new_run_dir(spark, "stream_reject_counts")
    ns, es = _streams(spark, base_dir)
    counts.run_reject_counts(ns, es, state)
    return counts.final_counts(spark, state, "reject_counts", counts.REJECT_SCHEMA, counts.REJECT_KEY)


def stream_drop_arrivals(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Per drop: node and edge rows landed, late rows and the last landing time."""
    state = state_dir or new_run_dir(spark, "stream_drop_arrivals")
    ns, es = _streams(spark, base_dir)
    counts.run_drop_arrivals(ns, es, state)
    return counts.final_counts(spark, state, "drop_arrivals", counts.ARRIVAL_SCHEMA, ("delivery_id",))


def stream_change_feed(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Node creations and updates emitted as node rows stream in."""
    state = state_dir or new_run_dir(spark, "stream_change_feed")
    ns, _ = _streams(spark, base_dir)
    feed.run_change_feed(spark, ns, tables.graph_nodes(spark, base_dir), state)
    return feed.feed_events(spark, state)
