"""Change feed: node creations and updates emitted as delivered rows stream in.

Two streaming queries in sequence. The first is the node upsert stream
(``upserts.run_node_stream``): a map-side-combined stateful maximum per key whose
micro-batches commit a change log with at most one row per key per batch. The second
reads that log as a file stream and compares each version with the one applied so far. These
lie in a table in buckets by key (``sources.buckets``), which starts from the stored nodes; a
micro-batch joins its keys with it and then rewrites only the buckets that they fall into.

A version is applied when it beats the applied one by (timestamp, raw text); it is emitted as
``create`` when the key was neither stored nor applied before, as ``update`` when its canonical
properties differ from the previous ones, and not at all when they are equal. A row
seen twice (a log batch rewritten after a stop) does not beat itself and emits nothing.
The table has a version for each micro-batch, so a restart continues where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphsync.functions.properties import canonical
from graphsync.operators.records import latest
from graphsync.schema import NODE, NODE_KEY
from graphsync.sources import buckets
from graphsync.streaming.sources import commit_batch, committed, file_stream
from graphsync.streaming.upserts import latest_schema, run_node_stream

FEED_SCHEMA = ("nodeLabel string, nodeName string, action string, timestamp bigint, properties_text string, "
               "canonical_json string")
_VERSION = ("timestamp", "properties_text", "canonical_json")


def _applied(versions: DataFrame, before: DataFrame) -> DataFrame:
    """The latest version of each key that beats the applied one, with its ``action``, null if nothing changed."""
    new = latest(versions, NODE).withColumn("canonical_json", F.to_json(canonical(F.col("properties"))))
    old = before.select(*NODE_KEY, F.struct(*_VERSION).alias("old"))
    both = new.join(old, list(NODE_KEY), "left")
    beats = F.col("old.timestamp").isNull() | (F.struct("timestamp", "properties_text") > F.struct("old.timestamp", "old.properties_text"))
    action = F.when(F.col("old").isNull(), "create").when(~F.col("canonical_json").eqNullSafe(F.col("old.canonical_json")), "update")
    return both.where(beats).select(*NODE_KEY, action.alias("action"), *_VERSION)


def run_change_feed(spark: SparkSession, node_stream: DataFrame, stored_nodes: DataFrame, state_dir: str,
                    max_files_per_trigger: int | None = None) -> None:
    """Run the node upsert stream, then emit feed events from its change log.

    ``max_files_per_trigger`` bounds how many log files one feed micro-batch takes.
    """
    run_node_stream(spark, node_stream, state_dir)
    log = file_stream(spark, f"{state_dir}/node_changes/batch=*/attempt-*/*.parquet", latest_schema(NODE_KEY),
                      max_files_per_trigger)
    table = f"{state_dir}/feed_versions"
    if buckets.last_version(spark, table) is None:
        stored = stored_nodes.select(*NODE_KEY, F.lit(None).cast("bigint").alias("timestamp"), F.lit(None).cast("string").alias("properties_text"),
                                     F.to_json(canonical(F.col("properties"))).alias("canonical_json"))
        buckets.create(spark, stored, NODE_KEY, table)

    def commit(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        applied = commit_batch(s, _applied(batch, buckets.read(s, table, batch_id)), f"{state_dir}/feed", batch_id)
        changed = applied.drop("action")
        buckets.merge(s, table, changed, lambda rows: rows.join(changed, list(NODE_KEY), "left_anti").unionByName(changed), batch_id + 1)

    q = (
        log.select(*NODE_KEY, "timestamp", "properties_text").writeStream.foreachBatch(commit)
        .option("checkpointLocation", f"{state_dir}/checkpoints/feed")
        .trigger(availableNow=True).start()
    )
    q.awaitTermination()


def feed_events(spark: SparkSession, state_dir: str) -> DataFrame:
    """All committed feed events, with the micro-batch that emitted them."""
    return committed(spark, f"{state_dir}/feed", FEED_SCHEMA).where("action IS NOT NULL")
