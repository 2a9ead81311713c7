"""Streaming counts: rejects per landing hour and rows per drop, updated as files land.

Both are stateful aggregations in update mode; each micro-batch's updated groups are
committed once per batch id, and the final counts are each group's value from its latest
batch. No watermark is set: a row that lands out of order still counts in its own
window, and no row is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphsync.functions.times import is_late
from graphsync.operators.records import validate
from graphsync.schema import EDGE, NODE
from graphsync.streaming.sources import commit_batch, committed


def _run(agg: DataFrame, state_dir: str, name: str) -> None:
    def commit(batch: DataFrame, batch_id: int) -> None:
        commit_batch(batch.sparkSession, batch, f"{state_dir}/{name}", batch_id)

    q = (
        agg.writeStream.outputMode("update").foreachBatch(commit)
        .option("checkpointLocation", f"{state_dir}/checkpoints/{name}")
        .trigger(availableNow=True).start()
    )
    q.awaitTermination()


def final_counts(spark: SparkSession, state_dir: str, name: str, schema, key) -> DataFrame:
    """Each group's counts as of the latest batch that updated it."""
    log = committed(spark, f"{state_dir}/{name}", schema)
    value_cols = [c for c in log.columns if c not in key and c != "batch"]
    w = log.groupBy(*key).agg(F.max(F.struct("batch", *value_cols)).alias("w"))
    return w.select(*key, *[F.col(f"w.{c}").alias(c) for c in value_cols])


def reasons(node_stream: DataFrame, edge_stream: DataFrame) -> DataFrame:
    n = validate(node_stream, NODE).select(F.lit("node").alias("entity"), "ingested_at", "reason")
    e = validate(edge_stream, EDGE).select(F.lit("edge").alias("entity"), "ingested_at", "reason")
    return n.unionByName(e).withColumn("reason", F.coalesce("reason", F.lit("valid")))


REJECT_SCHEMA = "window_start timestamp, entity string, reason string, n bigint"
REJECT_KEY = ("window_start", "entity", "reason")


def run_reject_counts(node_stream: DataFrame, edge_stream: DataFrame, state_dir: str) -> None:
    rows = reasons(node_stream, edge_stream)
    agg = rows.groupBy(F.window("ingested_at", "1 hour").start.alias("window_start"), "entity", "reason").agg(
        F.count(F.lit(1)).alias("n")
    )
    _run(agg, state_dir, "reject_counts")


ARRIVAL_SCHEMA = "delivery_id bigint, node_rows bigint, edge_rows bigint, late_rows bigint, last_landed timestamp"


def run_drop_arrivals(node_stream: DataFrame, edge_stream: DataFrame, state_dir: str) -> None:
    n = node_stream.select("delivery_id", "ingested_at", F.lit("node").alias("entity"))
    e = edge_stream.select("delivery_id", "ingested_at", F.lit("edge").alias("entity"))
    rows = n.unionByName(e)
    agg = rows.groupBy("delivery_id").agg(
        F.count_if(F.col("entity") == "node").alias("node_rows"),
        F.count_if(F.col("entity") == "edge").alias("edge_rows"),
        F.count_if(is_late(F.col("ingested_at"), F.col("delivery_id"))).alias("late_rows"),
        F.max("ingested_at").alias("last_landed"),
    )
    _run(agg, state_dir, "drop_arrivals")
