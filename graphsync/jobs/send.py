"""Delivery of a load's change set to an outside store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphsync.jobs.load import _inputs
from graphsync.operators.batches import DEFAULT_BUCKETS
from graphsync.plans.load import LoadResult, load_graph
from graphsync.plans.redrive import redrive
from graphsync.plans.send import FolderStore, resume_sends, send_with_retry
from graphsync.schema import EDGE_KEY, NODE_KEY
from graphsync.sources import tables
from graphsync.sources.sinks import new_run_dir


def change_records(res: LoadResult) -> dict:
    """Create and update records of a committed load, by write task. Edge creates lacking
    an endpoint are not sent."""

    def recs(df, key, cond):
        return df.where(cond).select(*key, F.col("new_properties").alias("properties"), F.col("new_ts").alias("timestamp"))

    nodes, edges = res.node_changes, res.edge_changes
    return {
        "UpdateNodes": recs(nodes, NODE_KEY, F.col("action") == "update"),
        "InsertNodes": recs(nodes, NODE_KEY, F.col("action") == "create"),
        "UpdateEdges": recs(edges, EDGE_KEY, F.col("outcome") == "update"),
        "InsertEdges": recs(edges, EDGE_KEY, F.col("outcome") == "create"),
    }


def send_changes_with_retry(spark: SparkSession, base_dir: str, write_batch=None, out_dir: str | None = None,
                            buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Load the delivery, then send its change set in batches of at most 1,000, retry
    failures once, and return the dead letters: records without a SUCCESS after the
    retry. The acknowledgements of every attempt are written beside them.

    Without ``write_batch`` the records are delivered to a folder store under the run folder.
    As many batches are sent side by side as there are ``buckets``, at most.
    """
    run = out_dir or new_run_dir(spark, "send_changes_with_retry")
    nodes, edges, gn, ge = _inputs(spark, base_dir)
    loaded = load_graph(spark, nodes, edges, gn, ge, f"{run}/load")
    writer = write_batch or FolderStore(f"{run}/store")
    return send_with_retry(spark, change_records(loaded), writer, f"{run}/send", buckets=buckets).dead_letters


def resume_interrupted_send(spark: SparkSession, base_dir: str, write_batch=None, out_dir: str | None = None,
                            buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Send every record in the write log that is still due once more, and tell its fate:
    ``delivered``, or ``dead`` if it failed again.

    Without ``write_batch`` the records are delivered to a folder store under the run folder.
    """
    run = out_dir or new_run_dir(spark, "resume_interrupted_send")
    acks = resume_sends(spark, tables.write_outbox(spark, base_dir), tables.write_acks(spark, base_dir),
                        write_batch or FolderStore(f"{run}/store"), run, buckets)
    state = F.when(F.col("status") == "SUCCESS", "delivered").otherwise("dead")
    return acks.select("delivery_id", "task", *NODE_KEY, *EDGE_KEY, "timestamp", state.alias("state"))


def redrive_dead_letters(spark: SparkSession, base_dir: str, write_batch=None, out_dir: str | None = None) -> DataFrame:
    """Send dead letters again, without outdated ones, and isolate the records that make whole calls fail.

    One row per record: ``outdated``, ``delivered``, or ``dead`` if it was refused even alone.
    Without ``write_batch`` the records are delivered to a folder store under the run folder.
    """
    run = out_dir or new_run_dir(spark, "redrive_dead_letters")
    out = redrive(spark, tables.write_outbox(spark, base_dir), tables.write_acks(spark, base_dir), write_batch or FolderStore(f"{run}/store"), run)
    return out.select("delivery_id", "task", *NODE_KEY, *EDGE_KEY, "timestamp", "state")
