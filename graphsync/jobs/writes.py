"""Jobs over the write log: what earlier runs sent to the store and what came back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from graphsync.operators import writes
from graphsync.plans.history import in_one_table
from graphsync.schema import EDGE, NODE
from graphsync.sources import tables
from graphsync.sources.sinks import new_run_dir, write_and_read


def _log(spark: SparkSession, base_dir: str):
    return tables.write_outbox(spark, base_dir), tables.write_acks(spark, base_dir)


def retry_set(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outbox rows that no SUCCESS acknowledgement matches, with the reason."""
    return writes.retry_set(*_log(spark, base_dir))


def dead_letters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sent records never acknowledged with SUCCESS; written to their own table."""
    path = f"{new_run_dir(spark, 'dead_letters')}/dead_letters"
    return write_and_read(spark, writes.dead_letters(*_log(spark, base_dir)), path)


def lost_writes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Acknowledged writes that the stored graph doesn't hold, as records to send again."""
    nodes, edges = (writes.lost(*_log(spark, base_dir), table(spark, base_dir), kind) for table, kind in ((tables.graph_nodes, NODE), (tables.graph_edges, EDGE)))
    return in_one_table(nodes, edges, "finding", "properties", "timestamp")


def write_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per drop, task and attempt of the outbox: successes, failures and overall status."""
    return writes.write_summary(*_log(spark, base_dir))


def ack_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per drop, task and attempt: sent, ok, failed, unacknowledged, repeated and stray acknowledgements."""
    return writes.reconciliation(*_log(spark, base_dir))


def write_failures_by_reason(spark: SparkSession, base_dir: str) -> DataFrame:
    """FAILURE acknowledgements per task and message: acks, distinct records and share."""
    return writes.failures_by_reason(tables.write_acks(spark, base_dir))


def write_latency_by_task(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per task and attempt: acknowledged outbox rows and their acknowledgement latency."""
    return writes.latency(*_log(spark, base_dir))
