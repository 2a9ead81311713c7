"""Write log analysis: matching acknowledgements to sent records.

An acknowledgement matches an outbox row when ``delivery_id``, ``task``, ``attempt`` and
``timestamp`` are equal and so are the key columns of the task's entity (node key for
node tasks, the five edge key columns for edge tasks), compared exactly. The match is one
equi-join on nine columns: node tasks put their two key parts in the first two slots and
a constant in the other three, so null key parts never match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphsync.functions.keys import no_null_part
from graphsync.functions.properties import same_properties
from graphsync.schema import EDGE_KEY, NODE, NODE_KEY, PROPS

MATCH = ("delivery_id", "task", "attempt", "timestamp", "_k1", "_k2", "_k3", "_k4", "_k5")
RECORD = ("delivery_id", "task", "_k1", "_k2", "_k3", "_k4", "_k5", "timestamp")


def is_node_task(task: F.Column) -> F.Column:
    return task.endswith("Nodes")


def with_match_key(df: DataFrame) -> DataFrame:
    """Add ``_k1`` .. ``_k5``: the entity key of the row's task."""
    node = is_node_task(F.col("task"))
    filler = F.lit("")
    slots = [
        F.when(node, F.col(NODE_KEY[0])).otherwise(F.col(EDGE_KEY[0])),
        F.when(node, F.col(NODE_KEY[1])).otherwise(F.col(EDGE_KEY[1])),
        F.when(node, filler).otherwise(F.col(EDGE_KEY[2])),
        F.when(node, filler).otherwise(F.col(EDGE_KEY[3])),
        F.when(node, filler).otherwise(F.col(EDGE_KEY[4])),
    ]
    return df.select("*", *[s.alias(f"_k{i + 1}") for i, s in enumerate(slots)])


def ack_counts(acks: DataFrame) -> DataFrame:
    """Acknowledgements grouped by match key: total, successes, failures, earliest time."""
    a = with_match_key(acks)
    return a.groupBy(*MATCH).agg(
        F.count(F.lit(1)).alias("acks"),
        F.count_if(F.col("status") == "SUCCESS").alias("ok_acks"),
        F.count_if(F.col("status") == "FAILURE").alias("failed_acks"),
        F.min("acked_at").alias("first_acked_at"),
    )


def outbox_matched(outbox: DataFrame, acks: DataFrame) -> DataFrame:
    """Outbox rows with the counts of their matching acknowledgements (0 when none)."""
    o = with_match_key(outbox)
    j = o.join(ack_counts(acks), list(MATCH), "left")
    z = F.lit(0).cast("bigint")
    return j.select(
        *o.columns,
        F.coalesce("acks", z).alias("acks"),
        F.coalesce("ok_acks", z).alias("ok_acks"),
        F.coalesce("failed_acks", z).alias("failed_acks"),
        "first_acked_at",
    )


def _reason() -> F.Column:
    return F.when(F.col("failed_acks") > 0, F.lit("failed")).otherwise(F.lit("unacknowledged"))


def retry_set(outbox: DataFrame, acks: DataFrame) -> DataFrame:
    """Outbox rows that no SUCCESS acknowledgement matches, with why."""
    m = outbox_matched(outbox, acks).where(F.col("ok_acks") == 0)
    return m.select("request_id", "delivery_id", "task", "attempt", _reason().alias("reason"))


def dead_letters(outbox: DataFrame, acks: DataFrame, with_properties: bool = False) -> DataFrame:
    """Sent records (drop, task, key, timestamp) never acknowledged with SUCCESS in any
    attempt: highest attempt, ``dead`` after two attempts else ``pending``, and the reason
    at the highest attempt. ``with_properties`` adds what was sent."""
    m = outbox_matched(outbox, acks)
    per_record = m.groupBy(*RECORD).agg(
        F.max(F.col("ok_acks") > 0).alias("delivered"),
        F.max(F.struct(F.col("attempt"), F.col("failed_acks") > 0)).alias("last"),
        *([F.max("properties").alias("properties")] if with_properties else []),
    )
    dead = per_record.where(~F.col("delivered"))
    node = is_node_task(F.col("task"))
    attempts = F.col("last.attempt")
    return dead.select(
        "delivery_id", "task",
        F.when(node, F.col("_k1")).alias("nodeLabel"), F.when(node, F.col("_k2")).alias("nodeName"),
        F.when(~node, F.col("_k1")).alias("nodeLabelFrom"), F.when(~node, F.col("_k2")).alias("nodeNameFrom"),
        F.when(~node, F.col("_k3")).alias("nodeLabelTo"), F.when(~node, F.col("_k4")).alias("nodeNameTo"),
        F.when(~node, F.col("_k5")).alias("edgeLabelTo"),
        "timestamp", attempts.cast("int").alias("attempts"),
        F.when(attempts >= 2, F.lit("dead")).otherwise(F.lit("pending")).alias("state"),
        F.when(F.col("last.col2"), F.lit("failed")).otherwise(F.lit("unacknowledged")).alias("last_reason"),
        *(["properties"] if with_properties else []),
    )


def lost(outbox: DataFrame, acks: DataFrame, stored: DataFrame, kind) -> DataFrame:
    """The latest acknowledged write of every key that the stored table doesn't hold.

    ``missing``: the key isn't stored; ``different``: it is, with other properties that aren't
    newer than the write. Records with a null key part can't be matched and are left out.
    """
    sent = outbox_matched(outbox.where(is_node_task(F.col("task")) == (kind is NODE)), acks)
    confirmed = sent.where((F.col("ok_acks") > 0) & no_null_part(kind.key))
    last = confirmed.groupBy(*kind.key).agg(F.max(F.struct("timestamp", "request_id", "properties")).alias("w"))
    empty = F.array().cast(PROPS)
    held = stored.select(*kind.key, F.coalesce("properties", empty).alias("held"), F.col("timestamp").alias("held_since"), F.lit(True).alias("stored"))
    both = last.join(held, list(kind.key), "left")
    older = F.col("held_since").isNull() | (F.col("held_since") <= F.col("w.timestamp"))
    finding = F.when(F.col("stored").isNull(), "missing").when(
        older & ~same_properties(F.coalesce("w.properties", empty), F.col("held")), "different")
    return both.withColumn("finding", finding).where("finding IS NOT NULL").select(*kind.key, "finding", "w.properties", "w.timestamp")


def write_summary(outbox: DataFrame, acks: DataFrame) -> DataFrame:
    """Per (drop, task, attempt) of the outbox: successes, failures and overall status."""
    m = outbox_matched(outbox, acks)
    g = m.groupBy("delivery_id", "task", "attempt").agg(
        F.count_if(F.col("ok_acks") > 0).alias("successCount"),
        F.count_if(F.col("ok_acks") == 0).alias("failureCount"),
    )
    return g.select(
        "delivery_id", "task", "attempt",
        F.when(F.col("failureCount") == 0, F.lit("SUCCESS")).otherwise(F.lit("FAILURE")).alias("status"),
        F.col("successCount").cast("bigint"), F.col("failureCount").cast("bigint"),
    )


def reconciliation(outbox: DataFrame, acks: DataFrame) -> DataFrame:
    """Per (drop, task, attempt) in either table: sent, ok, failed, unacked, repeated and
    stray acknowledgements."""
    o = with_match_key(outbox).groupBy(*MATCH).agg(F.count(F.lit(1)).alias("sent"))
    a = ack_counts(acks)
    j = o.join(a, list(MATCH), "full_outer")
    z = F.lit(0).cast("bigint")
    sent = F.coalesce("sent", z)
    acks_n = F.coalesce("acks", z)
    per = j.select(
        "delivery_id", "task", "attempt",
        sent.alias("sent"),
        F.when(F.col("ok_acks") > 0, sent).otherwise(z).alias("ok"),
        F.when((F.coalesce("ok_acks", z) == 0) & (F.col("failed_acks") > 0), sent).otherwise(z).alias("failed"),
        F.when(acks_n == 0, sent).otherwise(z).alias("unacked"),
        F.when(sent > 0, F.greatest(acks_n - sent, z)).otherwise(z).alias("repeated"),
        F.when(sent == 0, acks_n).otherwise(z).alias("stray"),
    )
    g = per.groupBy("delivery_id", "task", "attempt").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("sent", "ok", "failed", "unacked", "repeated", "stray")]
    )
    return g


def failures_by_reason(acks: DataFrame) -> DataFrame:
    """FAILURE acknowledgements per task and message: acks, distinct records, share."""
    f = with_match_key(acks.where(F.col("status") == "FAILURE"))
    per_record = f.groupBy("task", "statusMessage", *RECORD[2:], "delivery_id").agg(F.count(F.lit(1)).alias("c"))
    g = per_record.groupBy("task", "statusMessage").agg(
        F.sum("c").alias("acks"), F.count(F.lit(1)).alias("records")
    )
    totals = f.groupBy("task").agg(F.count(F.lit(1)).alias("all_failures"))
    return g.join(totals, "task").select(
        "task", "statusMessage", F.col("acks").cast("bigint"), F.col("records").cast("bigint"),
        (F.col("acks") / F.col("all_failures")).cast("double").alias("share"),
    )


def latency(outbox: DataFrame, acks: DataFrame) -> DataFrame:
    """Per (task, attempt): acknowledged outbox rows and their latency in ms (earliest
    matching ``acked_at`` minus ``sent_at``)."""
    m = outbox_matched(outbox, acks).where(F.col("acks") > 0)
    ms = F.unix_millis("first_acked_at") - F.unix_millis("sent_at")
    g = m.select("task", "attempt", ms.alias("ms")).groupBy("task", "attempt").agg(
        F.count(F.lit(1)).alias("acked"), F.min("ms").alias("min_ms"), F.max("ms").alias("max_ms"),
        F.avg("ms").alias("mean_ms"),
    )
    return g.select(
        "task", "attempt", F.col("acked").cast("bigint"), F.col("min_ms").cast("bigint"), F.col("max_ms").cast("bigint"),
        F.col("mean_ms").cast("double"),
    )
