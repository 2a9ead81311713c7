"""Delivery of change records to an outside store in bounded batches, with one retry.

Records are cut into batches of at most ``batch_size`` per task
(``operators.batches.assign_batches``). Each batch is one ``applyInPandas`` group,
bounded by construction, and the user's ``write_batch(task, attempt, records)`` is
called once per batch on the executors. It returns one status per record (a pandas
DataFrame with ``status``, ``statusMessage`` and ``entityId``, aligned with
``records``); if it raises or returns another number of statuses, every record of that
batch fails with the error's name. ``records`` come in key order, and their column
``batch`` holds the batch's label.

Spark may run a task again after a failure, so ``write_batch`` must be idempotent per
(task, attempt, batch). The acknowledgements of each attempt are written out before
the retry set is computed from them. Tasks run in order: node updates, node creates,
edge updates, edge creates. After the second attempt, records still without a SUCCESS
are dead letters.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphsync.functions.keys import no_null_part
from graphsync.operators.batches import DEFAULT_BUCKETS, assign_batches
from graphsync.operators.writes import dead_letters, is_node_task
from graphsync.schema import BATCH_SIZE, EDGE_KEY, NODE_KEY
from graphsync.sources.sinks import write_step

TASK_ORDER = ("UpdateNodes", "InsertNodes", "UpdateEdges", "InsertEdges")
MAX_ATTEMPTS = 2

ACK_FIELDS = "status string, statusMessage string, entityId string"


def _key_of(task: str):
    return NODE_KEY if task.endswith("Nodes") else EDGE_KEY


def _call_writer(write_batch, task: str, attempt: int, key):
    """The per-batch function run by ``applyInPandas``."""

    def run(pdf):
        import pandas as pd

        records = pdf.drop(columns="bucket", errors="ignore").sort_values(list(key)).reset_index(drop=True)
        try:
            res = pd.DataFrame(write_batch(task, attempt, records)).reset_index(drop=True)
            if len(res) != len(records):
                raise ValueError(f"{len(res)} statuses for {len(records)} records")
            status = res["status"].astype(object)
            message = res["statusMessage"].astype(object) if "statusMessage" in res else None
            entity = res["entityId"].astype(object) if "entityId" in res else None
        except Exception as exc:
            status = pd.Series(["FAILURE"] * len(records), dtype=object)
            message = pd.Series([f"error:{type(exc).__name__}"] * len(records), dtype=object)
            entity = None
        out = records[list(key) + ["timestamp"]].copy()
        out["batch"] = records["batch"]
        out["status"] = status.to_numpy()
        out["statusMessage"] = message.to_numpy() if message is not None else None
        out["entityId"] = entity.to_numpy() if entity is not None else None
        return out

    return run


def send_attempt(records: DataFrame, task: str, attempt: int, write_batch, batch_size: int = BATCH_SIZE,
                 buckets: int = DEFAULT_BUCKETS, more_key=()) -> DataFrame:
    """One attempt for one task: batches, writer calls, one acknowledgement per record.

    ``more_key`` names columns that, besides key and timestamp, tell records apart. Records
    with a column ``batch`` are sent in those batches.
    """
    key = (*_key_of(task), *more_key)
    batched = records if "batch" in records.columns else assign_batches(
        records.withColumn("task", F.lit(task)), key, batch_size=batch_size, buckets=buckets).drop("task")
    key_ddl = ", ".join(f"{c} {records.schema[c].dataType.simpleString()}" for c in key)
    schema = f"{key_ddl}, timestamp bigint, batch bigint, {ACK_FIELDS}"
    # Records already lie together by bucket, so grouping by it too doesn't move them again.
    group = [c for c in ("bucket", "batch") if c in batched.columns]
    acks = batched.groupBy(*group).applyInPandas(_call_writer(write_batch, task, attempt, key), schema)
    return acks.select(F.lit(task).alias("task"), F.lit(attempt).alias("attempt"), "*")


def retry_candidates(sent: DataFrame, acks: DataFrame, key) -> DataFrame:
    """Sent records without a SUCCESS acknowledgement, matched on key and timestamp."""
    ok = acks.where(F.col("status") == "SUCCESS").select(*key, "timestamp")
    return sent.join(ok, list(key) + ["timestamp"], "left_anti")


@dataclass
class SendResult:
    acks: DataFrame
    dead_letters: DataFrame


def send_with_retry(spark: SparkSession, changes: dict, write_batch, out_dir: str,
                    batch_size: int = BATCH_SIZE, buckets: int = DEFAULT_BUCKETS) -> SendResult:
    """Send ``changes`` (task name -> records with key, properties, timestamp) in task order,
    retrying failed records once. Returns all acknowledgements and the dead letters.

    The records of each task are written once before sending, so the attempts read a
    fixed input instead of recomputing the change set; a second attempt runs only when
    some record lacks a SUCCESS. After a stop, another call with the same ``out_dir``
    goes on from what was written and sends no attempt again that was acknowledged.
    """
    def step(df: DataFrame, path: str) -> DataFrame:
        return write_step(spark, lambda: df, f"{out_dir}/{path}")[1]

    acks_all = []
    dead = []
    for task in TASK_ORDER:
        if task not in changes:
            continue
        key = _key_of(task)
        pending = step(changes[task], f"records/task={task}")
        for attempt in range(1, MAX_ATTEMPTS + 1):
            acks = step(send_attempt(pending, task, attempt, write_batch, batch_size, buckets), f"acks/task={task}/attempt={attempt}")
            acks_all.append(acks)
            pending = step(retry_candidates(pending, acks, key), f"unacked/task={task}/attempt={attempt}")
            if pending.isEmpty():
                break
        dead.append(pending.select(F.lit(task).alias("task"), *[F.col(c) for c in pending.columns]))
    all_acks = acks_all[0]
    for a in acks_all[1:]:
        all_acks = all_acks.unionByName(a, allowMissingColumns=True)
    letters = dead[0]
    for d in dead[1:]:
        letters = letters.unionByName(d, allowMissingColumns=True)
    return SendResult(all_acks, step(letters, "dead_letters"))


def resume_sends(spark: SparkSession, outbox: DataFrame, acks: DataFrame, write_batch, out_dir: str,
                 buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Send every logged record still due once more, and return the acknowledgements.

    A record is due if it was sent once and never acknowledged with SUCCESS; those with a
    null key part can't be sent. What is sent and what comes back is also written in the
    log's own form, to ``write_outbox`` and ``write_acks`` in ``out_dir``, and what failed
    again to ``dead_letters``. After a stop, another call with the same ``out_dir`` goes on
    with the first task whose acknowledgements aren't written yet.
    """
    def step(df: DataFrame, path: str) -> DataFrame:
        return write_step(spark, lambda: df, f"{out_dir}/{path}")[1]

    due = step(dead_letters(outbox, acks, with_properties=True).where(F.col("state") == "pending"), "due")
    sent, replies = [], []
    for task in TASK_ORDER:
        key = (*_key_of(task), "delivery_id")
        records = due.where((F.col("task") == task) & no_null_part(key)).select("task", *key, "properties", "timestamp")
        batched = assign_batches(records, key, buckets=buckets).drop("task", "bucket").withColumn("sent_at", F.current_timestamp())
        sent.append(step(batched, f"sent/task={task}"))
        answered = send_attempt(sent[-1], task, MAX_ATTEMPTS, write_batch, more_key=["delivery_id"])
        replies.append(step(answered.withColumn("acked_at", F.current_timestamp()), f"replies/task={task}"))
        sent[-1] = sent[-1].withColumns({"task": F.lit(task), "attempt": F.lit(MAX_ATTEMPTS)})
    sent, replies = (reduce(partial(DataFrame.unionByName, allowMissingColumns=True), parts) for parts in (sent, replies))
    record = ["delivery_id", "task", "attempt", *NODE_KEY, *EDGE_KEY, "timestamp"]
    row_id, none = F.xxhash64(*record), F.lit(None).cast("string")
    node = is_node_task(F.col("task"))
    step(sent.select(row_id.alias("request_id"), *record, F.col("batch").alias("batch_no"), "properties", "sent_at"), "write_outbox")
    replies = step(replies.select(
        row_id.alias("ack_id"), *record, "status", "statusMessage", F.when(node, F.col("entityId")).alias("nodeId"),
        F.when(~node, F.col("entityId")).alias("edgeId"), none.alias("nodeIdFrom"), none.alias("nodeIdTo"), "acked_at"), "write_acks")
    step(replies.where(~F.col("status").eqNullSafe("SUCCESS")).select(*record, "statusMessage"), "dead_letters")
    return replies


class FolderStore:
    """An outside store that is a folder (any URI ``pyarrow.fs`` understands): each batch
    lands as one Parquet file named by task, attempt and batch, so a rerun of a Spark task
    rewrites the same file. Every record is acknowledged with SUCCESS and an entity
    id derived from its key."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def __call__(self, task: str, attempt: int, records):
        import hashlib

        import pandas as pd
        import pyarrow as pa
        import pyarrow.parquet as pq
        from pyarrow import fs

        key = list(_key_of(task))
        root = self.root
        if root.startswith("file:") and not root.startswith("file://"):
            root = "file://" + root[len("file:"):]
        filesystem, base = fs.FileSystem.from_uri(root if "://" in root else "file://" + root)
        name = int(records["batch"].iloc[0])
        folder = f"{base}/task={task}/attempt={attempt}"
        filesystem.create_dir(folder, recursive=True)
        prop = pa.list_(pa.struct([("name", pa.string()), ("value", pa.string())]))
        schema = pa.schema([(c, pa.string()) for c in key] + [("properties", prop), ("timestamp", pa.int64())])
        table = pa.table({
            **{c: pa.array(records[c].tolist(), pa.string()) for c in key},
            "properties": pa.array([None if p is None else list(p) for p in records["properties"]], prop),
            "timestamp": pa.array(records["timestamp"].tolist(), pa.int64()),
        }, schema=schema)
        pq.write_table(table, f"{folder}/batch-{name}.parquet", filesystem=filesystem)
        ids = [hashlib.sha256("\x1f".join(k).encode("utf-8")).hexdigest() for k in zip(*(records[c].astype(str) for c in key))]
        return pd.DataFrame({"status": "SUCCESS", "statusMessage": None, "entityId": ids})
