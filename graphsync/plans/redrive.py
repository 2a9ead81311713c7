"""Sending dead letters again, to a store that accepts or refuses every call as a whole.

One bad record makes a whole call fail. A refused call is therefore sent again as two halves,
and so on down to single records: with b bad records among n, this takes at most
2 * b * log2(n) + 1 calls, and only records that are refused alone stay dead.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graphsync.functions.keys import no_null_part
from graphsync.operators.writes import dead_letters, is_node_task, outbox_matched
from graphsync.schema import BATCH_SIZE, EDGE, NODE
from graphsync.sources.sinks import write_step


def outdated(records: DataFrame, outbox: DataFrame, acks: DataFrame, kind) -> DataFrame:
    """``records`` with the flag ``outdated``: a newer version of the key was acknowledged, in any drop or task."""
    done = outbox_matched(outbox.where(is_node_task(F.col("task")) == (kind is NODE)), acks).where("ok_acks > 0")
    newest = done.groupBy(*kind.key).agg(F.max("timestamp").alias("_newest"))
    return records.join(newest, list(kind.key), "left").withColumn(
        "outdated", F.coalesce(F.col("_newest") > F.col("timestamp"), F.lit(False))).drop("_newest")


def halves_until_accepted(records: pd.DataFrame, accepts) -> Iterator[tuple[pd.DataFrame, bool]]:
    """Parts of ``records`` in order, and whether each was accepted; refused parts have one record."""
    waiting = [records]
    while waiting:
        part = waiting.pop()
        if accepts(part):
            yield part, True
        elif len(part) == 1:
            yield part, False
        else:
            middle = len(part) // 2
            waiting += [part[middle:], part[:middle]]


def send_isolating(records: DataFrame, attempt: int, write_batch, kind, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Send records of one kind of entity; each comes back with ``accepted``.

    Calls have one task and at most ``batch_size`` records, older versions of a key before newer
    ones. All records of a key lie in one partition; within it they are sent in order, in calls
    as large as that allows. ``write_batch`` is called as in ``plans.send``, and refuses a call
    by an exception or by any status but SUCCESS. Spark may run a task again after a failure,
    with the same calls.
    """
    turn = F.row_number().over(Window.partitionBy(*kind.key).orderBy("timestamp", "delivery_id", "task"))
    ordered = records.withColumn("turn", turn).repartition(*kind.key).sortWithinPartitions("turn", "task", *kind.key)

    def send(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        calls = TaskContext.get().partitionId() << 32

        def accepts(part: pd.DataFrame) -> bool:
            nonlocal calls
            calls += 1
            try:
                answer = pd.DataFrame(write_batch(part["task"].iloc[0], attempt, part.assign(batch=calls).reset_index(drop=True)))
                return len(answer) == len(part) and bool((answer["status"] == "SUCCESS").all())
            except Exception:  # whatever the writer raises is its refusal
                return False

        for frame in frames:
            for _, same in frame.groupby(["turn", "task"], sort=False):
                for first in range(0, len(same), batch_size):
                    for part, accepted in halves_until_accepted(same[first : first + batch_size], accepts):
                        yield part.assign(accepted=accepted).drop(columns="turn")

    schema = records.withColumn("accepted", F.lit(True)).schema
    return ordered.select(*records.columns, "turn").mapInPandas(send, schema)


def redrive(spark: SparkSession, outbox: DataFrame, acks: DataFrame, write_batch, out_dir: str) -> DataFrame:
    """Send all dead letters again that aren't outdated; every one taken, with its ``state``.

    Nodes are sent before edges. What was sent goes to ``sent_nodes`` and ``sent_edges`` in
    ``out_dir``, with the attempt and whether it was accepted, and what stays dead to
    ``dead_letters``. After a stop, another call with the same ``out_dir`` goes on with the
    first of these that isn't written.
    """
    def step(df: DataFrame, path: str) -> DataFrame:
        return write_step(spark, lambda: df, f"{out_dir}/{path}")[1]

    dead = step(dead_letters(outbox, acks, with_properties=True).where("state = 'dead'"), "taken")
    attempt = 1 + (dead.agg(F.max("attempts")).first()[0] or 0)
    states = []
    for kind in (NODE, EDGE):
        mine = dead.where((is_node_task(F.col("task")) == (kind is NODE)) & no_null_part(kind.key)).drop("state", "last_reason", "attempts")
        mine = step(outdated(mine, outbox, acks, kind), f"due_{kind.name}s")
        sent = send_isolating(mine.where("NOT outdated"), attempt, write_batch, kind).withColumns({"attempt": F.lit(attempt), "sent_at": F.current_timestamp()})
        sent = step(sent, f"sent_{kind.name}s")
        state = F.when(F.col("accepted"), "delivered").otherwise("dead")
        states += [mine.where("outdated").withColumn("state", F.lit("outdated")), sent.withColumn("state", state).drop("accepted", "attempt", "sent_at")]
    out = states[0].unionByName(states[1]).unionByName(states[2]).unionByName(states[3]).drop("outdated")
    step(out.where("state = 'dead'"), "dead_letters")
    return out
