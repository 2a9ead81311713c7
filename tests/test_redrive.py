"""Dead letters sent again to a store that refuses whole calls."""

import math
import zlib

import pandas as pd
from pyspark.sql import functions as F

from graphsync.jobs import send
from graphsync.operators.writes import dead_letters, outbox_matched
from graphsync.plans.redrive import halves_until_accepted, send_isolating
from graphsync.schema import EDGE_KEY, NODE, NODE_KEY
from graphsync.sources import tables
from graphsync.sources.sinks import completed_attempt


def _bad(name) -> bool:
    return zlib.crc32(name.encode()) % 7 == 0


def test_only_bad_records_stay_out_and_calls_are_few():
    for n, bad in ((1000, {5}), (1000, {0, 999}), (1, {0}), (7, set()), (8, set(range(8)))):
        calls = []

        def accepts(part):
            calls.append(len(part))
            return not bad & set(part["i"])

        parts = list(halves_until_accepted(pd.DataFrame({"i": range(n)}), accepts))
        assert [i for part, _ in parts for i in part["i"]] == list(range(n))
        assert {i for part, ok in parts if not ok for i in part["i"]} == bad
        assert len(calls) <= 2 * len(bad) * math.ceil(math.log2(n) + 1) + 1


def test_states_of_all_dead_letters(spark, data_dir, scratch):
    base = f"{data_dir}/sf0.01"
    outbox, acks = tables.write_outbox(spark, base), tables.write_acks(spark, base)

    def writer(task, attempt, records):
        name = records["nodeName" if task.endswith("Nodes") else "nodeNameTo"]
        assert len(records) <= 1000 and attempt == 3
        if name.map(_bad).any():
            raise ValueError("refused")
        return pd.DataFrame({"status": ["SUCCESS"] * len(records)})

    got = send.redrive_dead_letters(spark, base, writer, scratch)
    key = ["task", *NODE_KEY, *EDGE_KEY, "timestamp", "delivery_id"]
    newest = {}
    for r in outbox_matched(outbox, acks).where("ok_acks > 0").collect():
        k = (r["task"].endswith("Nodes"), *(r[f"_k{i}"] for i in range(1, 6)))
        newest[k] = max(newest.get(k, 0), r["timestamp"])
    want = {}
    for r in dead_letters(outbox, acks).where("state = 'dead'").collect():
        node = r["task"].endswith("Nodes")
        parts = [r[c] for c in NODE_KEY] + ["", "", ""] if node else [r[c] for c in EDGE_KEY]
        if None not in parts:
            late = newest.get((node, *parts), -1) > r["timestamp"]
            want[tuple(r[c] for c in key)] = "outdated" if late else "dead" if _bad(parts[1] if node else parts[3]) else "delivered"
    assert {tuple(r[c] for c in key): r["state"] for r in got.collect()} == want and set(want.values()) >= {"dead", "delivered"}
    letters = spark.read.parquet(completed_attempt(spark, f"{scratch}/dead_letters"))
    assert letters.count() == list(want.values()).count("dead")


def test_older_versions_of_a_key_are_sent_first(spark, scratch):
    """Made-up records: one key holds half of them."""
    rows = [("InsertNodes" if i % 3 else "UpdateNodes", "p", "hub" if i % 2 else f"n{i}", i * 7919 % 1000, i) for i in range(600)]
    frame = spark.createDataFrame(rows, "task string, nodeLabel string, nodeName string, timestamp bigint, delivery_id bigint")

    def writer(task, attempt, records):
        assert set(records["task"]) == {task} and records["nodeName"].is_unique
        return pd.DataFrame({"status": ["SUCCESS"] * len(records)})

    out = send_isolating(frame, 3, writer, NODE).where("accepted")
    hub = [r["timestamp"] for r in out.where(F.col("nodeName") == "hub").collect()]
    assert out.count() == 600 and hub == sorted(hub)
