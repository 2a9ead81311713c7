"""Batched delivery with one retry: batch bounds, order, transient and permanent failures."""

from pyspark.sql import functions as F

from graphsync.operators.batches import assign_batches
from graphsync.plans.send import FolderStore, resume_sends, send_attempt, send_with_retry
from graphsync.operators.writes import retry_set
from graphsync.sources import tables

DDL = "nodeLabel string, nodeName string, properties array<struct<name:string,value:string>>, timestamp bigint"


def _records(spark, n):
    return spark.createDataFrame([("person", f"p{i:05d}", [], i) for i in range(n)], DDL)


class Flaky:
    """Fails the named record on the first attempt only, or on every attempt."""

    def __init__(self, name, always=False):
        self.name, self.always = name, always

    def __call__(self, task, attempt, records):
        import pandas as pd

        bad = (records["nodeName"] == self.name) & (self.always or attempt == 1)
        return pd.DataFrame({"status": ["FAILURE" if b else "SUCCESS" for b in bad],
                             "statusMessage": ["timeout" if b else None for b in bad], "entityId": None})


def test_batches_are_bounded(spark):
    df = _records(spark, 2501).withColumn("task", F.lit("InsertNodes"))
    b = assign_batches(df, ["nodeLabel", "nodeName"], buckets=1)
    sizes = sorted(r[1] for r in b.groupBy("batch").count().collect())
    assert sizes == [501, 1000, 1000]
    b8 = assign_batches(df, ["nodeLabel", "nodeName"], buckets=8)
    counts = [r[1] for r in b8.groupBy("batch").count().collect()]
    assert max(counts) <= 1000 and sum(counts) == 2501 and len(counts) <= 3 + 8


def test_an_attempt_moves_its_records_once(spark):
    sent = send_attempt(_records(spark, 30), "InsertNodes", 1, Flaky("p00007"))
    assert sent._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1


def test_transient_failure_is_retried(spark, scratch):
    res = send_with_retry(spark, {"InsertNodes": _records(spark, 30)}, Flaky("p00007"), scratch)
    by_attempt = {(r["attempt"], r["status"]): r["count"] for r in res.acks.groupBy("attempt", "status").count().collect()}
    assert by_attempt == {(1, "SUCCESS"): 29, (1, "FAILURE"): 1, (2, "SUCCESS"): 1}
    assert res.dead_letters.count() == 0


def test_many_buckets_hold_throughout_a_send(spark, scratch):
    """More buckets than by default: smaller batches, one acknowledgement each, the retry included."""
    res = send_with_retry(spark, {"InsertNodes": _records(spark, 5000)}, Flaky("p00042"), scratch, batch_size=10, buckets=300)
    first = res.acks.where("attempt = 1")
    assert first.count() == 5000 and res.acks.where("attempt = 2").count() == 1 and res.dead_letters.isEmpty()
    bucket = F.floor(F.col("batch") / 2**32) % 2**16
    assert first.select(bucket).distinct().count() == 300
    assert first.groupBy("batch").count().agg(F.max("count")).first()[0] <= 10
    assert first.select("batch").distinct().count() <= 5000 / 10 + 300


def test_permanent_failure_is_a_dead_letter(spark, scratch):
    res = send_with_retry(spark, {"UpdateNodes": _records(spark, 30)}, Flaky("p00003", always=True), scratch)
    assert [r["nodeName"] for r in res.dead_letters.collect()] == ["p00003"]


def test_writer_error_fails_its_batch(spark, scratch):
    def broken(task, attempt, records):
        raise RuntimeError("store down")

    res = send_with_retry(spark, {"InsertNodes": _records(spark, 5)}, broken, scratch)
    assert res.dead_letters.count() == 5
    assert {r["statusMessage"] for r in res.acks.collect()} == {"error:RuntimeError"}


def test_short_reply_fails_its_batch(spark, scratch):
    def short(task, attempt, records):
        return {"status": ["SUCCESS"] * (len(records) - 1)}

    res = send_with_retry(spark, {"InsertNodes": _records(spark, 5)}, short, scratch, buckets=1)
    assert res.dead_letters.count() == 5
    assert {r["statusMessage"] for r in res.acks.collect()} == {"error:ValueError"}


def test_folder_store_rewrites_the_file_of_a_batch_sent_twice(spark, scratch):
    import pandas as pd
    import pyarrow.dataset as ds

    store = FolderStore(f"{scratch}/store")
    rows = pd.DataFrame({"nodeLabel": "p", "nodeName": ["a", "b"], "properties": [None, None], "timestamp": 1, "batch": 7})
    store("InsertNodes", 1, rows)
    store("InsertNodes", 1, rows[::-1].reset_index(drop=True))
    assert ds.dataset(f"{scratch}/store".replace("file:", ""), format="parquet").count_rows() == 2


def test_retry_set_keys_on_timestamp(spark):
    cols = ("request_id bigint, delivery_id bigint, task string, attempt int, nodeLabel string, nodeName string, "
            "nodeLabelFrom string, nodeNameFrom string, nodeLabelTo string, nodeNameTo string, edgeLabelTo string, "
            "timestamp bigint")
    sent = spark.createDataFrame([(i, 1, "InsertNodes", 1, "p", n, None, None, None, None, None, 1)
                                  for i, n in enumerate("abc")], cols)
    acks = spark.createDataFrame([(1, "InsertNodes", 1, "p", "a", None, None, None, None, None, 1, "SUCCESS"),
                                  (1, "InsertNodes", 1, "p", "b", None, None, None, None, None, 2, "SUCCESS")],
                                 "delivery_id bigint, task string, attempt int, nodeLabel string, nodeName string, "
                                 "nodeLabelFrom string, nodeNameFrom string, nodeLabelTo string, nodeNameTo string, "
                                 "edgeLabelTo string, timestamp bigint, status string").withColumn(
        "acked_at", F.current_timestamp())
    got = sorted(r["request_id"] for r in retry_set(sent, acks).collect())
    assert got == [1, 2]


def test_a_stopped_send_goes_on_from_acknowledged_attempts(spark, scratch):
    changes = {"UpdateNodes": _records(spark, 20), "InsertNodes": _records(spark, 10)}
    send_with_retry(spark, {"UpdateNodes": changes["UpdateNodes"]}, Flaky("p00003"), f"{scratch}/stopped")

    def only_inserts(task, attempt, records):
        return {"status": ["SUCCESS" if task == "InsertNodes" else "FAILURE"] * len(records)}

    again = send_with_retry(spark, changes, only_inserts, f"{scratch}/stopped")
    assert again.acks.where("status = 'SUCCESS'").count() == 30


def test_resumed_sends_settle_every_due_record(spark, data_dir, scratch):
    outbox, acks = (read(spark, f"{data_dir}/odd") for read in (tables.write_outbox, tables.write_acks))

    def no_edges(task, attempt, records):
        return {"status": ["FAILURE" if task.endswith("Edges") else "SUCCESS"] * len(records)}

    settled = resume_sends(spark, outbox, acks, no_edges, f"{scratch}/one")
    assert {(r[0][-5:], r[1]) for r in settled.select("task", "status").distinct().collect()} == {("Nodes", "SUCCESS"), ("Edges", "FAILURE")}
    assert spark.read.parquet(f"{scratch}/one/dead_letters/*").count() == settled.where("status = 'FAILURE'").count()
    more = [spark.read.parquet(f"{scratch}/one/{name}/*") for name in ("write_outbox", "write_acks")]
    log = [old.unionByName(new, allowMissingColumns=True) for old, new in zip((outbox, acks), more)]
    assert resume_sends(spark, *log, no_edges, f"{scratch}/two").isEmpty()
