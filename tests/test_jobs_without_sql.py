"""Jobs whose result SQL cannot state exactly: checked by their laws and by round trips."""

import math

import pyarrow.dataset as ds
from pyspark.sql import functions as F

from graphsync.jobs import load as load_jobs
from graphsync.jobs import send as send_jobs
from graphsync.operators.batches import DEFAULT_BUCKETS
from graphsync.operators.changes import classify
from graphsync.plans import load as L
from graphsync.sources import tables


def test_write_batches_cover_each_change_once(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    b = load_jobs.assign_write_batches(spark, base)
    nd, gn = tables.node_deliveries(spark, base), tables.graph_nodes(spark, base)
    changes = classify(L.latest_nodes(nd), gn, "node").where(F.col("action") != "skip")
    assert b.count() == changes.count() == b.select("nodeLabel", "nodeName").distinct().count()
    per_batch = b.groupBy("task", "batch").count()
    assert per_batch.agg(F.max("count")).first()[0] <= 1000
    assert b.groupBy("batch").agg(F.countDistinct("task").alias("t")).where("t > 1").count() == 0
    for task, n in [(r[0], r[1]) for r in b.groupBy("task").count().collect()]:
        used = per_batch.where(F.col("task") == task).count()
        assert used <= math.ceil(n / 1000) + DEFAULT_BUCKETS


def test_sent_records_land_in_the_store_exactly(spark, data_dir, scratch):
    base = f"{data_dir}/sf0.001"
    assert send_jobs.send_changes_with_retry(spark, base, out_dir=scratch).isEmpty()
    acks = spark.read.option("basePath", f"{scratch}/send/acks").parquet(f"{scratch}/send/acks")
    assert {r[0] for r in acks.select("status").distinct().collect()} == {"SUCCESS"}
    landed = ds.dataset(scratch.replace("file:", "") + "/store", format="parquet", partitioning="hive").to_table()
    nd, ed, gn, ge = (tables.node_deliveries(spark, base), tables.edge_deliveries(spark, base),
                      tables.graph_nodes(spark, base), tables.graph_edges(spark, base))
    res = L.load_graph(spark, nd, ed, gn, ge, f"{scratch}/check")
    n_changes = res.node_changes.where("action != 'skip'").count()
    e_changes = res.edge_changes.where("outcome in ('create', 'update')").count()
    tasks = landed.column("task").to_pylist()
    assert sum(t.endswith("Nodes") for t in tasks) == n_changes
    assert sum(t.endswith("Edges") for t in tasks) == e_changes
    assert acks.count() == n_changes + e_changes
