"""Merges into a bucketed table: right rows, untouched files, earlier versions, repeats."""

from pyspark.sql import functions as F

from graphsync.plans.merge import apply_edge_changes, edge_changes
from graphsync.schema import EDGE, EDGE_KEY
from graphsync.sources import buckets, tables
from graphsync.sources.sinks import write_and_read
from tests.compare import diff, spark_rows


def _files(spark, folder):
    return set(buckets.read(spark, folder).inputFiles())


def test_a_merge_leaves_other_buckets_as_they_are(spark, data_dir, scratch):
    base, table = f"{data_dir}/sf0.001", f"{scratch}/edges"
    nodes, edges = tables.graph_nodes(spark, base), tables.graph_edges(spark, base)
    buckets.create(spark, edges, EDGE_KEY, table, buckets=40)
    assert diff(spark_rows(buckets.read(spark, table)), spark_rows(edges)) == ([], [])
    before = _files(spark, table)
    # Three stored edges change, and one edge between stored nodes is new; made up for the test.
    new = F.array(F.struct(F.lit("channel").alias("name"), F.lit("test").alias("value")))
    some = edges.orderBy("edgeId").limit(4)
    some = some.withColumn("edgeLabelTo", F.when(F.col("edgeId") == some.agg(F.max("edgeId")).first()[0], "made_up").otherwise(F.col("edgeLabelTo")))
    some = some.select(*EDGE_KEY, new.alias("properties"), F.lit(9).cast("bigint").alias("timestamp"), F.lit("t").alias("properties_text"), F.lit(1).alias("versions"))
    some = write_and_read(spark, some, f"{scratch}/changes")
    apply = lambda rows: apply_edge_changes(rows, edge_changes(some, rows, nodes))
    buckets.merge(spark, table, some, apply, 1)
    want = apply_edge_changes(edges, edge_changes(some, edges, nodes))
    assert want.count() == edges.count() + 1
    assert diff(spark_rows(buckets.read(spark, table)), spark_rows(want.select(edges.columns))) == ([], [])
    after = _files(spark, table)
    assert len(before & after) >= len(before) - 4 and after - before
    buckets.merge(spark, table, some, apply, 1)
    assert _files(spark, table) == after
    assert diff(spark_rows(buckets.read(spark, table, 0)), spark_rows(edges)) == ([], [])
    buckets.merge(spark, table, edges, lambda rows: rows.limit(0), 2)
    assert buckets.read(spark, table).isEmpty() and buckets.read(spark, table).columns == edges.columns


def test_an_empty_table_takes_rows(spark, data_dir, scratch):
    edges = tables.graph_edges(spark, f"{data_dir}/odd")
    buckets.create(spark, edges.limit(0), EDGE.key, scratch)
    assert buckets.read(spark, scratch).isEmpty()
    buckets.merge(spark, scratch, edges, lambda rows: rows.unionByName(edges), 1)
    assert buckets.read(spark, scratch).count() == edges.count()
