"""Property-by-property merges: one load or several, in any order."""

from pyspark.sql import functions as F

from graphsync.jobs.partial import merge_partial_updates
from graphsync.sources import tables
from graphsync.sources.sinks import write_table
from tests.compare import diff, spark_rows


def test_two_loads_in_either_order_give_what_one_gives(spark, data_dir, scratch):
    base = f"{data_dir}/odd"
    rows, stored = tables.node_deliveries(spark, base), tables.graph_nodes(spark, base)
    half = F.crc32("nodename") % 2 == F.crc32("properties") % 2
    for name, part in (("a", rows.where(half)), ("b", rows.where(~F.coalesce(half, F.lit(False))))):
        write_table(part, f"{scratch}/{name}/node_deliveries.parquet")
        write_table(stored, f"{scratch}/{name}/graph_nodes.parquet")
    merge_partial_updates(spark, base, f"{scratch}/whole")
    for first, second in ("ab", "ba"):
        merge_partial_updates(spark, f"{scratch}/{first}", f"{scratch}/{first}1")
        merge_partial_updates(spark, f"{scratch}/{second}", f"{scratch}/{first}2", earlier=f"{scratch}/{first}1")
        for table in ("nodes", "property_versions"):
            assert diff(*(spark_rows(spark.read.parquet(f"{scratch}/{run}/{table}")) for run in ("whole", f"{first}2"))) == ([], [])


def test_deletions_and_separate_updates(spark, scratch):
    """The rows are made up for the test."""
    text = lambda *e: "[" + ",".join(f'{{"name":"{n}","value":{v}}}' for n, v in e) + "]"
    rows = [("p", "x", text(("a", '"1"')), 5), ("p", "x", text(("b", '"2"')), 4), ("p", "x", text(("c", "null")), 6), ("p", "x", text(("c", '"old"')), 3),
            ("p", "y", text(("a", "null")), 2), ("p", "x", "broken", 9)]
    frame = spark.createDataFrame(rows, "nodelabel string, nodename string, properties string, timestamp bigint")
    write_table(frame.withColumns({"delivery_id": F.lit(2026100100).cast("bigint"), "ingested_at": F.current_timestamp()}), f"{scratch}/node_deliveries.parquet")
    write_table(spark.createDataFrame([], "nodeId string, nodeLabel string, nodeName string, properties array<struct<name:string,value:string>>, timestamp bigint"), f"{scratch}/graph_nodes.parquet")
    got = merge_partial_updates(spark, scratch, f"{scratch}/out").collect()
    assert sorted(map(tuple, got)) == [("p", "x", "a", "1", 5), ("p", "x", "b", "2", 4)]
    nodes = {r["nodeName"]: [tuple(p) for p in r["properties"]] for r in spark.read.parquet(f"{scratch}/out/nodes").collect()}
    assert nodes == {"x": [("a", "1"), ("b", "2")], "y": []}
    assert spark.read.parquet(f"{scratch}/out/rejected").count() == 1
