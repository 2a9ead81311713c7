"""Reading delivered files by column name, and failing before any write on missing columns."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from graphsync.plans import load as L
from graphsync.schema import RAW_NODE_COLS, MissingColumns
from graphsync.sources import tables
from graphsync.sources.sinks import exists, write_table


def test_sharded_and_reordered_files_load_by_name(spark, data_dir, scratch):
    nd = tables.read_table(spark, f"{data_dir}/sf0.001", "node_deliveries")
    a = nd.where(F.col("delivery_id") % 2 == 0)
    b = nd.where(F.col("delivery_id") % 2 == 1).select("timestamp", "delivery_id", "nodename", "ingested_at",
                                                        "properties", "nodelabel").withColumn("extra", F.lit(1))
    write_table(a, f"{scratch}/shard-a")
    write_table(b, f"{scratch}/shard-b")
    both = tables.read_parquet(spark, [f"{scratch}/shard-a", f"{scratch}/shard-b"],
                               tables.TABLE_COLUMNS["node_deliveries"], "node deliveries")
    assert both.columns == list(tables.TABLE_COLUMNS["node_deliveries"])
    assert Counter(map(tuple, both.collect())) == Counter(map(tuple, nd.collect()))


def test_missing_columns_fail_before_any_write(spark, data_dir, scratch):
    base = f"{data_dir}/sf0.001"
    nd = tables.node_deliveries(spark, base).drop("timestamp")
    ed, gn, ge = tables.edge_deliveries(spark, base), tables.graph_nodes(spark, base), tables.graph_edges(spark, base)
    with pytest.raises(MissingColumns):
        L.load_graph(spark, nd, ed, gn, ge, f"{scratch}/load")
    assert not exists(spark, f"{scratch}/load")
    assert "timestamp" in RAW_NODE_COLS
