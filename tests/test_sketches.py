"""Estimates stay inside their error bounds."""

import math

from pyspark.sql import functions as F
from graphsync.operators import sketches
from graphsync.sources import tables


def test_distinct_names_within_five_percent(spark, data_dir):
    nd = tables.node_deliveries(spark, f"{data_dir}/sf0.01")
    est = {r[0]: r[1] for r in sketches.distinct_names_per_label(nd).collect()}
    exact = {r[0]: r[1] for r in nd.where("nodelabel is not null").groupBy("nodelabel").agg(F.countDistinct("nodename")).collect()}
    assert est.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(est[k] - v) <= 0.05 * v


def test_heavy_targets_include_every_one_percent_key(spark, data_dir):
    ed = tables.edge_deliveries(spark, f"{data_dir}/sf0.01")
    total = ed.count()
    exact = ed.where("nodelabelto is not null and nodenameto is not null").groupBy("nodelabelto", "nodenameto").count()
    must = {(r[0], r[1]) for r in exact.where(F.col("count") >= 0.01 * total).collect()}
    got = {(r[0], r[1]): r for r in sketches.heavy_targets(ed).collect()}
    assert must <= set(got) and ("merchant", "mrc-hub-00001") in got
    assert all(r["share"] >= 0.009 for r in got.values())
