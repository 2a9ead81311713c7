"""Reports on delivered rows: drop statistics, repeated keys, key collisions, missing
endpoints, stale stored nodes and label inventories.

Distinct counts are computed as grouped aggregations in stages (distinct rows, then
distinct versions, then keys), each with map-side partial aggregation, so a key that
holds a large share of all rows is collapsed before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphsync.functions.keys import no_null_part
from graphsync.functions.times import DAY_MS, epoch_ms, is_late


def drop_stats(rows: DataFrame, raw_key, entity: str) -> DataFrame:
    """Per drop: rows, distinct keys (no null part), repeated rows, stamp range, landing
    range and late rows."""
    cols = list(rows.columns)
    distinct_rows = rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("c"))
    late = is_late(F.col("ingested_at"), F.col("delivery_id"))
    a = distinct_rows.groupBy("delivery_id").agg(
        F.sum("c").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.min("timestamp").alias("min_ts"),
        F.max("timestamp").alias("max_ts"),
        F.min("ingested_at").alias("first_landed"),
        F.max("ingested_at").alias("last_landed"),
        F.sum(F.when(late, F.col("c")).otherwise(0)).alias("late_rows"),
    )
    keys = (
        rows.where(no_null_part(raw_key)).select("delivery_id", *raw_key).distinct()
        .groupBy("delivery_id").agg(F.count(F.lit(1)).alias("keys"))
    )
    j = a.join(keys, "delivery_id", "left")
    return j.select(
        "delivery_id", F.lit(entity).alias("entity"), F.col("rows").cast("bigint"),
        F.coalesce(F.col("keys"), F.lit(0)).cast("bigint").alias("keys"),
        (F.col("rows") - F.col("distinct_rows")).cast("bigint").alias("repeated_rows"),
        "min_ts", "max_ts", "first_landed", "last_landed", F.col("late_rows").cast("bigint"),
    )


def repeated_keys(rows: DataFrame, raw_key) -> DataFrame:
    """Keys (no null part) delivered at least twice: rows, distinct rows, distinct
    (properties, timestamp) versions, and whether one non-null stamp carries two texts."""
    key = list(raw_key)
    cols = list(rows.columns)
    r = rows.where(no_null_part(key))
    lvl1 = r.groupBy(*cols).agg(F.count(F.lit(1)).alias("c"))
    lvl2 = lvl1.groupBy(*key, "properties", "timestamp").agg(F.sum("c").alias("c"), F.count(F.lit(1)).alias("d"))
    lvl3 = lvl2.groupBy(*key, "timestamp").agg(
        F.sum("c").alias("c"), F.sum("d").alias("d"), F.count(F.lit(1)).alias("v")
    )
    conflict = F.col("timestamp").isNotNull() & (F.col("v") > 1)
    out = lvl3.groupBy(*key).agg(
        F.sum("c").alias("rows"), F.sum("d").alias("distinct_rows"), F.sum("v").alias("versions"),
        F.max(conflict).alias("stamp_conflict"),
    )
    return out.where(F.col("rows") >= 2).select(
        *key, F.col("rows").cast("bigint"), F.col("distinct_rows").cast("bigint"), F.col("versions").cast("bigint"),
        F.col("stamp_conflict").cast("boolean"),
    )


def key_collisions(stored: DataFrame, delivered: DataFrame, normalize) -> DataFrame:
    """Exact node keys whose normal form is shared with another exact key.

    ``normalize`` maps a string Column to its normal form. It is applied to distinct
    exact keys only, never to raw rows.
    """
    s = stored.select("nodeLabel", "nodeName").where(no_null_part(["nodeLabel", "nodeName"])).distinct().withColumn(
        "in_store", F.lit(True))
    d = (
        delivered.select(F.col("nodelabel").alias("nodeLabel"), F.col("nodename").alias("nodeName"))
        .where(no_null_part(["nodeLabel", "nodeName"])).distinct().withColumn("in_delivery", F.lit(True))
    )
    keys = s.join(d, ["nodeLabel", "nodeName"], "full_outer").select(
        "nodeLabel", "nodeName",
        F.coalesce("in_store", F.lit(False)).alias("in_store"),
        F.coalesce("in_delivery", F.lit(False)).alias("in_delivery"),
    )
    normed = keys.select(
        normalize(F.col("nodeLabel")).alias("norm_label"), normalize(F.col("nodeName")).alias("norm_name"), "*"
    )
    shared = normed.groupBy("norm_label", "norm_name").agg(F.count(F.lit(1)).alias("c")).where(F.col("c") > 1)
    return normed.join(shared.drop("c"), ["norm_label", "norm_name"], "left_semi").select(
        "norm_label", "norm_name", "nodeLabel", "nodeName", "in_store", "in_delivery"
    )


def missing_endpoints(edge_rows: DataFrame, node_rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Endpoint keys of delivered edges that are neither delivered nor stored nodes, with
    how many edge rows use each as source and as target."""
    src = edge_rows.select(F.col("nodelabelfrom").alias("nodeLabel"), F.col("nodenamefrom").alias("nodeName"),
                           F.lit(1).alias("s"), F.lit(0).alias("t"))
    tgt = edge_rows.select(F.col("nodelabelto").alias("nodeLabel"), F.col("nodenameto").alias("nodeName"),
                           F.lit(0).alias("s"), F.lit(1).alias("t"))
    ends = src.unionByName(tgt).where(no_null_part(["nodeLabel", "nodeName"]))
    counts = ends.groupBy("nodeLabel", "nodeName").agg(F.sum("s").alias("as_source"), F.sum("t").alias("as_target"))
    delivered = node_rows.select(F.col("nodelabel").alias("nodeLabel"), F.col("nodename").alias("nodeName"))
    out = counts.join(delivered, ["nodeLabel", "nodeName"], "left_anti").join(
        stored.select("nodeLabel", "nodeName"), ["nodeLabel", "nodeName"], "left_anti"
    )
    return out.select("nodeLabel", "nodeName", F.col("as_source").cast("bigint"), F.col("as_target").cast("bigint"))


def stale(stored: DataFrame, node_rows: DataFrame, cutoff_ms: int) -> DataFrame:
    """Stored nodes no delivery row touched whose version is older than ``cutoff_ms``."""
    touched = node_rows.select(F.col("nodelabel").alias("nodeLabel"), F.col("nodename").alias("nodeName"))
    s = stored.where(F.col("timestamp") < F.lit(cutoff_ms)).join(touched, ["nodeLabel", "nodeName"], "left_anti")
    return s.select(
        "nodeId", "nodeLabel", "nodeName", "timestamp",
        F.floor((F.lit(cutoff_ms) - F.col("timestamp")) / F.lit(DAY_MS)).cast("bigint").alias("age_days"),
    )


def label_inventory(node_rows: DataFrame, edge_rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Per label: delivered rows and names, stored nodes, edge rows from and to it."""
    z = F.lit(0).cast("bigint")
    names = ("delivered_rows", "stored_nodes", "edge_rows_from", "edge_rows_to")
    pieces = [
        node_rows.groupBy(F.col("nodelabel").alias("label")).agg(F.count(F.lit(1)).alias("delivered_rows")),
        stored.groupBy(F.col("nodeLabel").alias("label")).agg(F.count(F.lit(1)).alias("stored_nodes")),
        edge_rows.groupBy(F.col("nodelabelfrom").alias("label")).agg(F.count(F.lit(1)).alias("edge_rows_from")),
        edge_rows.groupBy(F.col("nodelabelto").alias("label")).agg(F.count(F.lit(1)).alias("edge_rows_to")),
    ]
    u = None
    for p in pieces:
        p = p.select("label", *[(F.col(n) if n in p.columns else z).alias(n) for n in names])
        u = p if u is None else u.unionByName(p)
    totals = u.where(F.col("label").isNotNull()).groupBy("label").agg(*[F.sum(n).alias(n) for n in names])
    dn = (
        node_rows.where(F.col("nodelabel").isNotNull() & F.col("nodename").isNotNull())
        .select(F.col("nodelabel").alias("label"), "nodename").distinct()
        .groupBy("label").agg(F.count(F.lit(1)).alias("delivered_names"))
    )
    j = totals.join(dn, "label", "left")
    return j.select(
        "label", F.col("delivered_rows").cast("bigint"),
        F.coalesce(F.col("delivered_names"), z).cast("bigint").alias("delivered_names"),
        F.col("stored_nodes").cast("bigint"), F.col("edge_rows_from").cast("bigint"), F.col("edge_rows_to").cast("bigint"),
    )


def lag_ms(rows: DataFrame) -> Column:
    """Landing delay of a version: ``ingested_at`` in epoch ms minus ``timestamp``."""
    return epoch_ms(F.col("ingested_at")) - F.col("timestamp")
