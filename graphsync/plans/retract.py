"""Drops taken back out of a graph, without loading all others again.

The graph with all drops and the one without some of them differ only in which records count,
and for edges from which drop on. So each record meets the others of its key once, and both
graphs are worked out side by side there. Endpoints are looked up for edge keys alone; the
records' texts, most of the data, move only once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graphsync.functions.keys import stable_id
from graphsync.functions.properties import decoded, same_properties
from graphsync.operators.records import keep_where, validate
from graphsync.plans.history import DROP
from graphsync.schema import EDGE, EDGE_KEY, NODE, NODE_KEY, STORED_EDGE_COLS, STORED_NODE_COLS
from graphsync.sources.sinks import write_and_read, write_table


def _rows(delivered: DataFrame, stored: DataFrame, kind, *ids: str) -> DataFrame:
    """Valid delivered rows and stored ones, those of a key in one place. ``stored`` holds the ids of the latter."""
    found = validate(delivered.select(*kind.raw_cols, DROP), kind).select(*kind.key, DROP, "timestamp", "properties_text", "reason")
    found = keep_where(found, F.col("reason").isNull()).drop("reason").withColumn("started", F.lit(True))
    start = stored.select(*kind.key, "properties", "timestamp", F.struct(*ids).alias("stored"), F.lit(False).alias("started"))
    return found.unionByName(start, allowMissingColumns=True).repartition(*kind.key)


def _states(rows: DataFrame, kind, now: Column, corrected: Column, *more: Column) -> DataFrame:
    """What each key is in the corrected graph, and how that differs from the graph now.

    ``now`` and ``corrected`` are the drops that a delivered row counts for in either graph, null
    if it doesn't. Keys that aren't ``touched`` are the same in both and followed once. A row is
    current if no later drop has other properties. ``ready_now`` and ``ready_corrected`` are the
    first drops with the key, 0 if it was stored.
    """
    def graph(corrected: bool, since: Column) -> Column:
        return F.struct(F.lit(corrected).alias("corrected"), F.when(F.col("started"), since).otherwise(0).alias("since"))

    graphs = F.when(F.col("touched"), F.array(graph(False, now), graph(True, corrected))).otherwise(F.array(graph(True, corrected)))
    rows = rows.withColumn("_graph", F.explode(F.filter(graphs, lambda g: g["since"].isNotNull()))).select("*", "_graph.*").drop("_graph", DROP)
    order = Window.partitionBy(*kind.key, "corrected").orderBy("started", "since", "timestamp", "properties_text", "properties")
    drop = F.struct("started", "since")
    rows = rows.withColumns({"next": F.lead(drop).over(order), "ids": F.collect_set("stored").over(order.rowsBetween(Window.unboundedPreceding, 0))})
    rows = rows.where(F.col("next").isNull() | (F.col("next") != drop)).drop("stored", "next")
    rows = rows.withColumn("list", F.when(F.col("started"), decoded(F.col("properties_text"))).otherwise(F.col("properties")))
    rows = rows.withColumn("before", F.lag(F.struct("list")).over(order))
    rows = rows.where(F.col("before").isNull() | ~same_properties(F.col("list"), F.col("before.list"))).drop("before")
    rows = rows.withColumn("last", F.lead(F.lit(True)).over(order).isNull())

    def current(corrected: bool) -> Column:
        return F.max(F.when(F.col("last") & (F.col("corrected") == corrected), F.struct(F.col("list").alias("properties"), "timestamp")))

    ready = {name: F.min(F.when(F.col("corrected") == of, F.col("since"))) for name, of in (("ready_now", False), ("ready_corrected", True))}
    found = rows.groupBy(*kind.key).agg(
        current(False).alias("now"), current(True).alias("after"), F.max(F.when(F.col("last"), F.col("ids"))).alias("stored"),
        F.coalesce(ready["ready_now"], ready["ready_corrected"]).alias("ready_now"), ready["ready_corrected"].alias("ready_corrected"), *more)
    change = F.when(F.col("after").isNull(), "remove").when(F.col("now") != F.col("after"), "restore")
    return found.withColumn("change", change).select("*", "after.*").drop("now", "after")


def _keys(delivered: DataFrame, kind, retracted: Column) -> DataFrame:
    """Delivered keys, and whether a retracted drop has them."""
    return delivered.select(*(F.col(raw).alias(c) for raw, c in zip(kind.raw_key, kind.key)), retracted.alias("touched")).groupBy(
        *kind.key).agg(F.max("touched").alias("touched"))


def _with_keys(rows: DataFrame, keys: DataFrame, kind) -> DataFrame:
    """Rows with what is known about their keys. Keys are hashed, so that the rows' texts needn't be sorted for this."""
    return rows.join(keys.hint("shuffle_hash"), list(kind.key), "left")


def node_states(delivered: DataFrame, stored: DataFrame, retracted: Column) -> DataFrame:
    """``_states`` of all nodes."""
    rows = _with_keys(_rows(delivered, stored, NODE, "nodeId"), _keys(delivered, NODE, retracted), NODE)
    return _states(rows, NODE, F.col(DROP), F.when(~retracted, F.col(DROP)))


def edge_states(delivered: DataFrame, stored: DataFrame, nodes: DataFrame, retracted: Column) -> DataFrame:
    """``_states`` of all edges, given those of the nodes, with the endpoints' stored ids ``idFrom`` and ``idTo``.

    An edge counts from the first drop after which both endpoints are there.
    """
    keys = _keys(delivered, EDGE, retracted)
    for side in ("From", "To"):
        ends = nodes.select(
            F.col("nodeLabel").alias(f"nodeLabel{side}"), F.col("nodeName").alias(f"nodeName{side}"), F.array_min("stored.nodeId").alias(f"id{side}"),
            F.col("ready_now").alias(f"now{side}"), F.col("ready_corrected").alias(f"corrected{side}"))
        keys = keys.join(ends, [f"nodeLabel{side}", f"nodeName{side}"])
    both = F.col("correctedFrom").isNotNull() & F.col("correctedTo").isNotNull()
    keys = keys.withColumns({"now": F.greatest("nowFrom", "nowTo"), "corrected": F.when(both, F.greatest("correctedFrom", "correctedTo"))})
    touched = F.col("touched") | ~F.col("now").eqNullSafe(F.col("corrected"))
    keys = keys.select(*EDGE_KEY, "idFrom", "idTo", touched.alias("touched"), F.col("now").alias("ends_now"), F.col("corrected").alias("ends_corrected"))
    now, corrected = (F.when(F.col(ends).isNotNull(), F.greatest(DROP, ends)) for ends in ("ends_now", "ends_corrected"))
    rows = _with_keys(_rows(delivered, stored, EDGE, "edgeId", "nodeIdFrom", "nodeIdTo"), keys, EDGE)
    return _states(rows, EDGE, now, F.when(~retracted, corrected), F.max("idFrom").alias("idFrom"), F.max("idTo").alias("idTo"))


def retract(spark: SparkSession, node_rows: DataFrame, edge_rows: DataFrame, stored_nodes: DataFrame, stored_edges: DataFrame,
            retracted: Column, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write the tables ``nodes`` and ``edges`` that all drops but the ``retracted`` make of the stored ones.

    Returns the nodes and the edges that differ from the graph with all drops. Stored entities
    keep their ids, others have one made from their key.
    """
    nodes = write_and_read(spark, node_states(node_rows, stored_nodes, retracted), f"{out_dir}/node_states")
    table = nodes.where("ready_corrected IS NOT NULL").withColumn("stored", F.explode_outer("stored"))
    node_id = F.coalesce("stored.nodeId", stable_id("n-", *map(F.col, NODE_KEY)))
    write_table(table.withColumn("nodeId", node_id).select(*STORED_NODE_COLS), f"{out_dir}/nodes")

    edges = write_and_read(spark, edge_states(edge_rows, stored_edges, nodes, retracted), f"{out_dir}/edge_states")
    table = edges.where("ready_corrected IS NOT NULL").withColumn("stored", F.explode_outer("stored"))
    ends = {f"nodeId{side}": F.coalesce(f"stored.nodeId{side}", f"id{side}", stable_id("n-", F.col(f"nodeLabel{side}"), F.col(f"nodeName{side}")))
            for side in ("From", "To")}
    edge_id = F.coalesce("stored.edgeId", stable_id("e-", *map(F.col, EDGE_KEY)))
    write_table(table.withColumns({"edgeId": edge_id, **ends}).select(*STORED_EDGE_COLS), f"{out_dir}/edges")
    return tuple(states.where("change IS NOT NULL").select(*kind.key, "change", "properties", "timestamp") for states, kind in ((nodes, NODE), (edges, EDGE)))
