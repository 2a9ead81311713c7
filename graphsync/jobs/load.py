"""Jobs that reconcile a whole delivery with the stored graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphsync.operators.batches import DEFAULT_BUCKETS, assign_batches
from graphsync.operators.changes import CREATE, SKIP, UPDATE, classify
from graphsync.plans import load as L
from graphsync.plans.accounting import drop_outcomes
from graphsync.plans.merge import MISSING_ENDPOINT, apply_node_changes, edge_changes, node_changes, resolve_endpoints
from graphsync.schema import EDGE, EDGE_KEY, NODE, NODE_KEY
from graphsync.sources import tables
from graphsync.sources.sinks import new_run_dir


def _inputs(spark: SparkSession, base_dir: str):
    return (
        tables.node_deliveries(spark, base_dir),
        tables.edge_deliveries(spark, base_dir),
        tables.graph_nodes(spark, base_dir),
        tables.graph_edges(spark, base_dir),
    )


def run_load(spark: SparkSession, base_dir: str, job: str = "load_graph") -> L.LoadResult:
    """Run a full load of ``base_dir`` into a fresh run folder and return its folders."""
    nodes, edges, gn, ge = _inputs(spark, base_dir)
    return L.load_graph(spark, nodes, edges, gn, ge, new_run_dir(spark, job))


def load_graph(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full load; one row per entity and outcome with the number of delivered rows."""
    return L.outcome_counts(run_load(spark, base_dir))


def upsert_nodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The node table after applying the delivered nodes (written as a new version)."""
    res = L.upsert_nodes_steps(
        spark, tables.node_deliveries(spark, base_dir), tables.graph_nodes(spark, base_dir),
        new_run_dir(spark, "upsert_nodes"),
    )
    return res.nodes


def upsert_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """The edge table after the node upsert and the edge upsert of the same delivery."""
    return run_load(spark, base_dir, "upsert_edges").edges


def node_change_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Created and updated node keys with properties before and after; the log is the
    create and update partitions of the change set written beside the new node table."""
    res = L.upsert_nodes_steps(
        spark, tables.node_deliveries(spark, base_dir), tables.graph_nodes(spark, base_dir),
        new_run_dir(spark, "node_change_log"),
    )
    log = res.node_changes.where(F.col("action").isin(CREATE, UPDATE))
    return log.select(
        *NODE_KEY, "action", F.when(F.col("action") == UPDATE, F.col("nodeId")).alias("nodeId"),
        "old_properties", "new_properties", "old_ts", "new_ts",
    )


def delivery_accounting(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per drop, entity and outcome, how many delivered rows ended so in a full load."""
    res = run_load(spark, base_dir, "delivery_accounting")
    nodes = drop_outcomes(res.node_rows, res.node_changes, NODE_KEY, "action", "node")
    edges = drop_outcomes(res.edge_rows, res.edge_changes, EDGE_KEY, "outcome", "edge")
    return nodes.unionByName(edges)


def quarantine_by_drop(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per drop, entity and reason, how many delivered rows a full load put in quarantine."""
    res = run_load(spark, base_dir, "quarantine_by_drop")
    nodes = res.node_rows.select("delivery_id", F.lit("node").alias("entity"), F.col("fate").alias("reason"))
    edges = res.edge_rows.select("delivery_id", F.lit("edge").alias("entity"), F.coalesce("endpoint_reason", "fate").alias("reason"))
    return nodes.unionByName(edges).where(F.col("reason") != L.VALID).groupBy("delivery_id", "entity", "reason").agg(F.count(F.lit(1)).alias("n"))


# Lazy plans over the same rules, without writes.

def _node_change_set(spark: SparkSession, base_dir: str):
    nd, gn = tables.node_deliveries(spark, base_dir), tables.graph_nodes(spark, base_dir)
    return nd, gn, node_changes(L.latest_nodes(nd), gn)


def _edge_change_set(spark: SparkSession, base_dir: str) -> DataFrame:
    nd, gn, nchanges = _node_change_set(spark, base_dir)
    node_table = apply_node_changes(gn, nchanges)
    lat = L.latest_edges(tables.edge_deliveries(spark, base_dir), nd)
    return edge_changes(lat, tables.graph_edges(spark, base_dir), node_table)


def edge_endpoint_resolution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Edge keys to create with both endpoint ids from the upserted node table, or
    status ``missing_endpoint``."""
    nd, gn, nchanges = _node_change_set(spark, base_dir)
    node_table = apply_node_changes(gn, nchanges)
    lat = L.latest_edges(tables.edge_deliveries(spark, base_dir), nd)
    creates = classify(lat, tables.graph_edges(spark, base_dir), EDGE).where(F.col("action") == CREATE)
    r = resolve_endpoints(creates.select(*EDGE_KEY), node_table)
    ok = F.col("nodeIdFrom").isNotNull() & F.col("nodeIdTo").isNotNull()
    return r.select(
        *EDGE_KEY, "nodeIdFrom", "nodeIdTo", F.when(ok, F.lit("ok")).otherwise(F.lit(MISSING_ENDPOINT)).alias("status")
    )


def node_changes_by_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per node label: creates, updates and skips among the latest delivered records."""
    _, _, ch = _node_change_set(spark, base_dir)
    a = F.col("action")
    return ch.groupBy("nodeLabel").agg(
        F.count_if(a == CREATE).alias("creates"),
        F.count_if(a == UPDATE).alias("updates"),
        F.count_if(a == SKIP).alias("skips"),
    )


def edge_changes_by_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per edge label: creates with both endpoints, refused creates, updates and skips."""
    o = F.col("outcome")
    return _edge_change_set(spark, base_dir).groupBy("edgeLabelTo").agg(
        F.count_if(o == CREATE).alias("creates"),
        F.count_if(o == MISSING_ENDPOINT).alias("refused"),
        F.count_if(o == UPDATE).alias("updates"),
        F.count_if(o == SKIP).alias("skips"),
    )


def load_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per entity kind: lookup hits and misses and the create, update and skip list sizes.

    Global aggregates always return one row, so a kind without records reports zeros.
    """
    nd, gn = tables.node_deliveries(spark, base_dir), tables.graph_nodes(spark, base_dir)
    nodes = classify(L.latest_nodes(nd), gn, NODE)
    edges = classify(
        L.latest_edges(tables.edge_deliveries(spark, base_dir), nd), tables.graph_edges(spark, base_dir), EDGE
    )

    def summary(df: DataFrame, op: str) -> DataFrame:
        a = F.col("action")
        return df.agg(
            F.count_if(a != CREATE).alias("successCount"),
            F.count_if(a == CREATE).alias("failureCount"),
            F.count_if(a == CREATE).alias("createListCount"),
            F.count_if(a == UPDATE).alias("updateListCount"),
            F.count_if(a == SKIP).alias("skipListCount"),
        ).select(F.lit(op).alias("opType"), "*")

    return summary(nodes, "node").unionByName(summary(edges, "edge"))


def late_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Updates whose delivered version is older than the stored one (a load rolls back)."""
    _, _, ch = _node_change_set(spark, base_dir)
    late = ch.where((F.col("action") == UPDATE) & (F.col("new_ts") < F.col("old_ts")))
    return late.select(
        "nodeId", *NODE_KEY, F.col("new_ts").alias("delivered_ts"), F.col("old_ts").alias("stored_ts"),
        (F.col("old_ts") - F.col("new_ts")).alias("behind_ms"),
    )


def assign_write_batches(spark: SparkSession, base_dir: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Node change set cut into batches of at most 1,000 records per task.

    Creates go to ``InsertNodes`` and updates to ``UpdateNodes``; skips are not sent. With k
    ``buckets``, side by side, each task uses at most ceil(n / 1000) + k batches. A bucket is
    sorted in one piece: allow one for every million records or so.
    """
    _, _, ch = _node_change_set(spark, base_dir)
    sent = ch.where(F.col("action").isin(CREATE, UPDATE)).select(
        *NODE_KEY, F.when(F.col("action") == CREATE, F.lit("InsertNodes")).otherwise(F.lit("UpdateNodes")).alias("task")
    )
    return assign_batches(sent, NODE_KEY, buckets=buckets).select(*NODE_KEY, "task", "batch")


def edge_change_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Created and updated edge keys of a full load with properties before and after.

    The log is the create and update partitions of the edge change set written beside the
    new edge table; refused creates are absent. ``edgeId`` is the stored id for updates
    and the new id for creates.
    """
    res = run_load(spark, base_dir, "edge_change_log")
    log = res.edge_changes.where(F.col("outcome").isin(CREATE, UPDATE))
    return log.select(
        *EDGE_KEY, F.col("outcome").alias("action"), "edgeId", "nodeIdFrom", "nodeIdTo", "old_properties",
        "new_properties", "old_ts", "new_ts",
    )


def node_property_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per updated node key and property name whose values changed: the stored and the
    delivered values (sorted), and whether the name was added, removed or changed.
    Bookkeeping names are left out, as in classification."""
    from graphsync.operators.profile import property_diff

    _, _, ch = _node_change_set(spark, base_dir)
    return property_diff(ch.where(F.col("action") == UPDATE), NODE_KEY)


def edge_property_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per updated edge key and property name whose values changed: the stored and the
    delivered values (sorted), and whether the name was added, removed or changed."""
    from graphsync.operators.profile import property_diff

    ch = _edge_change_set(spark, base_dir)
    return property_diff(ch.where(F.col("outcome") == UPDATE), EDGE_KEY)
