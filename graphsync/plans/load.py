"""Full graph load: reconcile one delivery of node and edge rows with the stored graph.

Steps, each written once to its own folder under ``out_dir`` (a rerun after a stop
reuses committed steps and recomputes the rest, with the same result because ids are
derived from keys):

1. ``node_rows``: every delivered node row with its ``fate`` (``valid`` or a reject
   reason), partitioned by fate. The reject partitions are the node quarantine.
2. ``node_changes``: one row per latest valid key with its action, partitioned by action.
   The create and update partitions are the node change log.
3. ``nodes``: the new node table.
4. ``edge_rows``: every delivered edge row with its fate (``dangling`` first, then the
   reject reasons), partitioned by fate: the edge quarantine.
5. ``edge_changes``: latest passing valid edge keys with action and outcome; creates
   lacking an endpoint in the new node table get outcome ``missing_endpoint``.
6. ``edges``: the new edge table.

The input tables are only read; nothing is overwritten. The node table is written before
the edge table, whose creates resolve endpoint ids against it.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphsync.operators.endpoints import with_endpoint_reason
from graphsync.operators.records import latest, validate
from graphsync.plans.merge import apply_edge_changes, apply_node_changes, edge_changes, node_changes
from graphsync.schema import (
    EDGE,
    NODE,
    RAW_EDGE_COLS,
    RAW_NODE_COLS,
    STORED_EDGE_COLS,
    STORED_NODE_COLS,
    require_columns,
)
from graphsync.sources.sinks import write_step

VALID = "valid"
DANGLING = "dangling"


def node_row_fates(node_rows: DataFrame) -> DataFrame:
    """Delivered node rows, validated, with ``fate`` = reason or ``valid``.

    Properties stay text here; only the winning versions are decoded.
    """
    v = validate(node_rows, NODE).drop("properties")
    return v.withColumn("fate", F.coalesce(F.col("reason"), F.lit(VALID))).drop("reason")


def edge_row_fates(edge_rows: DataFrame, node_rows: DataFrame) -> DataFrame:
    """Delivered edge rows with ``fate``: ``dangling`` (with ``endpoint_reason``), a reject
    reason, or ``valid``. Only rows that pass the endpoint check are validated."""
    e = with_endpoint_reason(edge_rows, node_rows.select("nodelabel", "nodename"))
    v = validate(e, EDGE).drop("properties")
    fate = F.when(F.col("endpoint_reason").isNotNull(), F.lit(DANGLING)).otherwise(
        F.coalesce(F.col("reason"), F.lit(VALID))
    )
    return v.withColumn("fate", fate).drop("reason")


def latest_nodes(node_rows: DataFrame) -> DataFrame:
    return latest(node_row_fates(node_rows), NODE, valid=F.col("fate") == VALID)


def latest_edges(edge_rows: DataFrame, node_rows: DataFrame) -> DataFrame:
    return latest(edge_row_fates(edge_rows, node_rows), EDGE, valid=F.col("fate") == VALID)


def check_inputs(node_rows, edge_rows, stored_nodes, stored_edges) -> None:
    """Required columns of all four inputs, checked before any write."""
    require_columns(node_rows, RAW_NODE_COLS, "node deliveries")
    require_columns(edge_rows, RAW_EDGE_COLS, "edge deliveries")
    require_columns(stored_nodes, STORED_NODE_COLS, "stored nodes")
    require_columns(stored_edges, STORED_EDGE_COLS, "stored edges")


@dataclass
class LoadResult:
    """Committed steps of one load: folder paths and the tables read back from them."""

    paths: dict = field(default_factory=dict)
    tables: dict = field(default_factory=dict)

    def _table(self, name: str) -> DataFrame:
        if name not in self.tables:
            raise AttributeError(f"step {name} has not run")
        return self.tables[name]

    @property
    def node_rows(self) -> DataFrame:
        """Every delivered node row with its ``fate``; the reject fates are the quarantine."""
        return self._table("node_rows")

    @property
    def node_changes(self) -> DataFrame:
        return self._table("node_changes")

    @property
    def nodes(self) -> DataFrame:
        return self._table("nodes")

    @property
    def edge_rows(self) -> DataFrame:
        """Every delivered edge row with its ``fate`` (``dangling`` first, then rejects)."""
        return self._table("edge_rows")

    @property
    def edge_changes(self) -> DataFrame:
        return self._table("edge_changes")

    @property
    def edges(self) -> DataFrame:
        return self._table("edges")

    def add(self, name: str, committed) -> DataFrame:
        self.paths[name], self.tables[name] = committed
        return self.tables[name]


def upsert_nodes_steps(spark: SparkSession, node_rows: DataFrame, stored_nodes: DataFrame, out_dir: str,
                       res: LoadResult | None = None) -> LoadResult:
    """Steps 1-3: node quarantine, node change set and new node table."""
    require_columns(node_rows, RAW_NODE_COLS, "node deliveries")
    require_columns(stored_nodes, STORED_NODE_COLS, "stored nodes")
    res = res or LoadResult()
    rows = res.add("node_rows", write_step(spark, lambda: node_row_fates(node_rows), f"{out_dir}/node_rows", ["fate"]))
    changes = res.add("node_changes", write_step(
        spark,
        lambda: node_changes(latest(rows.where(F.col("fate") == VALID), NODE), stored_nodes),
        f"{out_dir}/node_changes",
        ["action"],
    ))
    res.add("nodes", write_step(
        spark, lambda: apply_node_changes(stored_nodes, changes).select(*STORED_NODE_COLS), f"{out_dir}/nodes"
    ))
    return res


def upsert_edges_steps(spark: SparkSession, edge_rows: DataFrame, node_rows: DataFrame, stored_edges: DataFrame,
                       node_table: DataFrame, out_dir: str, res: LoadResult | None = None) -> LoadResult:
    """Steps 4-6, after the node table is written: edge quarantine, change set, table."""
    require_columns(edge_rows, RAW_EDGE_COLS, "edge deliveries")
    require_columns(stored_edges, STORED_EDGE_COLS, "stored edges")
    res = res or LoadResult()
    rows = res.add("edge_rows", write_step(
        spark, lambda: edge_row_fates(edge_rows, node_rows), f"{out_dir}/edge_rows", ["fate"]
    ))
    changes = res.add("edge_changes", write_step(
        spark,
        lambda: edge_changes(latest(rows.where(F.col("fate") == VALID), EDGE), stored_edges, node_table),
        f"{out_dir}/edge_changes",
        ["outcome"],
    ))
    res.add("edges", write_step(
        spark, lambda: apply_edge_changes(stored_edges, changes).select(*STORED_EDGE_COLS), f"{out_dir}/edges"
    ))
    return res


def load_graph(
    spark: SparkSession,
    node_rows: DataFrame,
    edge_rows: DataFrame,
    stored_nodes: DataFrame,
    stored_edges: DataFrame,
    out_dir: str,
) -> LoadResult:
    """Run all six steps; nodes are written before edges. Returns the committed steps."""
    check_inputs(node_rows, edge_rows, stored_nodes, stored_edges)
    res = upsert_nodes_steps(spark, node_rows, stored_nodes, out_dir)
    return upsert_edges_steps(spark, edge_rows, node_rows, stored_edges, res.nodes, out_dir, res)


def outcome_counts(res: LoadResult) -> DataFrame:
    """Per entity and outcome, the number of delivered rows that ended so.

    Read from the committed steps: rejected and dangling rows by fate, superseded rows as
    versions beyond the first, and one row per latest key by its action or outcome.
    """
    parts = []
    for entity, rows, changes, col in (
        ("node", res.node_rows, res.node_changes, "action"),
        ("edge", res.edge_rows, res.edge_changes, "outcome"),
    ):
        parts.append(
            rows.where(F.col("fate") != VALID).groupBy(F.col("fate").alias("outcome")).agg(F.count(F.lit(1)).alias("n"))
            .select(F.lit(entity).alias("entity"), "outcome", "n")
        )
        parts.append(
            changes.groupBy(F.col(col).alias("outcome")).agg(F.count(F.lit(1)).alias("n"))
            .select(F.lit(entity).alias("entity"), "outcome", "n")
        )
        parts.append(
            changes.agg(F.sum(F.col("versions") - 1).alias("n"))
            .select(F.lit(entity).alias("entity"), F.lit("superseded").alias("outcome"), F.col("n").cast("bigint"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("n") > 0).select("entity", "outcome", F.col("n").cast("bigint").alias("n"))
