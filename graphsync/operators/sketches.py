"""Cheap estimates over very large deliveries.

``approx_count_distinct`` (HyperLogLog++) and ``percentile_approx`` (Greenwald-Khanna)
are mergeable aggregates: each task builds a small sketch, only sketches are shuffled.
Heavy endpoints are counted exactly with a grouped count, which partially aggregates on
the map side, so even the hub's rows collapse to one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphsync.operators.deliveries import lag_ms

# Relative standard deviation of the distinct-count sketch: a 1% target keeps estimates
# well inside a 5% error bound.
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error about 1 / accuracy of the row count.
QUANTILE_ACCURACY = 10_000


def distinct_names_per_label(node_rows: DataFrame) -> DataFrame:
    return node_rows.where(F.col("nodelabel").isNotNull()).groupBy("nodelabel").agg(
        F.approx_count_distinct("nodename", rsd=DISTINCT_RSD).cast("double").alias("est_names")
    )


def heavy_targets(edge_rows: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Target keys holding at least ``min_share`` of all edge rows.

    The total is one number computed first; the per-key counts are filtered against it.
    """
    total = edge_rows.count()
    per = (
        edge_rows.where(F.col("nodelabelto").isNotNull() & F.col("nodenameto").isNotNull())
        .groupBy("nodelabelto", "nodenameto").agg(F.count(F.lit(1)).alias("c"))
    )
    return per.where(F.col("c") >= F.lit(total * min_share)).select(
        "nodelabelto", "nodenameto", F.col("c").cast("double").alias("est_rows"),
        (F.col("c") / F.lit(max(total, 1))).cast("double").alias("share"),
    )


def lag_quantiles(node_rows: DataFrame, edge_rows: DataFrame) -> DataFrame:
    parts = []
    for entity, df in (("node", node_rows), ("edge", edge_rows)):
        lags = df.where(F.col("timestamp").isNotNull()).select(lag_ms(df).alias("lag"))
        q = F.percentile_approx("lag", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
        parts.append(lags.agg(F.count(F.lit(1)).alias("rows"), q.alias("q")).select(
            F.lit(entity).alias("entity"), F.col("rows").cast("bigint"),
            F.col("q")[0].cast("double").alias("p50_ms"), F.col("q")[1].cast("double").alias("p90_ms"),
            F.col("q")[2].cast("double").alias("p99_ms"),
        ))
    return parts[0].unionByName(parts[1])
