"""Where every delivered row of a load went, per drop.

Row fates come from the load's ``*_rows`` step and key outcomes from its ``*_changes``
step. Of the valid rows of a key, one row carrying the winning version takes the key's
outcome; the rest are ``superseded``. When the winning version arrived in several drops, the
latest drop (highest ``delivery_id``) holds the winning row. The change set names that drop, so
rows are only counted per drop and never brought together by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphsync.plans.load import VALID


def drop_outcomes(rows: DataFrame, changes: DataFrame, key, outcome_col: str, entity: str) -> DataFrame:
    """(delivery_id, entity, outcome, n) for one entity kind of a load."""
    fates = rows.groupBy("delivery_id", F.col("fate").alias("outcome")).agg(F.count(F.lit(1)).alias("n"))
    bad = fates.where(F.col("outcome") != VALID)
    won = changes.groupBy(F.col("last_drop").alias("delivery_id"), F.col(outcome_col).alias("outcome")).agg(F.count(F.lit(1)).alias("n"))
    lost = fates.where(F.col("outcome") == VALID).unionByName(won.withColumn("n", -F.col("n")))
    sup = lost.groupBy("delivery_id").agg(F.sum("n").alias("n")).select("delivery_id", F.lit("superseded").alias("outcome"), "n")
    out = bad.unionByName(won).unionByName(sup)
    return out.where(F.col("n") > 0).select(
        "delivery_id", F.lit(entity).alias("entity"), "outcome", F.col("n").cast("bigint").alias("n")
    )
