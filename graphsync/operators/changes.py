"""Lookups and classification against the stored graph.

Classification compares canonical properties (bookkeeping names removed, sorted by name
then value). Timestamps play no part: an older record can update, a newer one with the
same content skips. All joins are equi-joins on the exact key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphsync.functions.keys import no_null_part
from graphsync.functions.properties import same_properties
from graphsync.schema import kind_of

CREATE, UPDATE, SKIP = "create", "update", "skip"


def _stored_side(stored: DataFrame, k, prefix: str = "stored_") -> DataFrame:
    cols = [c for c in k.stored_cols if c not in k.key]
    return stored.select(*k.key, *[F.col(c).alias(prefix + c) for c in cols], F.lit(True).alias("_found"))


def classify(records: DataFrame, stored: DataFrame, kind) -> DataFrame:
    """Records (one per key) with ``action`` and the stored columns prefixed ``stored_``.

    ``create`` when the key is not stored, ``update`` when it is and the canonical
    properties differ, else ``skip``.
    """
    k = kind_of(kind)
    j = records.join(_stored_side(stored, k), list(k.key), "left")
    action = (
        F.when(F.col("_found").isNull(), F.lit(CREATE))
        .when(~same_properties(F.col("properties"), F.col("stored_properties")), F.lit(UPDATE))
        .otherwise(F.lit(SKIP))
    )
    return j.withColumn("action", action).drop("_found")


def lookup(keys: DataFrame, stored: DataFrame, kind) -> DataFrame:
    """Distinct keys (no null part) with ``found`` and the stored columns, null on a miss."""
    k = kind_of(kind)
    distinct_keys = keys.select(*k.key).where(no_null_part(k.key)).distinct()
    cols = [c for c in k.stored_cols if c not in k.key]
    s = stored.select(*k.key, *cols, F.lit(True).alias("_found"))
    j = distinct_keys.join(s, list(k.key), "left")
    return j.select(*k.key, F.coalesce(F.col("_found"), F.lit(False)).alias("found"), *cols)


def get_one(spark: SparkSession, stored: DataFrame, kind, key_values) -> DataFrame:
    """Exactly one row for one key: ``status``, ``statusMessage`` and the stored row.

    The key becomes a literal filter on ``stored`` (pushed to the Parquet scan); a one-row
    parameter relation is left-joined to it so that a miss still yields one row.
    """
    k = kind_of(kind)
    cond = F.lit(True)
    for c, v in zip(k.key, key_values):
        cond = cond & (F.col(c) == F.lit(v))
    hit = stored.where(cond).withColumn("_found", F.lit(True))
    params = spark.range(1).select(*[F.lit(v).cast("string").alias(c) for c, v in zip(k.key, key_values)])
    j = params.join(hit, list(k.key), "left")
    found = F.col("_found").isNotNull()
    return j.select(
        F.when(found, F.lit("SUCCESS")).otherwise(F.lit("FAILURE")).alias("status"),
        F.when(found, F.lit(None).cast("string")).otherwise(F.lit("not_found")).alias("statusMessage"),
        *[F.col(c) for c in k.stored_cols],
    )
