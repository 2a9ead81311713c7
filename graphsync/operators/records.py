"""Decoding, validation and latest-version reduction of delivered rows.

``validate`` adds a ``reason`` column (null for loadable rows) with the first reason that
applies: ``null_key``, ``null_properties``, ``bad_properties``, ``bad_timestamp``. It also
renames the key to camelCase, keeps the raw property text as ``properties_text`` and the
decoded list as ``properties``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from graphsync.functions import properties as P
from graphsync.functions.keys import any_null_part
from graphsync.schema import kind_of



def validate(raw: DataFrame, kind, keep_parsed: bool = False) -> DataFrame:
    """Delivered rows with ``reason`` and decoded ``properties``; keeps every other column.

    Output columns: camelCase key, ``properties`` (decoded, null when not valid),
    ``properties_text`` (raw), ``timestamp``, ``reason`` and any extra raw columns
    (``delivery_id``, ``ingested_at``) unchanged. The JSON is parsed once per row in a
    first projection and both the checks and the decoding read that result;
    ``keep_parsed`` also returns it as ``_parsed`` (variant name and value per entry). Without
    it, lists of plain names and strings, which are most, are read as such.
    """
    k = kind_of(kind)
    extras = [c for c in raw.columns if c not in k.raw_cols]
    simple = F.lit(False) if keep_parsed else P.is_simple(F.col("properties"))
    parsed = raw.select(
        *[F.col(r).alias(c) for r, c in zip(k.raw_key, k.key)],
        F.col("properties").alias("properties_text"),
        F.col("timestamp").cast("bigint").alias("timestamp"),
        *extras,
        simple.alias("_simple"),
        F.when(F.col("properties").isNotNull() & ~simple, P.parse_variant_list(P.trim_json(F.col("properties")))).alias("_parsed"),
    )
    text, pv, simple = F.col("properties_text"), F.col("_parsed"), F.col("_simple")
    reason = (
        F.when(any_null_part(k.key), F.lit("null_key"))
        .when(text.isNull(), F.lit("null_properties"))
        .when(~simple & ~P.properties_are_valid(text, pv), F.lit("bad_properties"))
        .when(F.col("timestamp").isNull(), F.lit("bad_timestamp"))
    )
    checked = parsed.withColumn("reason", reason)
    return checked.select(
        *k.key,
        F.when(F.col("reason").isNull(), F.when(simple, P.decoded_simple(text)).otherwise(P.decoded_properties(text, pv))).alias("properties"),
        "properties_text",
        "timestamp",
        "reason",
        *extras,
        *(["_parsed"] if keep_parsed else []),
    )


def keep_where(df: DataFrame, cond) -> DataFrame:
    """Rows of ``df`` where ``cond`` holds, evaluated once per row.

    A plain ``where`` on a column derived from the parsed JSON would be pushed below the
    projection that parses it, and Catalyst would inline and so repeat the parse (and run
    it before any repartitioning). Exploding a zero- or one-element array selects the
    same rows without a Filter operator, so the parse stays in one projection.
    """
    row = F.struct(*[F.col(c) for c in df.columns])
    none = F.array().cast(T.ArrayType(T.StructType(list(df.schema.fields))))
    kept = df.select(F.explode(F.when(cond, F.array(row)).otherwise(none)).alias("_r"))
    return kept.select("_r.*")


def decode(raw: DataFrame, kind) -> DataFrame:
    """Loadable rows as typed records: camelCase key, decoded properties, timestamp."""
    k = kind_of(kind)
    v = validate(raw, k)
    return keep_where(v, F.col("reason").isNull()).select(*k.key, "properties", "timestamp")


def rejects(raw: DataFrame, kind) -> DataFrame:
    """Rows that cannot be loaded, with their raw columns, ``delivery_id`` and ``reason``."""
    k = kind_of(kind)
    v = keep_where(validate(raw, k), F.col("reason").isNotNull())
    return v.select(
        *[F.col(c).alias(r) for r, c in zip(k.raw_key, k.key)],
        F.col("properties_text").alias("properties"),
        "timestamp",
        "delivery_id",
        "reason",
    )


def latest(rows: DataFrame, kind, extra_group=(), valid=None) -> DataFrame:
    """One row per key (and ``extra_group`` columns): the winning version and the count.

    Uses a grouped ``max`` over ``(timestamp, properties_text)`` rather than a window, so that
    map-side partial aggregation collapses a hot key before the shuffle. Only the text is
    shuffled; the winners' properties are decoded from it afterwards. Exact duplicates tie on
    every field and are interchangeable. Rows with a ``delivery_id`` that isn't grouped by also
    give ``last_drop``, the last drop that brought the winning version. With ``valid`` (a
    condition), only rows meeting it compete.
    """
    k = kind_of(kind)
    group = list(extra_group) + list(k.key)
    cond = valid if valid is not None else F.lit(True)
    drop = [c for c in ("delivery_id",) if c in rows.columns and c not in group]
    agg = rows.groupBy(*group).agg(
        F.max(F.when(cond, F.struct("timestamp", "properties_text", *drop))).alias("w"),
        F.count_if(cond).alias("versions"),
    )
    if valid is not None:
        agg = agg.where(F.col("versions") > 0)
    return agg.select(
        *group,
        P.decoded(F.col("w.properties_text")).alias("properties"),
        F.col("w.timestamp").alias("timestamp"),
        F.col("w.properties_text").alias("properties_text"),
        "versions",
        (F.col("versions") - 1).alias("superseded"),
        *[F.col(f"w.{c}").alias("last_drop") for c in drop],
    )
