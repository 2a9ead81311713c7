"""Nodes put together from updates that name only some of their properties.

Every property has versions of its own: of all updates that name it the latest counts, and one
that names it without a value deletes it. What is kept for each property, deletions included,
is the greatest version in one fixed order, so updates may come in any order and portions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphsync.functions.keys import stable_id
from graphsync.schema import NODE_KEY, PROPS, RESERVED, STORED_NODE_COLS

#: What decides between versions of a property, in this order: a delivered one counts before a
#: stored one of the same time, then the greater text, then the later entry of the same text.
_ORDER = ("timestamp", "delivered", "properties_text", "entry")


def as_updates(nodes: DataFrame, delivered: bool) -> DataFrame:
    """Stored nodes or valid delivered rows as updates of the properties that they name."""
    text = F.col("properties_text") if delivered else F.lit(None).cast("string")
    return nodes.select(*NODE_KEY, "properties", "timestamp", F.lit(delivered).alias("delivered"), text.alias("properties_text"))


def property_versions(updates: DataFrame) -> DataFrame:
    """The version that counts of every node's properties. Its value is null if it was deleted.

    Bookkeeping properties and entries without a name are left out.
    """
    entries = updates.select(*NODE_KEY, "timestamp", "delivered", "properties_text", F.posexplode("properties").alias("entry", "e"))
    named = entries.where(~F.col("e.name").isin(*RESERVED)).select(*NODE_KEY, "e.name", *_ORDER, "e.value")
    return newest(named)


def newest(versions: DataFrame) -> DataFrame:
    """One version for each property, out of the versions of several loads."""
    return versions.groupBy(*NODE_KEY, "name").agg(F.max(F.struct(*_ORDER, "value")).alias("v")).select(*NODE_KEY, "name", "v.*")


def merged_nodes(keys: DataFrame, versions: DataFrame, stored_nodes: DataFrame) -> DataFrame:
    """The node table: all ``keys`` (with their latest ``timestamp``), and what is left of their properties by name.

    Stored nodes keep their id; others have one made from their key.
    """
    left = versions.where("value IS NOT NULL").groupBy(*NODE_KEY).agg(F.sort_array(F.collect_list(F.struct("name", "value"))).alias("properties"))
    out = keys.join(left, list(NODE_KEY), "left").join(stored_nodes.select("nodeId", *NODE_KEY), list(NODE_KEY), "left")
    none = F.array().cast(PROPS)
    return out.withColumns({
        "nodeId": F.coalesce("nodeId", stable_id("n-", *map(F.col, NODE_KEY))), "properties": F.coalesce("properties", none)}).select(*STORED_NODE_COLS)
