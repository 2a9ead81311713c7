"""Column names, types and constants shared by every module."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Property list: ordered (name, value) entries; names may repeat.
PROPS = T.ArrayType(
    T.StructType([T.StructField("name", T.StringType()), T.StructField("value", T.StringType())])
)

# Store bookkeeping property names; they never count as a change.
RESERVED = ("source", "nodeId", "edgeId", "nodeFromId", "nodeToId", "edgeLabel", "last_updated_timestamp")

# Record keys (camelCase, as stored) and their delivered (lower case) columns.
NODE_KEY = ("nodeLabel", "nodeName")
EDGE_KEY = ("nodeLabelFrom", "nodeNameFrom", "nodeLabelTo", "nodeNameTo", "edgeLabelTo")
RAW_NODE_KEY = ("nodelabel", "nodename")
RAW_EDGE_KEY = ("nodelabelfrom", "nodenamefrom", "nodelabelto", "nodenameto", "edgelabelto")

RAW_NODE_COLS = RAW_NODE_KEY + ("properties", "timestamp")
RAW_EDGE_COLS = RAW_EDGE_KEY + ("properties", "timestamp")

STORED_NODE_COLS = ("nodeId", "nodeLabel", "nodeName", "properties", "timestamp")
STORED_EDGE_COLS = (
    "edgeId", "nodeLabelFrom", "nodeNameFrom", "nodeLabelTo", "nodeNameTo", "edgeLabelTo",
    "properties", "timestamp", "nodeIdFrom", "nodeIdTo",
)

STORED_NODE_SCHEMA = T.StructType([
    T.StructField("nodeId", T.StringType()),
    T.StructField("nodeLabel", T.StringType()),
    T.StructField("nodeName", T.StringType()),
    T.StructField("properties", PROPS),
    T.StructField("timestamp", T.LongType()),
])
STORED_EDGE_SCHEMA = T.StructType(
    [T.StructField("edgeId", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in EDGE_KEY]
    + [
        T.StructField("properties", PROPS),
        T.StructField("timestamp", T.LongType()),
        T.StructField("nodeIdFrom", T.StringType()),
        T.StructField("nodeIdTo", T.StringType()),
    ]
)

# Upper bound of records per write request.
BATCH_SIZE = 1000


class Kind:
    """Entity kind: which key, raw columns and id column apply."""

    def __init__(self, name: str, key: tuple, raw_key: tuple, id_col: str, stored_cols: tuple, stored_schema):
        self.name = name
        self.key = key
        self.raw_key = raw_key
        self.id_col = id_col
        self.stored_cols = stored_cols
        self.stored_schema = stored_schema

    @property
    def raw_cols(self) -> tuple:
        return self.raw_key + ("properties", "timestamp")

    def __repr__(self) -> str:
        return f"Kind({self.name})"


NODE = Kind("node", NODE_KEY, RAW_NODE_KEY, "nodeId", STORED_NODE_COLS, STORED_NODE_SCHEMA)
EDGE = Kind("edge", EDGE_KEY, RAW_EDGE_KEY, "edgeId", STORED_EDGE_COLS, STORED_EDGE_SCHEMA)


def kind_of(kind) -> Kind:
    if isinstance(kind, Kind):
        return kind
    return {"node": NODE, "edge": EDGE}[kind]


class MissingColumns(ValueError):
    """Raised when an input lacks columns a job needs; raised before any write."""


def require_columns(df: DataFrame, columns, what: str) -> None:
    """Fail fast, before any write, when ``df`` lacks one of ``columns`` (exact names)."""
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise MissingColumns(f"{what} lacks required columns {missing}; has {sorted(present)}")
