"""The small hand-written graph: stored and delivered rows covering each edge case.

All names and values are made up for the tests.
"""

from __future__ import annotations

from graphsync.schema import STORED_EDGE_SCHEMA, STORED_NODE_SCHEMA

NODE_DELIVERY_DDL = "nodelabel string, nodename string, properties string, timestamp bigint, delivery_id bigint, ingested_at timestamp"
EDGE_DELIVERY_DDL = ("nodelabelfrom string, nodenamefrom string, nodelabelto string, nodenameto string, "
                     "edgelabelto string, properties string, timestamp bigint, delivery_id bigint, ingested_at timestamp")


def _p(*pairs):
    return [{"name": n, "value": v} for n, v in pairs]


STORED_NODES = [
    ("id-ann", "person", "ann", _p(("city", "Oslo"), ("source", "bulk"), ("age", "30")), 50),
    ("id-bob", "person", "bob", _p(("age", "40")), 50),
    ("id-dee", "person", "dee", _p(("age", "25")), 50),
    ("id-eve", "person", "eve", _p(("age", "50")), 50),
    ("id-fay", "person", "fay", _p(("source", "bulk"), ("nodeId", "x"), ("age", "33")), 50),
    ("id-gus", "person", "gus", _p(("source", "crm")), 50),
    ("id-lee", "person", "lee", _p(("tag", "a"), ("tag", "b")), 50),
    ("id-max", "person", "max", _p(("age", "7")), 50),
    ("id-oz", "person", "oz", _p(("age", "9"), ("city", "Rome")), 50),
    ("id-zed", "person", "zed", [], 50),
]

# (label, name, properties text, timestamp, expected outcome)
DELIVERED_NODES = [
    ("person", "ann", '[{"name":"age","value":"30"},{"name":"city","value":"Oslo"}]', 100, "skip"),
    ("person", "bob", '[{"name":"age","value":"41"}]', 100, "update"),
    ("person", "cy", "[]", 100, "create"),
    ("company", "ann", "[]", 100, "create"),
    ("person", "dee", '[{"name":"age","value":"25"}]', 999, "skip"),
    ("person", "eve", '[{"name":"age","value":"51"}]', 10, "update"),
    ("person", "fay", '[{"name":"age","value":"33"}]', 100, "skip"),
    ("person", "gus", '[{"name":"source","value":"crm"}]', 100, "skip"),
    ("person", "lee", '[{"name":"tag","value":"b"},{"name":"tag","value":"a"}]', 100, "skip"),
    ("person", "max", '[{"name":"age","value":7}]', 100, "skip"),
    ("person", "oz", '[{"name":"age","value":"9"}]', 100, "update"),
    ("person", "kim", '[{"name":"age","value":"1"}]', 100, "superseded"),
    ("person", "kim", '[{"name":"age","value":"2"}]', 200, "create"),
    ("person", "hal", None, 100, "null_properties"),
    ("person", "ivy", '[{"name":', 100, "bad_properties"),
    ("person", "ned", '{"k":76}', 100, "bad_properties"),
    ("person", "jo", "[]", None, "bad_timestamp"),
    ("person", None, "[]", 100, "null_key"),
]

STORED_EDGES = [
    ("e-1", "person", "ann", "person", "bob", "knows", _p(("edgeLabel", "knows"), ("w", "1")), 50, "id-ann", "id-bob"),
    ("e-2", "person", "ann", "person", "dee", "knows", _p(("w", "1")), 50, "id-ann", "id-dee"),
    ("e-3", "person", "zed", "person", "bob", "knows", [], 50, "id-zed", "id-bob"),
]

# (from label, from name, to label, to name, edge label, properties text, timestamp, outcome)
DELIVERED_EDGES = [
    ("person", "ann", "person", "bob", "knows", '[{"name":"w","value":"1"}]', 100, "skip"),
    ("person", "ann", "person", "dee", "knows", '[{"name":"w","value":"2"}]', 100, "update"),
    ("person", "bob", "person", "ann", "knows", "[]", 100, "create"),
    ("person", "ann", "person", "bob", "likes", "[]", 100, "create"),
    ("person", "ann", "person", "ann", "knows", "[]", 100, "create"),
    ("person", "ann", "person", "kim", "knows", "[]", 100, "create"),
    ("person", "ann", "person", "hal", "knows", "[]", 100, "missing_endpoint"),
    ("person", "ann", "robot", "r2", "owns", "[]", 100, "dangling"),
    ("person", "ann", "person", "nobody", "knows", "[]", 100, "dangling"),
    ("company", "bob", "person", "ann", "employs", "[]", 100, "dangling"),
    ("person", "ann", "person", "zed", "knows", "[]", 100, "dangling"),
    ("person", "ann", "person", "cy", "knows", None, 100, "null_properties"),
]


def frames(spark):
    import datetime as dt

    t = dt.datetime(2026, 10, 2, 1, 0, 0)
    gn = spark.createDataFrame(STORED_NODES, STORED_NODE_SCHEMA)
    ge = spark.createDataFrame(STORED_EDGES, STORED_EDGE_SCHEMA)
    nd = spark.createDataFrame([(*r[:4], 2026100200, t) for r in DELIVERED_NODES], NODE_DELIVERY_DDL)
    ed = spark.createDataFrame([(*r[:7], 2026100200, t) for r in DELIVERED_EDGES], EDGE_DELIVERY_DDL)
    return nd, ed, gn, ge


def expected_counts(rows, index):
    out = {}
    for r in rows:
        out[r[index]] = out.get(r[index], 0) + 1
    return out

