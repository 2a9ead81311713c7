"""Erasing nodes leaves no row that names them."""

from graphsync.operators import mutate

PAIRS = (("a", "b"), ("c", "d"))


def test_rows_that_name_a_key_go_and_are_counted_once(spark):
    keys = spark.createDataFrame([("n", "x"), ("n", "y"), ("n", "z")], "nodeLabel string, nodeName string")
    table = spark.createDataFrame(
        [("n", "x", "n", "x", 1), ("n", "x", "n", "y", 2), (None, "x", "n", "y", 3), ("n", None, None, "x", 4), ("n", "X", "n", "v", 5), (None, None, None, None, 6)],
        "a string, b string, c string, d string, id int")
    assert {r["id"] for r in mutate.without_named(table, PAIRS, keys).collect()} == {4, 5, 6}
    assert {r["nodeName"]: r["n"] for r in mutate.naming_counts(table, PAIRS, keys).collect()} == {"x": 2, "y": 2}
