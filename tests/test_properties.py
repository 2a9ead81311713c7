"""Strict property decoding and canonical comparison."""

import pytest
from pyspark.sql import functions as F

from graphsync.functions import properties as P
from graphsync.operators.records import validate

CASES = [
    ('[{"name":"a","value":"x"}]', True, [("a", "x")]),
    ('[{"name":"a","value":7}]', True, [("a", "7")]),
    ('[{"name":"a","value":true}]', True, [("a", "true")]),
    ('[{"name":"a"}]', True, [("a", None)]),
    ('[{"name":"a","value":null,"extra":1}]', True, [("a", None)]),
    ("[]", True, []),
    (" \t[]\n", True, []),
    ('[{"name":"a","value":"x"},{"name":"a","value":"x"}]', True, [("a", "x"), ("a", "x")]),
    ('[{"name":"a]","value":"[[x"}]', True, [("a]", "[[x")]),
    ('[{"name":"q","value":"say \\"hi\\"]"}]', True, [("q", 'say "hi"]')]),
    ('[{"name":5,"value":"x"}]', False, None),
    ('[{"name":null}]', False, None),
    ('[{"value":"orphan"}]', False, None),
    ("[{'name':'a'}]", False, None),
    ('{"k":76}', False, None),
    ('[{"name":"a"}] x', False, None),
    ('[{"name":"a"}]]', False, None),
    ("[][]", False, None),
    ("[", False, None),
    ("[1,2]", False, None),
    ('[{"name":"a","value":NaN}]', False, None),
    ('[{"name":"a","value":"x"},"s"]', False, None),
]


@pytest.mark.parametrize("text,ok,decoded", CASES)
def test_strict_decoding(spark, text, ok, decoded):
    df = spark.createDataFrame([("l", "n", text, 1)], "nodelabel string, nodename string, properties string, timestamp bigint")
    r = validate(df, "node").first()
    assert (r["reason"] is None) == ok
    if ok:
        assert [tuple(e) for e in r["properties"]] == decoded


def test_long_values_do_not_exhaust_the_matcher(spark):
    text = '[{"name":"note","value":"' + ("lorem ipsum \\\" " * 4000) + '"}]'
    df = spark.createDataFrame([("l", "n", text, 1)], "nodelabel string, nodename string, properties string, timestamp bigint")
    assert validate(df, "node").first()["reason"] is None


def test_canonical_ignores_order_and_bookkeeping(spark):
    df = spark.createDataFrame(
        [([("b", "1"), ("a", None), ("source", "x")], [("a", None), ("b", "1")], [("a", "1")])],
        "x array<struct<name:string,value:string>>, y array<struct<name:string,value:string>>, z array<struct<name:string,value:string>>",
    )
    r = df.select(P.same_properties(F.col("x"), F.col("y")).alias("xy"), P.same_properties(F.col("x"), F.col("z")).alias("xz"),
                  P.canonical(F.col("x")).alias("c")).first()
    assert r["xy"] and not r["xz"]
    assert [tuple(e) for e in r["c"]] == [("a", None), ("b", "1")]


def test_strip_is_idempotent_and_keeps_order(spark):
    df = spark.createDataFrame([([("z", "1"), ("nodeId", "x"), ("a", None), ("source", "s"), ("source", "t")],)],
                               "p array<struct<name:string,value:string>>")
    once = df.select(P.strip_reserved(F.col("p")).alias("p"))
    twice = once.select(P.strip_reserved(F.col("p")).alias("p"))
    assert [tuple(e) for e in once.first()["p"]] == [("z", "1"), ("a", None)]
    assert once.collect() == twice.collect()


def test_values_keep_their_exact_text(spark):
    texts = ['1.50', '1e3', '-0', '100.0', '1' * 41, 'true', 'null', '"1.50"', '{"a":1,"a":2}', '"x\\":5,\\"y\\": 6"']
    rows = [(i, f'[{{"name":"n: 7","value": {t}}}]') for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "i int, text string").withColumn("p", P.parse_variant_list(F.col("text")))
    got = [r["v"] for r in df.orderBy("i").select(P.decoded_properties(F.col("text"), F.col("p"))[0]["value"].alias("v")).collect()]
    assert got == ['1.50', '1e3', '-0', '100.0', '1' * 41, 'true', None, '1.50', '{"a":1,"a":2}', 'x":5,"y": 6']
