"""A key holding half of all rows: the latest version is right and is pre-aggregated on the
map side, so the key's raw rows never meet in one task."""

import random

from pyspark.sql import functions as F

from graphsync.operators.records import latest, validate


def test_hot_key_latest_version(spark):
    rnd = random.Random(11)
    rows = []
    for i in range(20000):
        name = "hub" if i % 2 == 0 else f"k{i % 97}"
        ts = rnd.randint(1, 50)
        text = f'[{{"name":"v","value":"{rnd.randint(0, 9)}"}}]'
        rows.append(("merchant", name, text, ts))
    df = spark.createDataFrame(rows, "nodelabel string, nodename string, properties string, timestamp bigint").repartition(16)
    got = {r["nodeName"]: (r["timestamp"], r["properties_text"], r["versions"])
           for r in latest(validate(df, "node"), "node", valid=F.col("reason").isNull()).collect()}
    want = {}
    for _, name, text, ts in rows:
        best = want.get(name)
        cand = (ts, text)
        n = (best[2] if best else 0) + 1
        want[name] = (max(best[:2], cand) if best else cand) + (n,)
    assert got == want
    plan = latest(validate(df, "node"), "node", valid=F.col("reason").isNull())._jdf.queryExecution().executedPlan().toString()
    assert "partial_max" in plan and "partial_count" in plan
