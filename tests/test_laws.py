"""Laws of a full load on the shared test tables: every row is accounted for, keys and ids stay
unique, created edges have endpoints, partitioning does not matter, a reload only skips."""

from pyspark.sql import functions as F

from graphsync.plans import load as L
from graphsync.plans.accounting import drop_outcomes
from graphsync.schema import EDGE_KEY, NODE_KEY
from graphsync.sources import tables


def _inputs(spark, base):
    return (tables.node_deliveries(spark, base), tables.edge_deliveries(spark, base),
            tables.graph_nodes(spark, base), tables.graph_edges(spark, base))


def test_load_laws(spark, data_dir, scratch):
    base = f"{data_dir}/odd"
    nd, ed, gn, ge = _inputs(spark, base)
    res = L.load_graph(spark, nd, ed, gn, ge, f"{scratch}/a")
    counts = {r["entity"]: r["n"] for r in L.outcome_counts(res).groupBy("entity").agg(F.sum("n").alias("n")).collect()}
    assert counts == {"node": nd.count(), "edge": ed.count()}
    for df, key, id_col in ((res.nodes, NODE_KEY, "nodeId"), (res.edges, EDGE_KEY, "edgeId")):
        assert df.select(*key).distinct().count() == df.count()
        assert df.select(id_col).distinct().count() == df.count()
        assert df.where(F.col(id_col).isNull()).count() == 0
    ids = res.nodes.select("nodeId")
    created = res.edges.join(ge.select("edgeId"), "edgeId", "left_anti")
    assert created.join(ids.withColumnRenamed("nodeId", "nodeIdFrom"), "nodeIdFrom", "left_anti").count() == 0
    assert created.join(ids.withColumnRenamed("nodeId", "nodeIdTo"), "nodeIdTo", "left_anti").count() == 0
    acc = drop_outcomes(res.node_rows, res.node_changes, NODE_KEY, "action", "node")
    per_drop = {r[0]: r[1] for r in acc.groupBy("delivery_id").agg(F.sum("n")).collect()}
    assert per_drop == {r[0]: r[1] for r in nd.groupBy("delivery_id").count().collect()}

    assert "Join" not in acc._jdf.queryExecution().executedPlan().toString()  # rows are counted, not brought together by key

    # Row order and partitioning do not change the outcome.
    again = L.load_graph(spark, nd.repartition(3, "nodename").orderBy(F.rand(7)), ed.repartition(5),
                         gn.repartition(2), ge, f"{scratch}/b")
    assert sorted(map(tuple, L.outcome_counts(again).collect())) == sorted(map(tuple, L.outcome_counts(res).collect()))

    # Loading the same delivery onto the result only skips among survivors.
    third = L.load_graph(spark, nd, ed, res.nodes, res.edges, f"{scratch}/c")
    assert {r[0] for r in third.node_changes.select("action").distinct().collect()} == {"skip"}
    assert {r[0] for r in third.edge_changes.select("outcome").distinct().collect()} <= {"skip", "missing_endpoint"}
