"""Physical plans: no Python evaluation, Cartesian products or windows in the load, pruned
and pushed-down scans for point reads."""

from graphsync.jobs import store
from graphsync.plans import load as L
from graphsync.plans import merge
from graphsync.schema import EDGE_KEY
from graphsync.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_load_plans_stay_on_the_jvm(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    nd, ed, gn, ge = (tables.node_deliveries(spark, base), tables.edge_deliveries(spark, base),
                      tables.graph_nodes(spark, base), tables.graph_edges(spark, base))
    from graphsync.plans.merge import apply_node_changes, edge_changes, node_changes

    ch = node_changes(L.latest_nodes(nd), gn)
    plans = [_plan(L.node_row_fates(nd)), _plan(ch), _plan(apply_node_changes(gn, ch)),
             _plan(edge_changes(L.latest_edges(ed, nd), ge, apply_node_changes(gn, ch)))]
    for p in plans:
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "Window"):
            assert bad not in p


def test_endpoints_are_looked_up_without_properties(spark, data_dir, monkeypatch):
    nd, ed, gn, ge = (read(spark, f"{data_dir}/sf0.001") for read in (
        tables.node_deliveries, tables.edge_deliveries, tables.graph_nodes, tables.graph_edges))
    looked_up, resolve = [], merge.resolve_endpoints
    monkeypatch.setattr(merge, "resolve_endpoints", lambda creates, nodes: looked_up.append(creates.columns) or resolve(creates, nodes))
    merge.edge_changes(L.latest_edges(ed, nd), ge, gn)
    assert looked_up == [list(EDGE_KEY)]


def test_point_read_pushes_the_key_to_the_scan(spark, data_dir):
    df = store.get_node(spark, f"{data_dir}/sf0.001")
    p = _plan(df)
    assert "PushedFilters: [IsNotNull(nodeLabel), IsNotNull(nodeName), EqualTo(nodeLabel,merchant)" in p
    assert df.count() == 1


def test_scans_read_only_needed_columns(spark, data_dir):
    from graphsync.jobs import reports

    p = _plan(reports.stale_nodes(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<nodelabel:string,nodename:string>" in p
