"""Streaming jobs give the batch result whatever the batch boundaries and restarts."""

import uuid

import pytest
from pyspark.sql import functions as F

from graphsync.functions.properties import canonical
from graphsync.plans import load as L
from graphsync.schema import EDGE_KEY, NODE_KEY
from graphsync.sources import tables
from graphsync.sources.sinks import exists, write_table
from graphsync.streaming import counts, feed, upserts
from graphsync.streaming.sources import file_stream


def _land(df, folder, parts):
    """Write ``df`` as ``parts`` files in ``folder``, one per range of drops."""
    ids = sorted(r[0] for r in df.select("delivery_id").distinct().collect())
    step = max(1, len(ids) // parts)
    for i in range(0, len(ids), step):
        chunk = ids[i:i + step]
        write_table(df.where(F.col("delivery_id").isin(chunk)).coalesce(1), f"{folder}/part-{i:05d}")


def _canon_rows(df, key):
    return sorted((tuple(r[k] for k in key), tuple(map(tuple, r["properties"] or [])))
                  for r in df.collect())


def test_stream_upserts_equal_batch_upserts_across_batches_and_restarts(spark, data_dir, scratch):
    base = f"{data_dir}/sf0.001"
    nd, ed = tables.node_deliveries(spark, base), tables.edge_deliveries(spark, base)
    gn, ge = tables.graph_nodes(spark, base), tables.graph_edges(spark, base)
    landing = f"{scratch}/landing"
    _land(nd, f"{landing}/nodes_a", 3)
    _land(ed, f"{landing}/edges_a", 3)
    state = f"{scratch}/state-{uuid.uuid4().hex}"

    def streams():
        ns = file_stream(spark, f"{landing}/nodes_a/*", nd.schema, max_files_per_trigger=1)
        es = file_stream(spark, f"{landing}/edges_a/*", ed.schema, max_files_per_trigger=1)
        return ns, es

    ns, es = streams()
    upserts.run_node_stream(spark, ns, state)
    upserts.run_edge_stream(spark, ns, es, state)
    # A restart with nothing new must not change anything.
    ns, es = streams()
    upserts.run_node_stream(spark, ns, state)
    upserts.run_edge_stream(spark, ns, es, state)

    res = L.load_graph(spark, nd, ed, gn, ge, f"{scratch}/batch")
    want_nodes = res.nodes.select(*NODE_KEY, canonical(F.col("properties")).alias("properties"))
    got_nodes = upserts.canonical_table(upserts.current_nodes(spark, gn, state), NODE_KEY)
    assert _canon_rows(got_nodes, NODE_KEY) == _canon_rows(want_nodes, NODE_KEY)
    want_edges = res.edges.select(*EDGE_KEY, canonical(F.col("properties")).alias("properties"))
    got_edges = upserts.canonical_table(upserts.current_edges(spark, gn, ge, state), EDGE_KEY)
    assert _canon_rows(got_edges, EDGE_KEY) == _canon_rows(want_edges, EDGE_KEY)


def test_only_edges_that_lack_an_endpoint_are_held(spark, data_dir, scratch):
    base = f"{data_dir}/sf0.001"
    nd, ed = tables.node_deliveries(spark, base), tables.edge_deliveries(spark, base)

    def run():
        ns, es = (file_stream(spark, f"{scratch}/{t}/*", df.schema) for t, df in (("n", nd), ("e", ed)))
        query = (upserts._held_until_delivered(es, ns).writeStream.format("parquet").option("path", f"{scratch}/out")
                 .option("checkpointLocation", f"{scratch}/checkpoint").trigger(availableNow=True).start())
        query.awaitTermination()
        joins = [o for o in query.recentProgress[-1].stateOperators if o.operatorName == "symmetricHashJoin"]
        return sum(o.numRowsTotal for o in joins), spark.read.schema(ed.schema).parquet(f"{scratch}/out").count()

    write_table(nd, f"{scratch}/n/1")
    write_table(ed.limit(0), f"{scratch}/e/1")
    nodes_only, _ = run()
    write_table(ed, f"{scratch}/e/2")
    held, released = run()
    complete = ed.dropna(subset=["nodelabelfrom", "nodenamefrom", "nodelabelto", "nodenameto"])  # others never match
    assert released > 0 and held - nodes_only == complete.count() - released > 0
    # The missing endpoints land at last.
    ends = [ed.select(F.col(f"nodelabel{s}").alias("nodelabel"), F.col(f"nodename{s}").alias("nodename")) for s in ("from", "to")]
    missing = ends[0].union(ends[1]).dropna().distinct()
    write_table(nd.limit(0).unionByName(missing, allowMissingColumns=True), f"{scratch}/n/2")
    assert run()[1] == complete.count()


def test_edges_wait_only_if_nodes_land_after_them(spark, data_dir, scratch):
    """Two runs, the second with nodes that edges of the first wait for. Rows with both endpoints never reach the state store."""
    base = f"{data_dir}/sf0.001"
    nd, ed = tables.node_deliveries(spark, base), tables.edge_deliveries(spark, base)
    gn, ge = tables.graph_nodes(spark, base), tables.graph_edges(spark, base)
    late = F.crc32("nodename") % 3 == 0
    state = f"{scratch}/state"

    def run():
        upserts.run_edge_stream(spark, *(file_stream(spark, f"{scratch}/{t}/*", df.schema, 1) for t, df in (("n", nd), ("e", ed))), state)
        return exists(spark, f"{state}/checkpoints/held_edges")

    write_table(nd.where(~late), f"{scratch}/n/1")
    write_table(ed.where("delivery_id % 3 = 0"), f"{scratch}/e/1")
    assert not run()
    write_table(nd.where(late | late.isNull()), f"{scratch}/n/2")
    write_table(ed.where("delivery_id % 3 != 0"), f"{scratch}/e/2")
    assert run()
    want = L.load_graph(spark, nd, ed, gn, ge, f"{scratch}/batch").edges
    got = upserts.canonical_table(upserts.current_edges(spark, gn, ge, state), EDGE_KEY)
    assert _canon_rows(got, EDGE_KEY) == _canon_rows(upserts.canonical_table(want, EDGE_KEY), EDGE_KEY)


def test_the_feed_compares_versions_without_python(spark, data_dir):
    gn = tables.graph_nodes(spark, f"{data_dir}/sf0.001").limit(5)
    rows = gn.select(*NODE_KEY, F.lit(1).cast("bigint").alias("timestamp"), F.lit("[]").alias("properties_text"))
    before = gn.select(*NODE_KEY, "timestamp", F.lit(None).cast("string").alias("properties_text"), F.lit("[]").alias("canonical_json"))
    assert "Python" not in feed._applied(rows, before)._jdf.queryExecution().executedPlan().toString()


def test_stream_counts_match_batch_counts(spark, data_dir, scratch):
    base = f"{data_dir}/sf0.001"
    nd, ed = tables.node_deliveries(spark, base), tables.edge_deliveries(spark, base)
    landing = f"{scratch}/landing"
    _land(nd, f"{landing}/n", 4)
    _land(ed, f"{landing}/e", 4)
    state = f"{scratch}/state"
    ns = file_stream(spark, f"{landing}/n/*", nd.schema, max_files_per_trigger=1)
    es = file_stream(spark, f"{landing}/e/*", ed.schema, max_files_per_trigger=1)
    counts.run_reject_counts(ns, es, state)
    counts.run_drop_arrivals(ns, es, state)
    got = counts.final_counts(spark, state, "reject_counts", counts.REJECT_SCHEMA, counts.REJECT_KEY)
    want = counts.reasons(nd, ed).groupBy(F.window("ingested_at", "1 hour").start.alias("window_start"), "entity", "reason").count()
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    arrivals = counts.final_counts(spark, state, "drop_arrivals", counts.ARRIVAL_SCHEMA, ("delivery_id",))
    total = arrivals.agg(F.sum("node_rows"), F.sum("edge_rows")).first()
    assert (total[0], total[1]) == (nd.count(), ed.count())


@pytest.mark.parametrize("tables_of", ["sf0.001", "odd"])
def test_change_feed_emits_creates_and_updates_once(spark, data_dir, scratch, tables_of):
    base = f"{data_dir}/{tables_of}"
    nd, gn = tables.node_deliveries(spark, base), tables.graph_nodes(spark, base)
    landing = f"{scratch}/landing"
    _land(nd, f"{landing}/n", 1)
    state = f"{scratch}/state"
    ns = file_stream(spark, f"{landing}/n/*", nd.schema)
    feed.run_change_feed(spark, ns, gn, state)
    events = feed.feed_events(spark, state)
    res = L.upsert_nodes_steps(spark, nd, gn, f"{scratch}/batch")
    want = {(r["nodeLabel"], r["nodeName"], r["action"]) for r in
            res.node_changes.where(F.col("action") != "skip").collect()}
    got = {(r["nodeLabel"], r["nodeName"], r["action"]) for r in events.collect()}
    assert got == want


def test_change_feed_over_many_batches_ends_in_the_final_state(spark, data_dir, scratch):
    import json

    base = f"{data_dir}/sf0.001"
    nd, gn = tables.node_deliveries(spark, base), tables.graph_nodes(spark, base)
    landing = f"{scratch}/landing"
    _land(nd, f"{landing}/n", 5)
    state = f"{scratch}/state"
    ns = file_stream(spark, f"{landing}/n/*", nd.schema, max_files_per_trigger=1)
    feed.run_change_feed(spark, ns, gn, state, max_files_per_trigger=1)
    events = sorted(feed.feed_events(spark, state).collect(), key=lambda r: (r["batch"], r["timestamp"]))
    assert len({r["batch"] for r in events}) > 1
    final = {(r["nodeLabel"], r["nodeName"]): r for r in L.upsert_nodes_steps(spark, nd, gn, f"{scratch}/b").nodes
             .select("nodeLabel", "nodeName", F.to_json(canonical(F.col("properties"))).alias("c")).collect()}
    stored = {(r["nodeLabel"], r["nodeName"]) for r in gn.select("nodeLabel", "nodeName").collect()}
    last, first = {}, {}
    for r in events:
        k = (r["nodeLabel"], r["nodeName"])
        first.setdefault(k, r["action"])
        last[k] = r
    for k, r in last.items():
        assert json.loads(r["canonical_json"]) == json.loads(final[k]["c"])
    for k, a in first.items():
        assert (a == "create") == (k not in stored)
    creates = [r for r in events if r["action"] == "create"]
    assert len(creates) == len({(r["nodeLabel"], r["nodeName"]) for r in creates})


def test_counts_survive_a_restart_with_new_files(spark, data_dir, scratch):
    base = f"{data_dir}/sf0.001"
    nd, ed = tables.node_deliveries(spark, base), tables.edge_deliveries(spark, base)
    ids = sorted(r[0] for r in nd.select("delivery_id").union(ed.select("delivery_id")).distinct().collect())
    half = ids[len(ids) // 2]
    landing, state = f"{scratch}/landing", f"{scratch}/state"

    def run():
        ns = file_stream(spark, f"{landing}/n/*", nd.schema, max_files_per_trigger=1)
        es = file_stream(spark, f"{landing}/e/*", ed.schema, max_files_per_trigger=1)
        counts.run_reject_counts(ns, es, state)

    write_table(nd.where(F.col("delivery_id") < half), f"{landing}/n/first")
    write_table(ed.where(F.col("delivery_id") < half), f"{landing}/e/first")
    run()
    run()  # a restart with nothing new
    write_table(nd.where(F.col("delivery_id") >= half), f"{landing}/n/second")
    write_table(ed.where(F.col("delivery_id") >= half), f"{landing}/e/second")
    run()
    got = counts.final_counts(spark, state, "reject_counts", counts.REJECT_SCHEMA, counts.REJECT_KEY)
    want = counts.reasons(nd, ed).groupBy(F.window("ingested_at", "1 hour").start.alias("window_start"), "entity", "reason").count()
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
