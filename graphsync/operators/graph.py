"""Analytics over the stored graph: degrees, hubs, isolated nodes, shape, integrity,
connected components and neighbourhoods.

Edges attach to nodes by ``nodeIdFrom`` / ``nodeIdTo``. Per-node counts are grouped
aggregations (partial aggregation absorbs hub nodes before the shuffle); the node table
is joined once at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graphsync.schema import EDGE_KEY, NODE_KEY


def incident(edges: DataFrame) -> DataFrame:
    """One row per edge end: ``nodeId``, ``edgeLabelTo``, ``out`` / ``in`` flags."""
    src = edges.select(F.col("nodeIdFrom").alias("nodeId"), "edgeLabelTo", F.lit(1).alias("out"), F.lit(0).alias("in"))
    tgt = edges.select(F.col("nodeIdTo").alias("nodeId"), "edgeLabelTo", F.lit(0).alias("out"), F.lit(1).alias("in"))
    return src.unionByName(tgt)


def degrees(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Per stored node: out_degree, in_degree, degree (self-loops twice) and labels."""
    ends = incident(edges)
    per_label = ends.groupBy("nodeId", "edgeLabelTo").agg(F.sum("out").alias("o"), F.sum("in").alias("i"))
    per_node = per_label.groupBy("nodeId").agg(
        F.sum("o").alias("out_degree"), F.sum("i").alias("in_degree"), F.count(F.lit(1)).alias("labels")
    )
    j = nodes.select("nodeId", *NODE_KEY).join(per_node, "nodeId", "left")
    z = F.lit(0).cast("bigint")
    out_d = F.coalesce(F.col("out_degree").cast("bigint"), z)
    in_d = F.coalesce(F.col("in_degree").cast("bigint"), z)
    return j.select(
        "nodeId", *NODE_KEY, out_d.alias("out_degree"), in_d.alias("in_degree"), (out_d + in_d).alias("degree"),
        F.coalesce(F.col("labels").cast("bigint"), z).alias("labels"),
    )


def top_hubs(nodes: DataFrame, edges: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` nodes of highest degree (ties by nodeId), with rank and share of edge ends.

    ``orderBy(...).limit(n)`` plans as a per-partition top-n followed by a merge of at most
    ``n`` rows per partition, so no full sort happens. ``share`` divides by twice the
    number of edges whose both ids match nodes, a single number computed first.
    """
    d = degrees(nodes, edges)
    ids = nodes.select("nodeId")
    attached = (
        edges.select("nodeIdFrom", "nodeIdTo")
        .join(ids.withColumnRenamed("nodeId", "nodeIdFrom"), "nodeIdFrom", "left_semi")
        .join(ids.withColumnRenamed("nodeId", "nodeIdTo"), "nodeIdTo", "left_semi")
        .count()
    )
    order = [F.col("degree").desc(), F.col("nodeId").asc()]
    top = d.orderBy(*order).limit(n)
    # The window runs over the n rows kept by the limit, already in one partition.
    w = Window.orderBy(*order)
    share = (F.col("degree") / F.lit(2 * attached)).cast("double") if attached else F.lit(None).cast("double")
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "nodeId", *NODE_KEY, "degree", share.alias("share")
    )


def isolated(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Stored nodes that no edge touches."""
    ends = incident(edges).select("nodeId").distinct()
    return nodes.join(ends, "nodeId", "left_anti").select("nodeId", *NODE_KEY, "timestamp")


def label_matrix(edges: DataFrame) -> DataFrame:
    """Per (source label, edge label, target label): edges, distinct sources and targets,
    and the most edges of the kind from one source."""
    kind = ["nodeLabelFrom", "edgeLabelTo", "nodeLabelTo"]
    by_src = edges.groupBy(*kind, "nodeNameFrom").agg(F.count(F.lit(1)).alias("c"))
    a = by_src.groupBy(*kind).agg(
        F.sum("c").alias("edges"), F.count(F.lit(1)).alias("sources"), F.max("c").alias("max_out")
    )
    b = edges.select(*kind, "nodeNameTo").distinct().groupBy(*kind).agg(F.count(F.lit(1)).alias("targets"))
    return a.join(b, kind, "inner").select(
        *kind, F.col("edges").cast("bigint"), F.col("sources").cast("bigint"), F.col("targets").cast("bigint"),
        F.col("max_out").cast("bigint"),
    )


def integrity_violations(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """One row per (kind, entity_id) violation of the stored graph's invariants."""
    ids = nodes.select("nodeId", *NODE_KEY)
    parts = []
    for side, id_col, lab, name in (
        ("source", "nodeIdFrom", "nodeLabelFrom", "nodeNameFrom"),
        ("target", "nodeIdTo", "nodeLabelTo", "nodeNameTo"),
    ):
        j = edges.select("edgeId", id_col, lab, name).join(
            ids.select(F.col("nodeId").alias(id_col), F.col("nodeLabel").alias("_l"), F.col("nodeName").alias("_n")),
            id_col, "left",
        )
        parts.append(j.where(F.col("_l").isNull() & F.col("_n").isNull()).select(
            F.lit(f"edge_missing_{side}").alias("kind"), F.col("edgeId").alias("entity_id")))
        mismatch = F.col("_l").isNotNull() & ~(F.col(lab).eqNullSafe(F.col("_l")) & F.col(name).eqNullSafe(F.col("_n")))
        parts.append(j.where(mismatch).select(F.lit("edge_key_mismatch").alias("kind"), F.col("edgeId").alias("entity_id")))
    dup_e = edges.groupBy(*EDGE_KEY).agg(F.count(F.lit(1)).alias("c")).where(F.col("c") > 1).drop("c")
    parts.append(edges.join(dup_e, list(EDGE_KEY), "left_semi").select(
        F.lit("duplicate_edge_key").alias("kind"), F.col("edgeId").alias("entity_id")))
    dup_n = nodes.groupBy(*NODE_KEY).agg(F.count(F.lit(1)).alias("c")).where(F.col("c") > 1).drop("c")
    parts.append(nodes.join(dup_n, list(NODE_KEY), "left_semi").select(
        F.lit("duplicate_node_key").alias("kind"), F.col("nodeId").alias("entity_id")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def undirected_pairs(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Distinct undirected vertex pairs ``(a, b)`` with ``a < b`` between stored node ids."""
    ids = nodes.select("nodeId").distinct()
    e = (
        edges.select(F.col("nodeIdFrom").alias("x"), F.col("nodeIdTo").alias("y"))
        .join(ids.withColumnRenamed("nodeId", "x"), "x", "left_semi")
        .join(ids.withColumnRenamed("nodeId", "y"), "y", "left_semi")
        .where(F.col("x") != F.col("y"))
    )
    return e.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()


def component_roots(pairs: DataFrame, within: tuple = ()) -> DataFrame:
    """The smallest member ``root`` of the component of every vertex ``v`` of an edge list.

    ``pairs`` has the columns ``(v, u)`` of any orderable type. Rows that differ in the columns
    ``within`` belong to different graphs, each with roots of its own. Alternating large-star /
    small-star rounds (Kiveris et al., "Connected Components in MapReduce and Beyond",
    SoCC 2014), each two grouped aggregations and joins. The pair table is checkpointed
    every round, which cuts lineage and survives lost executors. Rounds go on until one
    changes nothing, which count and two 64-bit digests of the pair table tell in one
    aggregation. Roots themselves are returned too; self-loops and nulls are ignored.
    """
    cur = pairs.where(F.col("v") != F.col("u")).select(
        *within, F.greatest("v", "u").alias("v"), F.least("v", "u").alias("u")).distinct().checkpoint()
    before = None
    while True:
        # Large star: link every larger neighbour of x to the smallest of x's neighbours and x.
        both = cur.select(*within, F.col("u").alias("x"), F.col("v").alias("y")).unionByName(
            cur.select(*within, F.col("v").alias("x"), F.col("u").alias("y"))
        )
        m = both.groupBy(*within, "x").agg(F.min("y").alias("m"))
        large = (
            both.join(m, [*within, "x"])
            .where(F.col("y") > F.col("x"))
            .select(*within, F.col("y").alias("v"), F.least("m", "x").alias("u"))
        )
        large = large.where(F.col("v") != F.col("u")).distinct()
        # Small star: link v and its smaller neighbours to the smallest of them.
        sm = large.groupBy(*within, "v").agg(F.min("u").alias("m"))
        small_a = large.join(sm, [*within, "v"]).select(*within, F.col("u").alias("v"), F.col("m").alias("u"))
        small_b = sm.select(*within, F.col("v"), F.col("m").alias("u"))
        cur = small_a.unionByName(small_b).where(F.col("v") != F.col("u")).distinct().checkpoint()
        after = cur.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*within, "v", "u")), F.bit_xor(F.xxhash64("u", "v", "u", *within))).first()
        if after == before:
            break
        before = after
    roots = cur.groupBy(*within, "v").agg(F.min("u").alias("root"))
    return roots.unionByName(roots.select(*within, F.col("root").alias("v"), "root").distinct())


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Component (smallest nodeId in it, byte order) and size for every stored node."""
    pairs = undirected_pairs(nodes, edges).select(F.col("b").alias("v"), F.col("a").alias("u"))
    roots = component_roots(pairs)
    ids = nodes.select("nodeId").distinct()
    comp = ids.join(roots.withColumnRenamed("v", "nodeId"), "nodeId", "left").select(
        "nodeId", F.coalesce(F.col("root"), F.col("nodeId")).alias("component")
    )
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select("nodeId", "component", F.col("size").cast("bigint"))


def neighborhood(nodes: DataFrame, edges: DataFrame, start_label: str, start_name: str, hops: int = 2) -> DataFrame:
    """Stored nodes within ``hops`` undirected hops of the start key, with the distance.

    Breadth-first: each hop is a semi-join of the edge list on the frontier, so only the
    frontier and the edges touching it move. An unknown start gives no rows.
    """
    start = nodes.where((F.col("nodeLabel") == F.lit(start_label)) & (F.col("nodeName") == F.lit(start_name)))
    seen = start.select("nodeId", F.lit(0).alias("hops"))
    frontier = seen.select("nodeId")
    both = edges.select(F.col("nodeIdFrom").alias("x"), F.col("nodeIdTo").alias("y")).unionByName(
        edges.select(F.col("nodeIdTo").alias("x"), F.col("nodeIdFrom").alias("y"))
    )
    for h in range(1, hops + 1):
        nxt = both.join(frontier.withColumnRenamed("nodeId", "x"), "x", "left_semi").select(
            F.col("y").alias("nodeId")
        ).distinct()
        nxt = nxt.join(seen, "nodeId", "left_anti")
        seen = seen.unionByName(nxt.select("nodeId", F.lit(h).alias("hops")))
        frontier = nxt
    return nodes.select("nodeId", *NODE_KEY).join(seen, "nodeId", "inner").select(
        "nodeId", *NODE_KEY, F.col("hops").cast("int")
    )
