"""Connected components of a graph that grows drop by drop, kept current from what is new.

A component's id is its smallest node key. New edges are first drawn between the components
that the graph has, so edges within one component fall away. Which ids each of many
drops replaced is then found for all drops together: these are split into 8 parts, the edges of the earlier
parts join components for the later ones, and all parts go on by themselves, side by side. So
log8(drops) steps with at most 7 copies of an edge do for any number of drops.

Between reading and writing, components go by numbers that sort like their keys: these take
less room in shuffles than two texts, and their minimum needs no sorting.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphsync.operators.graph import component_roots
from graphsync.schema import NODE_KEY
from graphsync.sources.sinks import exists, list_names, read_text, write_and_read, write_text

#: Bits of the drops' numbers that a step looks at. More of them mean fewer steps, but more copies of each edge.
BITS = 3
#: A node key as one value that sorts by label, then name.
KEY = "struct<label:string,name:string>"


def node_key(side: str = "") -> Column:
    """The node key of a row, or that of one end of an edge (``From``, ``To``)."""
    return F.struct(F.col(f"nodeLabel{side}").alias("label"), F.col(f"nodeName{side}").alias("name"))


@dataclass
class Components:
    """``nodes``: every node ``v`` with its component ``root`` after all drops. ``changes``: one
    row for each ``drop`` and component ``old`` that it replaced by ``new``, with both sizes."""

    nodes: DataFrame
    changes: DataFrame


def _distinct(edges: DataFrame) -> DataFrame:
    """Each edge ``(x, y)`` once, in one direction, ``at`` its first drop; those from a component to itself fall away."""
    others = [c for c in edges.columns if c not in ("x", "y", "at")]
    return edges.where("x != y").groupBy(*others, F.greatest("x", "y").alias("x"), F.least("x", "y").alias("y")).agg(F.min("at").alias("at"))


def _moved(edges: DataFrame, roots: DataFrame, on: list) -> DataFrame:
    """Edges ``(x, y)`` between the roots of their ends; those within one component fall away.
    ``roots`` has ``v`` and ``root``, and the other columns of ``on``."""
    for end in ("x", "y"):
        edges = edges.join(roots.withColumnsRenamed({"v": end, "root": "_to"}), [*on, end], "left").withColumn(end, F.coalesce("_to", end)).drop("_to")
    return _distinct(edges)


def _roots_in(edges: DataFrame, part: Column) -> DataFrame:
    """``part``, ``v`` and ``root`` for the ends of ``edges``, each part by itself."""
    return component_roots(edges.select(part.alias("part"), F.col("x").alias("v"), F.col("y").alias("u")), ("part",))


def _numbered(keys: DataFrame, path: str) -> DataFrame:
    """Each ``key`` once with a ``number``; numbers sort like the keys."""
    rows = keys.distinct().orderBy("key").withColumn("number", F.monotonically_increasing_id())
    return write_and_read(keys.sparkSession, rows, path)


def _replaced(rows: DataFrame, column: str, by: DataFrame) -> DataFrame:
    """``rows`` with the values of ``column`` looked up in the first column of ``by`` and replaced by the second; others fall away."""
    return rows.join(by.toDF(column, "_to"), column).withColumn(column, F.col("_to")).drop("_to")


def grow(spark: SparkSession, components: DataFrame, new_nodes: DataFrame, new_edges: DataFrame, out_dir: str) -> Components:
    """Add nodes and edges to a graph with known components.

    ``components`` has ``v`` and ``root`` of all nodes before; ``new_nodes`` has ``v`` and the
    ``drop`` that added it, ``new_edges`` their ends ``x`` and ``y`` and a drop by which both
    ends are there. All three may be empty.
    """
    drops = [r[0] for r in new_edges.select("drop").distinct().orderBy("drop").collect()]
    here = components.withColumn("born", F.lit(None).cast("bigint")).unionByName(new_nodes.select("v", F.col("v").alias("root"), F.col("drop").alias("born")))
    if not drops:
        none = spark.createDataFrame([], f"drop bigint, old {KEY}, new {KEY}, old_size bigint, new_size bigint")
        return Components(write_and_read(spark, here.drop("born"), f"{out_dir}/components"), none)
    at_drop = spark.createDataFrame(list(enumerate(drops)), "at int, drop bigint")
    numbers = _numbered(here.select(F.col("root").alias("key")), f"{out_dir}/numbers")
    keys = numbers.select("number", "key")
    here = write_and_read(spark, _replaced(here, "root", numbers), f"{out_dir}/numbered")
    edges = new_edges.join(F.broadcast(at_drop), "drop").drop("drop")
    for end in ("x", "y"):
        edges = _replaced(edges, end, here.select("v", "root"))
    edges = write_and_read(spark, _distinct(edges), f"{out_dir}/joining")

    # Parts are numbered by the leading bits of the drops in them; each step splits them by further bits.
    sizes = here.groupBy(F.col("root").alias("v")).agg(F.count(F.lit(1)).alias("size"), F.max("born").alias("born"))
    members = write_and_read(spark, sizes.join(_ends(edges, F.lit(0)), "v"), f"{out_dir}/members")
    nodes = None
    for shift in reversed(range(0, max(1, (len(drops) - 1).bit_length()), BITS)):
        part, last_part = F.shiftright("at", shift), (len(drops) - 1) >> shift
        # The first step has one part more, after all drops.
        until = F.lit(last_part + 1) if nodes is None else F.least(part.bitwiseOR(F.lit(2**BITS - 1)), F.lit(last_part))
        roots = _roots_in(edges.where(part < until).withColumn("part", F.explode(F.sequence(part + 1, until))), F.col("part"))
        roots = write_and_read(spark, roots, f"{out_dir}/roots-{shift}")
        if nodes is None:
            final = roots.where(F.col("part") == last_part + 1).select(F.col("v").alias("root"), F.col("root").alias("_to"))
            nodes = here.join(final, "root", "left").select("v", F.coalesce("_to", "root").alias("root"))
            nodes = write_and_read(spark, _replaced(nodes, "root", keys), f"{out_dir}/components")
        edges = write_and_read(spark, _moved(edges.withColumn("part", part), roots, ["part"]).drop("part"), f"{out_dir}/edges-{shift}")
        # Components have the size of all that earlier parts joined by then.
        first = F.col("part") * 2**BITS
        split = members.withColumn("part", F.explode(F.sequence(first, F.least(first + 2**BITS - 1, F.lit(last_part)))))
        split = split.join(roots, ["part", "v"], "left").withColumn("root", F.coalesce("root", "v"))
        joined = split.groupBy("part", "root").agg(F.sum("size").alias("size"), F.max(F.when(F.col("v") == F.col("root"), F.col("born"))).alias("born"))
        joined = joined.withColumnRenamed("root", "v").join(_ends(edges, F.shiftright("at", shift)), ["part", "v"], "left_semi")
        members = write_and_read(spark, joined, f"{out_dir}/members-{shift}")

    groups = members.join(_roots_in(edges, F.col("at")), ["part", "v"]).join(F.broadcast(at_drop.withColumnRenamed("at", "part")), "part")
    after = groups.groupBy("drop", "root").agg(F.sum("size").alias("new_size"))
    old = groups.where("v != root AND (born IS NULL OR born < drop)")
    changes = old.join(after, ["drop", "root"]).select("drop", F.col("v").alias("old"), F.col("root").alias("new"), F.col("size").alias("old_size"), "new_size")
    for column in ("old", "new"):
        changes = _replaced(changes, column, keys)
    return Components(nodes, write_and_read(spark, changes, f"{out_dir}/changes"))


def _ends(edges: DataFrame, part: Column) -> DataFrame:
    """The nodes at edges of each part."""
    return edges.select(part.alias("part"), F.explode(F.array("x", "y")).alias("v")).distinct()


def starting(nodes: DataFrame, edges: DataFrame, out_dir: str) -> DataFrame:
    """``v`` and ``root`` of all nodes of a graph; edges without both ends there don't count."""
    nodes = nodes.select(node_key().alias("v"))
    numbers = _numbered(nodes.select(F.col("v").alias("key")), f"{out_dir}/starting_numbers")
    pairs = edges.select(node_key("From").alias("v"), node_key("To").alias("u"))
    for end in ("v", "u"):
        pairs = _replaced(pairs, end, numbers)
    roots = component_roots(pairs)
    for column in ("v", "root"):
        roots = _replaced(roots, column, numbers.select("number", "key"))
    return nodes.join(roots, "v", "left").withColumn("root", F.coalesce("root", "v"))


def last(spark: SparkSession, store_dir: str) -> tuple[int, DataFrame | None]:
    """The last drop in a store's components, and these; 0 and None before the first run."""
    drops = [int(n.split("=")[1]) for n in list_names(spark, f"{store_dir}/through") if n.startswith("drop=") and not n.endswith(".tmp")]
    if not drops:
        return 0, None
    folder = read_text(spark, f"{store_dir}/through/drop={max(drops)}")
    return max(drops), spark.read.schema(f"v {KEY}, root {KEY}").parquet(f"{folder}/components")


def finish(spark: SparkSession, store_dir: str, through: int, run_dir: str) -> None:
    """Make a run's components those of the store; a run that was stopped before this left none."""
    if not exists(spark, f"{store_dir}/through/drop={through}"):
        write_text(spark, f"{store_dir}/through/drop={through}", run_dir)
