"""Mixing sources to target weights.

Every source gets a share of all words by its weight, up to a number of repeats of its own
words. Its documents are put in a hash-random order, running totals of their words are taken
over the ranges of that order, and the source is cut where its budget ends. A budget beyond
the source's words repeats all of it and cuts the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from graphsync.llm.text import n_words, packed, whole
from graphsync.sources.sinks import new_run_dir, write_and_read

#: Weights of the sources in their order, repeating.
WEIGHTS = (5, 2, 1)
#: Most times that a document is taken.
MAX_REPEATS = 3
#: Ranges of the random order in which a source's running totals are taken side by side.
RANGES = 1024


def _source():
    """A source that can be compared and sorted with null last."""
    return F.struct(F.col("source").isNull().alias("missing"), whole(F.col("source")).alias("name")).alias("_source")


def _order(seed: int):
    """A random order of documents that reruns repeat; rows equal in id and text tie."""
    return F.xxhash64(F.lit(seed), "doc_id", "text").alias("_order")


def source_targets(sizes: DataFrame, weights=WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``_source``, ``source_size`` and ``target`` words of every source.

    ``sizes`` has ``_source`` and ``size``. Targets are in proportion to the weights, but stop
    at ``max_repeats`` times the source; what that leaves over goes to the others by weight,
    until none is above. Each pass over the sources is one aggregation.
    """
    spark = sizes.sparkSession
    totals = sizes.groupBy("_source").agg(F.sum("size").alias("source_size"))
    ranked = totals.orderBy("_source").rdd.zipWithIndex().map(
        lambda x: (x[0]["_source"]["missing"], x[0]["_source"]["name"], x[0]["source_size"], weights[x[1] % len(weights)]))
    table = spark.createDataFrame(ranked, "missing boolean, name string, source_size bigint, weight int").select(
        F.struct("missing", "name").alias("_source"), "source_size", "weight", (F.col("source_size") * max_repeats).alias("most"))
    table = write_and_read(spark, table, f"{new_run_dir(spark, 'mixing')}/sources")
    per_weight, full = 0.0, -1
    while True:
        above = F.col("most") < F.col("weight") * per_weight
        x = table.agg(F.sum("source_size").alias("words"), F.sum(above.cast("int")).alias("full"),
                      F.sum(F.when(above, F.col("most")).otherwise(0)).alias("taken"),
                      F.sum(F.when(above, 0).otherwise(F.col("weight"))).alias("open")).first()
        if not x["open"] or x["full"] == full:
            break
        per_weight, full = (x["words"] - x["taken"]) / x["open"], x["full"]
    return table.select("_source", "source_size", F.least(F.col("weight") * F.lit(per_weight), F.col("most").cast("double")).alias("target"))


def _cuts(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Of every source: whole ``repeats``, and ``cut`` and ``cut_row``, the last place in the random
    order that is taken once more (null for none). A document is taken if half of it or more fits."""
    slices = sizes.groupBy("_source", "_order").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows")).withColumn(
        "range", F.shiftrightunsigned(F.col("_order").bitwiseXOR(F.lit(-(2**63))), 64 - RANGES.bit_length() + 1))
    before = Window.partitionBy("_source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = slices.groupBy("_source", "range").agg(F.sum("size").alias("range_size")).select(
        "_source", "range", F.coalesce(F.sum("range_size").over(before), F.lit(0)).alias("earlier"))
    repeats = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int")
    budgets = targets.select("_source", repeats.alias("repeats"), (F.col("target") - repeats * F.col("source_size")).alias("rest"))
    within = Window.partitionBy("_source", "range").orderBy("_order").rowsBetween(Window.unboundedPreceding, -1)
    room = F.col("rest") - F.col("earlier") - F.coalesce(F.sum("size").over(within), F.lit(0))
    each = F.col("size") / F.col("rows")
    # Rows that tie have the same size; as many are taken as fit.
    fitting = F.when(room <= 0, 0).when(each == 0, F.col("rows")).otherwise(F.least("rows", F.ceil(F.try_divide(room, each) - 0.5)))
    fits = slices.join(ranges, ["_source", "range"]).join(budgets, "_source").withColumn("fitting", fitting).where("fitting > 0")
    cuts = fits.groupBy("_source").agg(F.max(F.struct("_order", "fitting")).alias("c")).select("_source", F.col("c._order").alias("cut"), "c.fitting")
    cuts = cuts.join(_nth_rows(sizes, cuts), "_source").drop("fitting")
    return targets.join(budgets.drop("rest"), "_source").join(cuts, "_source", "left")


def _nth_rows(sizes: DataFrame, cuts: DataFrame) -> DataFrame:
    """``cut_row``: of the rows that tie at each source's cut, the last to be taken.

    Counts of each partition tell where it lies, so that only one partition's rows are put in order.
    """
    tied = sizes.join(cuts.withColumnRenamed("cut", "_order"), ["_source", "_order"]).withColumn("part", F.shiftright("_at", 33))
    counts = tied.groupBy("_source", "part", "fitting").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("_source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    nth = F.col("fitting") - F.coalesce(F.sum("n").over(before), F.lit(0))
    there = counts.withColumn("nth", nth).where((F.col("nth") > 0) & (F.col("nth") <= F.col("n"))).select("_source", "part", "nth")
    place = F.row_number().over(Window.partitionBy("_source").orderBy("_at"))
    return tied.join(there, ["_source", "part"]).withColumn("place", place).where("place = nth").select("_source", F.col("_at").alias("cut_row"))


def mixed(docs: DataFrame, weights=WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = 0) -> DataFrame:
    """``docs`` with ``size`` (its words), ``source_size``, ``target`` and ``copies``: how often
    the mix takes the document.

    Sources are ordered by code point, null last. Documents without words have size 0; with a
    source that has no words they are taken 0 times. Rows that repeat both id and text are
    told apart by their place in the table only; which of them are taken once more may change if
    Spark reads the table in other splits, how many doesn't. An empty table gives no rows. Columns
    named like the four results are replaced. ``docs`` is read twice and must keep its order, as
    files do.
    """
    spark = docs.sparkSession
    docs = docs.drop("size", "source_size", "target", "copies")
    at = F.monotonically_increasing_id()
    sizes = docs.select(_source(), _order(seed), n_words(F.col("text")).alias("size"), at.alias("_at"))
    sizes = write_and_read(spark, sizes, f"{new_run_dir(spark, 'mixing')}/sizes")
    cuts = _cuts(sizes, source_targets(sizes, weights, max_repeats))
    cuts = write_and_read(spark, cuts, f"{new_run_dir(spark, 'mixing')}/cuts")
    taken_first = (F.col("_order") < F.col("cut")) | ((F.col("_order") == F.col("cut")) & (F.col("_at") <= F.col("cut_row")))
    once_more = F.coalesce(taken_first, F.lit(False)).cast("int")
    return docs.withColumns({"_source": _source(), "_order": _order(seed), "size": n_words(F.col("text")), "_at": at}).join(
        cuts, "_source").withColumn("copies", F.col("repeats") + once_more).drop("_source", "_order", "_at", "repeats", "cut", "cut_row")


def taken(docs: DataFrame, weights=WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = 0) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as it is taken."""
    return mixed(packed(docs, "doc_id", "text", "source"), weights, max_repeats, seed).withColumn(
        "_copy", F.explode(F.array_repeat(F.lit(True), F.col("copies")))).select("_row.*")
