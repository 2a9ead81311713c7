"""Jobs on deliveries whose rows name only some properties of a node."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphsync.operators.records import validate
from graphsync.plans import partial
from graphsync.schema import NODE, NODE_KEY
from graphsync.sources import tables
from graphsync.sources.sinks import new_run_dir, write_and_read, write_table


def merge_partial_updates(spark: SparkSession, base_dir: str, out_dir: str | None = None, earlier: str | None = None) -> DataFrame:
    """Merge delivered rows into the stored nodes property by property; one row for each that remains.

    Writes the merged ``nodes``, the ``rejected`` rows and what later loads need: the
    ``property_versions``, deletions included. Pass the folder of the load before as ``earlier``
    to go on from it, with its merged nodes as the stored ones.
    """
    run = out_dir or new_run_dir(spark, "merge_partial_updates")
    rows = write_and_read(spark, validate(tables.node_deliveries(spark, base_dir), NODE), f"{run}/rows")
    write_table(rows.where("reason IS NOT NULL").drop("properties"), f"{run}/rejected")
    delivered = partial.as_updates(rows.where("reason IS NULL"), True)
    if earlier:
        stored, before = spark.read.parquet(f"{earlier}/nodes"), spark.read.parquet(f"{earlier}/property_versions")
    else:
        stored = tables.graph_nodes(spark, base_dir)
        before = partial.property_versions(partial.as_updates(stored, False))
    versions = partial.newest(before.unionByName(partial.property_versions(delivered)))
    versions = write_and_read(spark, versions, f"{run}/property_versions")
    keys = stored.select(*NODE_KEY, "timestamp").unionByName(delivered.select(*NODE_KEY, "timestamp"))
    write_table(partial.merged_nodes(keys.groupBy(*NODE_KEY).agg(F.max("timestamp").alias("timestamp")), versions, stored), f"{run}/nodes")
    return versions.where("value IS NOT NULL").select(*NODE_KEY, "name", "value", "timestamp")
