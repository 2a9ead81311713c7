"""Streaming upserts: keep the node and edge tables current as delivery files land.

Nodes. Valid rows feed a streaming aggregation that keeps, per key, the maximum of
(timestamp, raw text, decoded properties): Spark's state store holds this latest-applied
version across restarts (``checkpointLocation``). In update mode every micro-batch emits
the keys whose version it touched; ``foreachBatch`` commits them once per batch id to a
change log and the node table. Rejected rows go to a quarantine table through a second, append-only query.
Without a stored table to start from, ``current_nodes`` applies the change log to one;
the result does not depend on arrival order, batch boundaries or restarts because the
maximum is order-free.

Edges. An edge row counts once both endpoints have appeared among node rows. The keys of new
node files are logged first, and every micro-batch of edge rows is joined with that log: most
rows find both endpoints there and never wait. The others are set aside. Once nodes land after
them, a second stream joins them with the new node keys, once for each endpoint, and so keeps
them in the state store under the endpoint they lack. Released rows are validated (rejects
quarantined) and reduced to the latest version per key in the change log.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphsync.functions.properties import canonical
from graphsync.operators.records import latest, rejects, validate
from graphsync.plans.merge import apply_edge_changes, apply_node_changes, edge_changes, node_changes
from graphsync.schema import EDGE, EDGE_KEY, NODE, NODE_KEY, RAW_EDGE_COLS, RAW_NODE_COLS, RAW_NODE_KEY
from graphsync.sources import buckets
from graphsync.sources.sinks import completed_attempt, exists
from graphsync.streaming.sources import commit_batch, committed, committed_ids, file_stream

LATEST_FIELDS = ("timestamp", "properties_text", "properties")
#: Where released edge rows are committed: those that found their endpoints at once, and those that waited.
_AT_ONCE, _WAITED = "", "late_"


def latest_schema(key):
    """Schema of a change log: key, winning timestamp, raw text and properties, versions."""
    from pyspark.sql import types as T

    from graphsync.schema import PROPS

    return T.StructType(
        [T.StructField(c, T.StringType()) for c in key]
        + [T.StructField("timestamp", T.LongType()), T.StructField("properties_text", T.StringType()),
           T.StructField("properties", PROPS), T.StructField("versions", T.LongType())]
    )


def run_node_stream(spark: SparkSession, node_stream: DataFrame, state_dir: str, stored_nodes: DataFrame | None = None) -> None:
    """Process every available node file: quarantine rejects, log latest versions per key.

    With ``stored_nodes``, the node table starts from it, and every micro-batch merges its keys
    into the table once, rewriting only the buckets that they fall into.
    """
    table = f"{state_dir}/node_table"
    if stored_nodes is not None and buckets.last_version(spark, table) is None:
        buckets.create(spark, stored_nodes, NODE_KEY, table)
    checked = validate(node_stream.select(*RAW_NODE_COLS), NODE)
    quarantine = (
        rejects(node_stream, NODE).writeStream.format("parquet")
        .option("path", f"{state_dir}/quarantine")
        .option("checkpointLocation", f"{state_dir}/checkpoints/quarantine")
        .trigger(availableNow=True).start()
    )
    agg = latest(checked, NODE, valid=F.col("reason").isNull()).select(*NODE_KEY, *LATEST_FIELDS, "versions")

    def commit(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        batch = commit_batch(s, batch, f"{state_dir}/node_changes", batch_id)
        if stored_nodes is not None:
            buckets.merge(s, table, batch, lambda rows: apply_node_changes(rows, node_changes(batch, rows)), batch_id + 1)

    upserts = (
        agg.writeStream.outputMode("update").foreachBatch(commit)
        .option("checkpointLocation", f"{state_dir}/checkpoints/nodes")
        .trigger(availableNow=True).start()
    )
    upserts.awaitTermination()
    quarantine.awaitTermination()


def latest_from_log(spark: SparkSession, folders, key) -> DataFrame:
    """The latest version per key over all committed batches of one or more change logs."""
    log = reduce(DataFrame.unionByName, (committed(spark, folder, latest_schema(key)) for folder in folders))
    return log.groupBy(*key).agg(F.max(F.struct(*LATEST_FIELDS)).alias("w"), F.max("versions").alias("versions")).select(
        *key, *[F.col(f"w.{c}").alias(c) for c in LATEST_FIELDS], "versions"
    )


def current_nodes(spark: SparkSession, stored_nodes: DataFrame, state_dir: str) -> DataFrame:
    """The node table: stored nodes with the streamed latest versions applied."""
    lat = latest_from_log(spark, [f"{state_dir}/node_changes"], NODE_KEY)
    return apply_node_changes(stored_nodes, node_changes(lat, stored_nodes))


def canonical_table(table: DataFrame, key) -> DataFrame:
    return table.select(*key, canonical(F.col("properties")).alias("properties"))


# Edges -------------------------------------------------------------------------------

#: Edge rows at one endpoint are spread over this many state partitions, as hubs have a large share of all edges.
SPREAD = 8
#: Spark holds rows for a later match only up to a watermark. This one never moves: rows wait as long as it takes.
_ALWAYS = "always"


def _held_until_delivered(edge_stream: DataFrame, node_stream: DataFrame) -> DataFrame:
    """Edge rows, each from the moment on that both its endpoints have been delivered."""
    always = F.timestamp_seconds(F.lit(1))
    keys = node_stream.select("nodelabel", "nodename").where("nodelabel IS NOT NULL AND nodename IS NOT NULL").dropDuplicates()
    keys = keys.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1)))).withColumn(_ALWAYS, always).withWatermark(_ALWAYS, "1 second")
    out = edge_stream.withColumn(_ALWAYS, always).withWatermark(_ALWAYS, "1 second")
    for side, other in (("from", "to"), ("to", "from")):
        spread = F.pmod(F.xxhash64(f"nodelabel{other}", f"nodename{other}", "edgelabelto"), F.lit(SPREAD)).cast("int")
        ends = [f"nodelabel{side}", f"nodename{side}", "part", _ALWAYS]
        out = out.withColumn("part", spread).join(keys.toDF(*ends), ends, "left_semi")
    return out.select(*edge_stream.columns)


def _run(stream: DataFrame, commit, state_dir: str, name: str):
    return (stream.writeStream.foreachBatch(commit).option("checkpointLocation", f"{state_dir}/checkpoints/{name}")
            .trigger(availableNow=True).start())


def _commit_released(spark: SparkSession, released: DataFrame, state_dir: str, part: str, batch_id: int) -> None:
    """Quarantine the rejects of released rows and log the latest version of each key."""
    commit_batch(spark, rejects(released, EDGE), f"{state_dir}/{part}edge_quarantine", batch_id)
    found = latest(validate(released.select(*RAW_EDGE_COLS), EDGE), EDGE, valid=F.col("reason").isNull())
    commit_batch(spark, found.drop("superseded"), f"{state_dir}/{part}edge_changes", batch_id)


def _split(edges: DataFrame, keys: DataFrame, through: int) -> DataFrame:
    """Edge rows with ``held``: whether an endpoint is not among the node keys logged ``through`` a batch."""
    out = edges
    for side in ("from", "to"):
        ends = [f"nodelabel{side}", f"nodename{side}"]
        out = out.join(keys.toDF(*ends).withColumn(f"_{side}", F.lit(True)), ends, "left")
    held = F.col("_from").isNull() | F.col("_to").isNull()
    return out.select(*edges.columns, F.lit(through).alias("through"), held.alias("held"))


def _waited_for(spark: SparkSession, arrived: str, through: int) -> bool:
    """True if nodes have landed after edge rows that lacked an endpoint."""
    folders = [f"{completed_attempt(spark, f'{arrived}/batch={i}')}/held=true" for i in committed_ids(spark, arrived)]
    folders = [folder for folder in folders if exists(spark, folder)]
    return bool(folders) and not spark.read.schema("through int").parquet(*folders).where(F.col("through") < through).isEmpty()


def run_edge_stream(spark: SparkSession, node_stream: DataFrame, edge_stream: DataFrame, state_dir: str) -> None:
    """Process every available node and edge file; release edges whose endpoints arrived."""
    rows = edge_stream.select(*RAW_EDGE_COLS, "delivery_id")
    keys_log, arrived = f"{state_dir}/node_keys", f"{state_dir}/arrived_edges"

    def log_keys(batch: DataFrame, batch_id: int) -> None:
        commit_batch(batch.sparkSession, batch.distinct(), keys_log, batch_id)

    new_keys = node_stream.select(*RAW_NODE_KEY).where("nodelabel IS NOT NULL AND nodename IS NOT NULL")
    _run(new_keys, log_keys, state_dir, "node_keys").awaitTermination()
    through = max(committed_ids(spark, keys_log), default=-1)

    def commit(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        keys = committed(s, keys_log, new_keys.schema).select(*RAW_NODE_KEY).distinct()
        split = commit_batch(s, _split(batch, keys, through), arrived, batch_id, ["held"])
        _commit_released(s, split.where("NOT held").select(*rows.columns), state_dir, _AT_ONCE, batch_id)

    def commit_waited(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        released = commit_batch(s, batch, f"{state_dir}/released", batch_id)
        _commit_released(s, released, state_dir, _WAITED, batch_id)

    edges = _run(rows, commit, state_dir, "edges")
    run_node_stream(spark, node_stream, state_dir)  # edges to create need the node table
    edges.awaitTermination()
    if _waited_for(spark, arrived, through):
        held = file_stream(spark, f"{arrived}/batch=*/attempt-*/held=true/*.parquet", rows.schema)
        keys = file_stream(spark, f"{keys_log}/batch=*/attempt-*/*.parquet", new_keys.schema)
        _run(_held_until_delivered(held, keys), commit_waited, state_dir, "held_edges").awaitTermination()


def current_edges(spark: SparkSession, stored_nodes: DataFrame, stored_edges: DataFrame, state_dir: str) -> DataFrame:
    """The edge table: stored edges with released latest versions applied; creates need both
    endpoints in the node table that the streamed node versions produce."""
    node_table = current_nodes(spark, stored_nodes, state_dir)
    lat = latest_from_log(spark, [f"{state_dir}/{part}edge_changes" for part in (_AT_ONCE, _WAITED)], EDGE_KEY)
    return apply_edge_changes(stored_edges, edge_changes(lat, stored_edges, node_table))

