"""Logged create, update and delete requests, applied to the stored graph in order.

Requests run drop by drop, and within a drop task by task (``TASKS``), so a drop creates and
deletes a key at most once each, however often that is asked for. All state is therefore kept
per key and drop: requests are summed up before any window, and no window holds more rows than
there are drops. Between two deletions of a key its first insert is the one that succeeds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from graphsync.functions.keys import any_null_part, no_null_part, stable_id
from graphsync.schema import EDGE, EDGE_KEY, NODE, NODE_KEY

#: Tasks in the order in which a drop's requests run.
TASKS = ("UpdateNodes", "InsertNodes", "UpdateEdges", "InsertEdges", "DeleteEdges", "DeleteNodes")
_FROM, _TO = EDGE_KEY[:2], EDGE_KEY[2:4]


def logged_requests(outbox: DataFrame, deletes: DataFrame) -> DataFrame:
    """Sent writes and delete requests as one table of requests."""
    task = F.when(F.col("entity") == "node", "DeleteNodes").when(F.col("entity") == "edge", "DeleteEdges")
    columns = ["task", "request_id", "delivery_id", *NODE_KEY, *EDGE_KEY, "properties", "timestamp"]
    return outbox.select(*columns).unionByName(deletes.withColumn("task", task).select(*columns[:-2]), allowMissingColumns=True)


def _first(task: str) -> Column:
    return F.min(F.when(F.col("task") == task, F.col("request_id")))


def _before(*keys) -> Window:
    return Window.partitionBy(*keys).orderBy("delivery_id").rowsBetween(Window.unboundedPreceding, -1)


def _with_ids(states: DataFrame, kind, prefix: str) -> DataFrame:
    """``id_before`` and ``id`` of a key: before a drop's inserts, and after them (null: absent).

    ``states`` has a row for each key and drop with ``inserted`` (the drop's first insert that
    can succeed), ``stored_id``, and ``era``, which grows with every deletion.
    """
    created = F.when(F.col("inserted").isNotNull(), F.struct("delivery_id", "inserted"))
    new = lambda c: F.when(c.isNotNull(), stable_id(prefix, *[F.col(k) for k in kind.key], c["inserted"].cast("string")))
    stored = F.when(F.col("era") == 0, F.col("stored_id"))
    era = [*kind.key, "era"]
    return states.withColumns({
        "_old": F.min(created).over(_before(*era)),
        "_now": F.min(created).over(Window.partitionBy(*era).orderBy("delivery_id").rowsBetween(Window.unboundedPreceding, 0)),
    }).withColumns({"id_before": F.coalesce(stored, new(F.col("_old"))), "id": F.coalesce(stored, new(F.col("_now")))}).drop("_old", "_now")


def node_states(requests: DataFrame, nodes: DataFrame) -> DataFrame:
    """Each requested node key and edge endpoint in each drop that names it: ids, and ``deletions`` before it."""
    asked = requests.where(F.col("task").endswith("Nodes")).groupBy("delivery_id", *NODE_KEY).agg(
        _first("InsertNodes").alias("inserted"), _first("DeleteNodes").alias("deleted"))
    on_edges = requests.where(F.col("task").endswith("Edges"))
    ends = [on_edges.select("delivery_id", *[F.col(c).alias(k) for c, k in zip(end, NODE_KEY)]) for end in (_FROM, _TO)]
    named = ends[0].unionByName(ends[1]).distinct()
    states = asked.unionByName(named, allowMissingColumns=True).where(no_null_part(NODE_KEY)).groupBy("delivery_id", *NODE_KEY).agg(
        F.min("inserted").alias("inserted"), F.min("deleted").alias("deleted"))
    states = states.withColumn("era", F.count("deleted").over(_before(*NODE_KEY)))
    states = states.join(nodes.select(*NODE_KEY, F.col("nodeId").alias("stored_id")), list(NODE_KEY), "left")
    states = _with_ids(states, NODE, "n-")
    # Only the deletion of a node that is there takes its edges along.
    took = F.when(F.col("deleted").isNotNull() & F.col("id").isNotNull(), 1)
    return states.withColumn("deletions", F.count(took).over(_before(*NODE_KEY)))


def edge_states(requests: DataFrame, edges: DataFrame, node_table: DataFrame) -> DataFrame:
    """Each requested edge key in each drop that names it: ids, and whether both ends are there (``joined``)."""
    states = requests.where(F.col("task").endswith("Edges")).where(no_null_part(EDGE_KEY)).groupBy(
        "delivery_id", *EDGE_KEY).agg(_first("InsertEdges").alias("inserted"), _first("DeleteEdges").alias("deleted"))
    for end, name in ((_FROM, "from"), (_TO, "to")):
        at = node_table.select("delivery_id", *[F.col(k).alias(c) for c, k in zip(end, NODE_KEY)], F.col("id").alias(f"_{name}"), F.col("deletions").alias(f"_{name}_era"))
        states = states.join(at, ["delivery_id", *end], "left")
    joined = F.col("_from").isNotNull() & F.col("_to").isNotNull()
    states = states.withColumns({"joined": joined, "inserted": F.when(joined, F.col("inserted"))})
    states = states.withColumn("era", F.count("deleted").over(_before(*EDGE_KEY)) + F.col("_from_era") + F.col("_to_era"))
    states = states.join(edges.select(*EDGE_KEY, F.col("edgeId").alias("stored_id")), list(EDGE_KEY), "left")
    return _with_ids(states, EDGE, "e-").withColumnsRenamed({"_from": "nodeIdFrom", "_to": "nodeIdTo"})


def acknowledged(requests: DataFrame, states: DataFrame, kind) -> DataFrame:
    """The requests on one kind of entity with ``status``, ``statusMessage`` and the entity's id."""
    insert, update, delete = (F.col("task").startswith(t) for t in ("Insert", "Update", "Delete"))
    columns = ["inserted", "deleted", "id_before", "id", *(["joined", "nodeIdFrom", "nodeIdTo"] if kind is EDGE else [])]
    both = F.coalesce(F.col("joined"), F.lit(False)) if kind is EDGE else F.lit(True)
    first = lambda c: F.coalesce(F.col("request_id") == F.col(c), F.lit(False))
    message = (
        F.when(any_null_part(kind.key), "null_key")
        .when(insert & ~both, "missing_endpoint")
        .when(insert & ~(first("inserted") & F.col("id_before").isNull()), "already_exists")
        .when(update & F.col("id_before").isNull(), "not_found")
        .when(delete & ~(first("deleted") & F.col("id").isNotNull()), "not_found")
    )
    own = requests.where(F.col("task").endswith("Nodes" if kind is NODE else "Edges"))
    return own.join(states.select("delivery_id", *kind.key, *columns), ["delivery_id", *kind.key], "left").withColumn("statusMessage", message).withColumns({
        "status": F.when(F.col("statusMessage").isNull(), "SUCCESS").otherwise("FAILURE"),
        kind.id_col: F.when(F.col("statusMessage").isNull(), F.when(update, F.col("id_before")).otherwise(F.col("id"))),
    })


def _last_writes(acks: DataFrame, kind) -> DataFrame:
    """What the last successful request on each key left: ``_new`` (``deleted`` or the new row) and its drop."""
    order = F.struct("delivery_id", F.array_position(F.array(*map(F.lit, TASKS)), F.col("task")), "request_id")
    ends = ["nodeIdFrom", "nodeIdTo"] if kind is EDGE else []
    new = F.struct(F.col("task").startswith("Delete").alias("deleted"), "delivery_id", kind.id_col, "properties", "timestamp", *ends)
    return acks.where(F.col("status") == "SUCCESS").groupBy(*kind.key).agg(F.max_by(new, order).alias("_new"))


def _merged(stored: DataFrame, last: DataFrame, kind) -> DataFrame:
    columns = [c for c in kind.stored_cols if c not in kind.key]
    old = stored.select(*kind.key, F.struct(*columns).alias("_old"))
    value = lambda c: F.when(F.col("_new").isNotNull(), F.col(f"_new.{c}")).otherwise(F.col(f"_old.{c}")).alias(c)
    rows = old.join(last, list(kind.key), "full").where(~F.coalesce(F.col("_new.deleted"), F.lit(False)))
    return rows.select(*kind.key, *map(value, columns), F.col("_new.delivery_id").alias("_written"))


def nodes_after(nodes: DataFrame, acks: DataFrame) -> DataFrame:
    """The node table after all requests."""
    return _merged(nodes, _last_writes(acks, NODE), NODE).select(*NODE.stored_cols)


def edges_after(edges: DataFrame, acks: DataFrame, node_acks: DataFrame) -> DataFrame:
    """The edge table after all requests, without edges of nodes deleted since their last write."""
    gone = node_acks.where((F.col("task") == "DeleteNodes") & (F.col("status") == "SUCCESS")).groupBy(*NODE_KEY).agg(F.max("delivery_id").alias("_gone"))
    rows = _merged(edges, _last_writes(acks, EDGE), EDGE)
    for end in (_FROM, _TO):
        rows = rows.join(gone.withColumnsRenamed(dict(zip(NODE_KEY, end))), list(end), "left").where(
            F.col("_gone").isNull() | F.coalesce(F.col("_gone") < F.col("_written"), F.lit(False))).drop("_gone")
    return rows.select(*EDGE.stored_cols)


def summary(acks: DataFrame) -> DataFrame:
    """Successes, failures and overall status of each task; ``SUCCESS`` means that none failed."""
    count = lambda status: F.count(F.when(F.col("status") == status, 1))
    return acks.groupBy("task").agg(count("SUCCESS").alias("successCount"), count("FAILURE").alias("failureCount")).withColumn(
        "status", F.when(F.col("failureCount") == 0, "SUCCESS").otherwise("FAILURE"))
