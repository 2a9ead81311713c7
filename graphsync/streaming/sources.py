"""Streaming sources and idempotent per-batch commits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphsync.sources.sinks import completed_attempt, list_names, write_step


def file_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files of a folder, a glob, or one Parquet file read as a stream, new files as
    they land."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if path.endswith(".parquet") and not any(ch in path for ch in "*?["):
        # A single file: a one-file glob under its folder.
        parent = path.rstrip("/").rsplit("/", 1)[0]
        return reader.option("basePath", parent).parquet(path[:-1] + "[" + path[-1] + "]")
    return reader.parquet(path)


def commit_batch(spark: SparkSession, df: DataFrame, folder: str, batch_id: int, partition_by=None) -> DataFrame:
    """Write one micro-batch's output to ``folder/batch=<id>`` once and return it.

    A batch replayed after a restart finds its committed output and writes nothing, so
    every batch lands exactly once; a write stopped half-way is never read.
    """
    return write_step(spark, lambda: df, f"{folder.rstrip('/')}/batch={batch_id}", partition_by)[1]


def committed_ids(spark: SparkSession, folder: str) -> list:
    """Batch ids with committed output under ``folder``, ascending."""
    ids = []
    for n in list_names(spark, folder):
        if n.startswith("batch=") and completed_attempt(spark, f"{folder}/{n}") is not None:
            ids.append(int(n.split("=", 1)[1]))
    return sorted(ids)


def committed(spark: SparkSession, folder: str, schema) -> DataFrame:
    """All committed batches of ``folder`` as one table, with the batch id as ``batch``."""
    paths = [completed_attempt(spark, f"{folder}/batch={i}") for i in committed_ids(spark, folder)]
    if not paths:
        return spark.createDataFrame([], schema).withColumn("batch", F.lit(None).cast("bigint"))
    batch = F.regexp_extract("_metadata.file_path", r"/batch=([0-9]+)/[^/]*/[^/]*$", 1)  # one scan, however many batches there are
    return spark.read.schema(schema).parquet(*paths).withColumn("batch", batch.cast("bigint"))
