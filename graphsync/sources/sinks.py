"""Writing table versions.

Parquet has no MERGE or DELETE, and overwriting a path that the plan reads destroys the
data. Every job therefore writes complete new versions into fresh folders with mode
``errorifexists`` and leaves its inputs untouched. Folders live under the session's
``spark.checkpoint.dir`` (the cluster's shared folder); where that is unset the Spark SQL
warehouse folder is used instead.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job output: ``spark.checkpoint.dir``, else the warehouse folder."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
        spark.sparkContext.setCheckpointDir(f"{root.rstrip('/')}/graphsync-checkpoints")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/graphsync/{job}/run-{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str, partition_by=None) -> None:
    """Write ``df`` as Parquet to a new folder; fails if the folder exists."""
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Parquet folder was fully committed (Spark wrote its ``_SUCCESS`` marker)."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small marker file once: written beside, then renamed into place.

    Markers are never replaced; progress is recorded by adding new markers.
    """
    fs, p = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if not fs.rename(tmp, p):
        raise FileExistsError(path)


def read_text(spark: SparkSession, path: str):
    """Content of a small marker file, or None when it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def list_names(spark: SparkSession, path: str) -> list:
    """Names of the entries of a folder; empty when it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p)]


def completed_attempt(spark: SparkSession, step_dir: str):
    """Path of a fully committed attempt under ``step_dir``, or None."""
    names = sorted(n for n in list_names(spark, step_dir) if n.startswith("attempt-"))
    for n in names:
        path = f"{step_dir.rstrip('/')}/{n}"
        if is_complete(spark, path):
            return path
    return None


def read_back(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a folder written by ``write_table`` with the schema it was written with (an
    empty result has no data files to infer a schema from)."""
    return spark.read.schema(schema).parquet(path)


def write_and_read(spark: SparkSession, df: DataFrame, path: str, partition_by=None) -> DataFrame:
    """Write ``df`` to a new folder and return the written table, lineage cut."""
    write_table(df, path, partition_by)
    return read_back(spark, path, df.schema)


def write_step(spark: SparkSession, df_factory, step_dir: str, partition_by=None):
    """Write one step of a job once, resuming after a stop.

    If an earlier run already committed this step, its output is reused (jobs are
    deterministic, so it equals what would be written now). Otherwise the DataFrame from
    ``df_factory()`` is written to a fresh attempt folder. An attempt that was stopped
    half-way stays behind uncommitted and is never read. Returns the committed path and
    the committed table.
    """
    df = df_factory()
    done = completed_attempt(spark, step_dir)
    if done is not None:
        return done, read_back(spark, done, df.schema)
    path = f"{step_dir.rstrip('/')}/attempt-{uuid.uuid4().hex}"
    write_table(df, path, partition_by)
    return path, read_back(spark, path, df.schema)
