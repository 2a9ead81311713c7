"""Tables laid out by a hash of their key, of which a merge rewrites only what it touches.

Rows lie in buckets by key hash, one folder each. A merge reads the buckets that its changes
fall into, writes these anew and then adds a version: a small file that names the folder of every
bucket. Untouched buckets keep their files, and earlier versions stay readable. A merge that was
stopped has added no version, and a version is added once: doing it again changes nothing.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from graphsync.sources.sinks import list_names, read_text, write_table, write_text

#: Rows of a new table for each bucket, about.
ROWS_PER_BUCKET = 500_000


def bucket_of(key, buckets: int) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(buckets)).cast("int")


def _version(spark: SparkSession, folder: str, version: int | None = None) -> dict:
    version = last_version(spark, folder) if version is None else version
    return json.loads(read_text(spark, f"{folder}/versions/{version}"))


def last_version(spark: SparkSession, folder: str) -> int | None:
    """The newest version, or None where there is no table."""
    return max((int(n) for n in list_names(spark, f"{folder}/versions") if n.isdigit()), default=None)


def _write(spark: SparkSession, rows: DataFrame, folder: str, about: dict, version: int) -> None:
    """Write whole buckets and add the version that has them in place of their earlier files."""
    run = uuid.uuid4().hex
    bucket = rows.withColumn("_bucket", bucket_of(about["key"], about["buckets"]))
    write_table(bucket.repartition("_bucket"), f"{folder}/data/{run}", ["_bucket"])
    written = {n.split("=")[1]: run for n in list_names(spark, f"{folder}/data/{run}") if n.startswith("_bucket=")}
    write_text(spark, f"{folder}/versions/{version}", json.dumps(about | {"runs": about["runs"] | written}))


def create(spark: SparkSession, rows: DataFrame, key, folder: str, buckets: int | None = None) -> None:
    """Write ``rows`` as version 0 of a new table.

    The number of buckets stays as it is. By default it follows from the number of rows; give
    a larger one for a table that will grow many times over.
    """
    buckets = buckets or -(-rows.count() // ROWS_PER_BUCKET) or 1
    _write(spark, rows, folder, {"key": list(key), "buckets": buckets, "schema": rows.schema.jsonValue(), "runs": {}}, 0)


def _rows(spark: SparkSession, folder: str, about: dict, buckets) -> DataFrame:
    schema = T.StructType.fromJson(about["schema"])
    paths = [f"{folder}/data/{about['runs'][b]}/_bucket={b}" for b in buckets if b in about["runs"]]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def read(spark: SparkSession, folder: str, version: int | None = None) -> DataFrame:
    """The table as of a version, by default the newest."""
    about = _version(spark, folder, version)
    return _rows(spark, folder, about, about["runs"])


def merge(spark: SparkSession, folder: str, changes: DataFrame, apply: Callable[[DataFrame], DataFrame], version: int) -> None:
    """Add ``version``: in the buckets that ``changes`` has keys of, the rows are ``apply(rows)``.

    ``changes`` is read twice, so pass a written table. ``apply`` gets and returns whole buckets
    and may only touch keys of ``changes``.
    """
    last = last_version(spark, folder)
    if version <= last:
        return
    about = _version(spark, folder, last)
    touched = [str(r[0]) for r in changes.select(bucket_of(about["key"], about["buckets"])).distinct().collect()]
    rows = apply(_rows(spark, folder, about, touched))
    _write(spark, rows, folder, about | {"runs": {b: run for b, run in about["runs"].items() if b not in touched}}, version)
