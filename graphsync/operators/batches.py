"""Cutting change sets into bounded write batches without a global ordering.

Records are spread over ``buckets`` parallel buckets by a hash of their key; inside a
bucket a window numbers them in key order and every ``batch_size`` consecutive records
form a batch. A task with n records therefore uses at most ``ceil(n / batch_size) +
buckets`` batches, and no step ever orders all records in one partition. The batch label
is ``task code * 2**48 + bucket * 2**32 + sequence``, so labels are unique across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from graphsync.schema import BATCH_SIZE

#: Parallel buckets unless a job is told otherwise; enough for some 60 million records.
DEFAULT_BUCKETS = 64
# Write tasks in sending order; their position is the task code in batch labels.
TASKS = ("UpdateNodes", "InsertNodes", "UpdateEdges", "InsertEdges")


def assign_batches(df: DataFrame, key, task_col: str = "task", batch_size: int = BATCH_SIZE,
                   buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add ``bucket`` and ``batch`` (BIGINT) to records, batches of at most ``batch_size``
    records of one task."""
    key = list(key)
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in key]), F.lit(buckets))
    w = Window.partitionBy(task_col, "bucket").orderBy(*key)
    seq = F.floor((F.row_number().over(w) - 1) / F.lit(batch_size)).cast("bigint")
    code = F.lit(0)
    for i, t in enumerate(TASKS, start=1):
        code = F.when(F.col(task_col) == t, F.lit(i)).otherwise(code)
    return (
        df.withColumn("bucket", bucket.cast("bigint"))
        .withColumn("batch", code.cast("bigint") * F.lit(2**48) + F.col("bucket") * F.lit(2**32) + seq)
    )
