"""Prepare a text corpus for training: filter, deduplicate, redact, mix and encode.

``run`` applies the stages to the table ``documents``. Each stage is written as Parquet and
read back by the next one. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from graphsync.llm import decision_lists, mixing, personal_data, pieces, simhash
from graphsync.llm.jobs import piece_model
from graphsync.sources.sinks import new_run_dir, write_and_read


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the learned quality rules keep."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return decision_lists.kept(docs, labels)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near-duplicates."""
    return simhash.keep_one_per_group(docs)


def personal_data_redacted(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return personal_data.redacted(docs)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix by source weights takes them."""
    return mixing.taken(docs)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sampled SentencePiece segmentations of every document."""
    return pieces.sampled(docs, piece_model())


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_duplicates),
    ("personal data", personal_data_redacted),
    ("source mix", source_mix),
    ("pieces", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The last stage's result over the table ``documents`` in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_run_dir(spark, "corpus-pipeline")
    for k, (_, stage) in enumerate(STAGES):
        docs = write_and_read(spark, stage(spark, docs, sf_dir), f"{folder}/stage-{k + 1}")
    return docs
