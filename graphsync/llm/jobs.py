"""Ready-to-run jobs over a folder with the tables ``documents``, ``labels`` and ``pages``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphsync.llm import decision_lists, katz, lexical_search, mixing, personal_data, pieces, secrets, simhash, toxicity, warc, whitening
from graphsync.llm.text import fold, whole
from graphsync.llm.token_counts import n_tokens
from graphsync.sources.sinks import new_run_dir, write_and_read


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def piece_model() -> str:
    """The SentencePiece file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def byte_tokenizer() -> str:
    """The byte-pair vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def toxicity_scores(spark: SparkSession, base_dir: str, folds: int = 5) -> DataFrame:
    """Toxicity of every document. One fold of the labels is held out, to measure it on."""
    docs, held_out = _table(spark, base_dir, "documents"), fold(F.col("doc_id"), folds) == 0
    model = toxicity.learn(docs, _table(spark, base_dir, "labels").where(~held_out))
    return toxicity.scored(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")


def language_model_scores(spark: SparkSession, base_dir: str, folds: int = 7, fold_out: int = 2) -> DataFrame:
    """Probability of every document under a model of all documents outside one fold."""
    docs, held_out = _table(spark, base_dir, "documents"), fold(F.col("doc_id"), folds) == fold_out
    model = katz.learn(docs.where(~held_out))
    return katz.scored(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.total).cast("bigint").alias("train_tokens"), "base_score", "score")


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents the learned quality rules keep, with the counts behind it."""
    out = decision_lists.judged(_table(spark, base_dir, "documents"), _table(spark, base_dir, "labels"))
    return out.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule")


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    out = simhash.near_duplicates(_table(spark, base_dir, "documents"))
    return out.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document a mix by source weights takes."""
    out = mixing.mixed(_table(spark, base_dir, "documents"))
    return out.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where personal data stands in every document."""
    found = personal_data.with_candidates(_table(spark, base_dir, "documents")).select("doc_id", "base", "more")
    found = write_and_read(spark, found, f"{new_run_dir(spark, 'personal-data')}/found")
    return personal_data.summary(personal_data.with_spans(found, personal_data.learn(found)))


def secret_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where secrets stand in every document."""
    docs = _table(spark, base_dir, "documents")
    found = write_and_read(spark, secrets.with_known(docs).select("doc_id", "base", "runs"), f"{new_run_dir(spark, 'secrets')}/found")
    return secrets.summary(secrets.with_spans(found, secrets.learn(secrets.samples(found, docs))))


def sampled_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two different sampled SentencePiece segmentations of every document."""
    return pieces.sampled(_table(spark, base_dir, "documents"), piece_model())


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all pages as web archives, and list their records as the archives hold them."""
    archives = warc.write(_table(spark, base_dir, "pages"), new_run_dir(spark, "archived-pages"))
    return warc.read(archives, with_payload=False).drop("payload")


def token_counts(spark: SparkSession, base_dir: str, limit: int = 512) -> DataFrame:
    """Number of tokens of every document, and whether it exceeds a model's context."""
    docs = _table(spark, base_dir, "documents").select("doc_id", F.octet_length(whole(F.col("text"))).cast("bigint").alias("n_bytes"), n_tokens(F.col("text"), byte_tokenizer()).alias("n_tokens"))
    return docs.withColumn("over_limit", F.col("n_tokens") > limit)


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Uncorrelated components of every embedding, one row for each, with how well they are whitened."""
    rows = _table(spark, base_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector")).where(whitening.usable(F.col("vector")))
    model = whitening.learn(rows)
    if model is None:
        return rows.selectExpr("vec_id", "1 AS component", "0L AS n", "0L AS deviation", "0D AS whitened", "0D AS explained", "0D AS identity_error").limit(0)
    out = rows.select("vec_id", model.apply(F.col("vector")).alias("w")).select("vec_id", "w.*")
    error = whitening.identity_error(out)
    out = out.select("vec_id", F.expr("try_cast(deviation AS bigint)").alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
    return out.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("bigint").alias("n"), "deviation", "whitened",
        F.get(F.array(*map(F.lit, model.explained)), F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))


def best_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 50 documents that match every benchmark item best."""
    return lexical_search.ranked(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))
