"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A text's fingerprint holds the majority bit of its shingles' 64-bit hashes. Fingerprints at a
Hamming distance of at most two are linked, and documents are grouped by what links reach.

Links are found with multi-index hashing (Norouzi, Punjani and Fleet, "Fast Search in Hamming
Space with Multi-Index Hashing", CVPR 2012). Fingerprints are cut into two segments of 32
bits, with one table for each. Two fingerprints that differ in two bits or fewer are equal in
the second segment or differ in one bit at most in the first. So each fingerprint looks up
its second segment and the ball of radius one around its first, and complete distances decide.
A crowded table entry, such as that of a large group of near copies, isn't paired up: its
fingerprints meet at shared neighbours instead (see ``_crowded_links``).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from graphsync.llm.text import packed, whole
from graphsync.operators.graph import component_roots
from graphsync.sources.sinks import new_run_dir, write_and_read

#: Bits by which linked fingerprints may differ.
MAX_DISTANCE = 2
#: Words in a shingle.
SHINGLE_WORDS = 3
#: Table entries with more fingerprints than this are linked by shared neighbours.
CROWDED = 32
SEED = 42


def fingerprint_of(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit fingerprint: a bit is set if it is set in over half the shingle hashes.

    A-Z are lower-cased. A text of fewer words than a shingle is one shingle; without any
    word the fingerprint is zero.
    """
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    n = max(1, len(tokens) - shingle_words + 1)
    ends = np.cumsum([len(t) + 1 for t in tokens])
    starts = [0, *ends[: n - 1].tolist()]
    stops = (ends[min(shingle_words, len(tokens)) - 1 :] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, stops)], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for part in range(0, n, 65536):  # very long texts in pieces of 4 MB
        ones += np.unpackbits(hashes[part : part + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<i8")[0])


def with_fingerprint(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, *more: Column) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (bigint) of every row, and ``more`` columns."""

    @F.pandas_udf(T.LongType())
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(t, shingle_words) for t in texts], dtype="int64")

    return docs.select("doc_id", fingerprint("text").alias("fingerprint"), *more)


def _bits(first: int):
    """The single bits from ``first`` to 63, as an array of bigint."""
    return F.array(*[F.lit(int(np.uint64(1 << i).astype(np.int64))) for i in range(first, 64)])


def _segment(fp, k: int):
    return (F.shiftrightunsigned(fp, 32) if k == 0 else fp.bitwiseAND(F.lit(0xFFFFFFFF))).alias("key")


def links(fingerprints: DataFrame) -> DataFrame:
    """Pairs ``(v, u)`` that connect all distinct fingerprints within ``MAX_DISTANCE`` bits.

    ``fingerprints`` has distinct values in the column ``fp``. Within crowded entries a pair
    may be connected through a third fingerprint that is linked to both.
    """
    fp = F.col("fp")
    entry = lambda k, key: F.struct(F.lit(k).alias("segment"), key.alias("key"))
    exact = [entry(k, _segment(fp, k)) for k in (0, 1)]
    table = fingerprints.select("fp", F.explode(F.array(*exact)).alias("at")).select("fp", "at.segment", "at.key")
    # Of two keys one bit apart, the one with that bit set clears it and finds the other.
    cleared = F.transform(
        F.filter(_bits(32), lambda bit: fp.bitwiseAND(bit) != 0), lambda bit: entry(0, _segment(fp.bitwiseXOR(bit), 0)))
    probes = fingerprints.select("fp", F.explode(F.concat(F.array(*exact), cleared)).alias("at")).select(
        F.col("fp").alias("v"), "at.segment", "at.key")
    crowded = table.groupBy("segment", "key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > CROWDED).select(
        "segment", "key", F.lit(True).alias("crowded"))
    sized = table.join(crowded, ["segment", "key"], "left")
    near = probes.join(sized.where(F.col("crowded").isNull()), ["segment", "key"]).where(
        (F.col("v") != F.col("fp")) & (F.bit_count(F.col("v").bitwiseXOR(F.col("fp"))) <= MAX_DISTANCE)
    ).select("v", F.col("fp").alias("u"))
    return near.unionByName(_crowded_links(probes.join(crowded, ["segment", "key"], "left_semi").select(F.col("v").alias("fp")).distinct()))


def _crowded_links(fingerprints: DataFrame) -> DataFrame:
    """Link fingerprints through the values at most one bit away from them.

    Two fingerprints differ in at most two bits exactly if such a value is common to both. At
    most 65 fingerprints lie around any value, so no group grows with the data, and each is
    linked to the smallest of its group only.
    """
    around = F.concat(F.array("fp"), F.transform(_bits(0), lambda bit: F.col("fp").bitwiseXOR(bit)))
    at = fingerprints.select("fp", F.explode(around).alias("value"))
    return at.groupBy("value").agg(F.collect_list("fp").alias("fps")).where(F.size("fps") > 1).select(
        F.explode("fps").alias("v"), F.array_min("fps").alias("u")).where(F.col("v") != F.col("u")).distinct()


def _components(prints: DataFrame, first: Column) -> tuple:
    """``(fp, root)`` of every fingerprint in ``prints``, and for every root the least ``first`` of its rows."""
    # One row per fingerprint: a large group of copies counts once from here on.
    distinct = prints.groupBy(F.col("fingerprint").alias("fp")).agg(F.min(first).alias("first"))
    roots = component_roots(links(distinct.select("fp")))
    rooted = distinct.join(roots.withColumnRenamed("v", "fp"), "fp", "left").select(
        "fp", "first", F.coalesce("root", "fp").alias("root"))
    return rooted.select("fp", "root"), rooted.groupBy("root").agg(F.min("first").alias("first"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (bigint) and ``component_id`` for every row of ``docs``.

    ``component_id`` is the smallest doc_id that links reach, the row's own included. Equal
    texts share a fingerprint and so a component; texts without words form one of their own
    with everything that is linked to fingerprint zero. A null doc_id is kept and takes part,
    but names a component only if no other id does. An empty table gives no rows.
    """
    spark = docs.sparkSession
    prints = write_and_read(spark, with_fingerprint(docs, shingle_words), f"{new_run_dir(spark, 'simhash')}/fingerprints")
    rooted, firsts = _components(prints, F.col("doc_id"))
    of_print = rooted.join(firsts, "root").select(F.col("fp").alias("fingerprint"), F.col("first").alias("component_id"))
    return prints.join(of_print, "fingerprint").select("doc_id", "fingerprint", "component_id")


def _row_key() -> Column:
    """Digest of a row's id and text. Ids may be missing or repeated, so they don't tell rows apart."""
    return F.unhex(F.md5(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(" "), whole(F.col("text")))))


def keep_one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The document with the smallest id of every group of near-duplicates, columns as given.

    A group without any id keeps one document too, and so does each of several groups that
    share an id. Of repeated rows one stays.
    """
    spark = docs.sparkSession
    prints = with_fingerprint(docs, shingle_words, _row_key().alias("key"))
    prints = write_and_read(spark, prints, f"{new_run_dir(spark, 'simhash')}/fingerprints")
    _, firsts = _components(prints, F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "key"))
    keep = firsts.select(F.col("first.key").alias("_key"), F.col("root").alias("_root"))
    rows = packed(docs, "doc_id", "text").select(_row_key().alias("_key"), "_row")
    return rows.join(keep, "_key").dropDuplicates(["_root"]).select("_row.*")
