"""Secrets in texts: known forms, and strings that look random.

Strict patterns find assigned secrets, access keys and long hexadecimal strings. Other long
runs of letters and digits are judged by two character Markov models, one of random strings
and one of ordinary words and identifiers, trained from labelled samples: a run counts as a
secret if its log-likelihood ratio per character is high enough.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphsync.llm.text import apart_from, by_place, let, matches, sha256_of, span_names, whole, words

#: The last kind is what the Markov models find.
KINDS = ("assign", "access", "hex", "random")
ASSIGN, ACCESS, HEX, RANDOM = range(4)

_ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_ACCESS = "AKIA[A-Z0-9]{14,}+"
_HEX = "[0-9a-f]{16,}+"
_RUN = "A-Za-z0-9+/_=-"
#: Whole runs of 12 characters or more.
_LONG_RUN = rf"[{_RUN}](?<![{_RUN}][{_RUN}])[{_RUN}]{{11,}}+"
#: Least mean log-likelihood ratio (natural) of a character in a random string.
MIN_RATIO = 1.0
_CODES = 128  # characters beyond count as the last code


def with_known(docs: DataFrame) -> DataFrame:
    """``docs`` with ``base``, spans of the known forms, and ``runs``, long runs that overlap none."""
    text = whole(F.col("text"))
    assigned = F.filter(matches(text, _ASSIGN, ASSIGN), lambda s: F.length(F.regexp_extract(s["value"], _ASSIGN, 1)) >= 12)
    access = F.when(F.contains(text, F.lit("AKIA")), matches(text, _ACCESS, ACCESS)).otherwise(F.array())
    out = docs.withColumns({"base": F.concat(assigned, access, matches(text, _HEX, HEX)), "_runs": matches(text, _LONG_RUN, RANDOM)})
    return out.withColumn("runs", apart_from(F.col("_runs"), F.col("base"))).drop("_runs")


def samples(found: DataFrame, docs: DataFrame) -> DataFrame:
    """Labelled strings ``value`` and ``random``: what known forms hold, and all words of all texts."""
    secret = found.select(F.explode("base").alias("s")).select(F.regexp_extract("s.value", rf"[{_RUN}]+$", 0).alias("value"), F.lit(True).alias("random"))
    word = docs.select(F.explode(words(F.col("text"))).alias("value"), F.lit(False).alias("random"))
    # Long words with digits are what is to be judged, so they don't count as ordinary beforehand.
    return secret.unionByName(word.where(~F.col("value").rlike(f"{_HEX}|^(?=.*[0-9]).{{20}}")))


def _codes(value: Column) -> Column:
    return F.transform(F.split(value, ""), lambda c: F.least(F.ascii(c), F.lit(_CODES - 1)))


def learn(labelled: DataFrame) -> list:
    """Log-likelihood ratio, random to ordinary, of every pair of neighbouring characters.

    Equal strings are counted first, then the pairs, of which there are ``128 * 128`` for each
    label. Unseen pairs count as evenly likely in random strings and as rare in ordinary ones.
    """
    strings = labelled.where(F.length("value") > 1).groupBy("random", "value").agg(F.count(F.lit(1)).alias("n"))
    pairs = strings.select("random", "n", F.explode(let(_codes(F.col("value")), lambda c: F.zip_with(
        F.slice(c, F.lit(1), F.size(c) - 1), F.slice(c, F.lit(2), F.size(c) - 1), lambda a, b: a * _CODES + b))).alias("pair"))
    counts = {True: [0] * _CODES**2, False: [0] * _CODES**2}
    for r in pairs.groupBy("random", "pair").agg(F.sum("n").alias("count")).collect():
        counts[r["random"]][r["pair"]] = r["count"]
    ratios = []
    for a in range(_CODES):
        row = slice(a * _CODES, (a + 1) * _CODES)
        random, ordinary = counts[True][row], counts[False][row]
        n, m = sum(random), sum(ordinary)
        # 64 characters make up random strings; the even part of the mixture stands for those not sampled.
        ratios += [math.log(0.5 * x / max(n, 1) + (0.5 if n else 1.0) / 64) - math.log((y + 0.01) / (m + 0.01 * _CODES)) for x, y in zip(random, ordinary)]
    return ratios


def with_spans(found: DataFrame, ratios: list, min_ratio: float = MIN_RATIO) -> DataFrame:
    """``found`` with ``spans``: the known forms and the runs that look random."""
    table = F.from_json(F.lit("[" + ",".join(f"{x:.4f}" for x in ratios) + "]"), "array<float>")

    def looks_random(s: Column) -> Column:
        scored = F.aggregate(_codes(s["value"]), F.struct(F.lit(-1).alias("last"), F.lit(0.0).alias("sum")), lambda acc, c: F.struct(
            c.alias("last"), (acc["sum"] + F.when(acc["last"] < 0, 0.0).otherwise(F.get(F.col("_ratios"), acc["last"] * _CODES + c).cast("double"))).alias("sum")), lambda acc: acc["sum"])
        return scored > min_ratio * (F.length(s["value"]) - 1)

    return found.withColumn("_ratios", table).withColumn("spans", F.concat("base", F.filter("runs", looks_random))).drop("_ratios")


def summary(found: DataFrame) -> DataFrame:
    """Counts of the known forms, their digest and the names of all spans, by place."""
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{KINDS[kind]}")
    return found.select("doc_id", *map(count, range(3)), sha256_of(span_names(by_place(F.col("base")), KINDS)).alias("base_sha256"),
                        F.array_join(span_names(by_place(F.col("spans")), KINDS), ",").alias("spans"))
