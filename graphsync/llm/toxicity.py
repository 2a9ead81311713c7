"""Toxic passages by maximum-scoring segments.

Every token gets a score: its log-odds between toxic and other texts, shrunk towards what all
texts have by a Dirichlet prior (Monroe, Colaresi and Quinn, "Fightin' Words", 2008). A linear
scan finds all maximal-scoring segments of a text (Ruzzo and Tompa, 1999). How high a segment
scores by chance in a text of a given length follows an extreme-value law (Karlin and Altschul,
1990), which makes scores of short and long texts comparable; segments beyond chance are toxic
passages, and a text's score comes from all of them together.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphsync.llm.text import whole

#: Labelled texts to learn from, at most (chosen by a hash of their id).
MAX_LABELLED = 20_000
#: Words of the prior, spread over tokens as they occur in all labelled texts.
PRIOR_WORDS = 500.0
#: What every token has in the prior at least.
LEAST_PRIOR = 0.5
#: Tokens that tell toxic texts apart: least number of toxic texts with it, and least z-score.
MIN_TEXTS, MIN_Z = 3, 3.0
#: A segment is a toxic passage if fewer than this many score as high by chance in its text.
MAX_EXPECTED = 0.05

_TOKEN = r"[\p{L}\p{N}]+"
_TOKEN_PY = re.compile(r"[^\W_]+")
SCHEMA = "doc_id bigint, score double, passages array<struct<start:int,end:int,score:double>>"


@dataclass(frozen=True)
class Model:
    """Token scores; all other tokens score ``other``. ``decay`` and ``scale`` are the law's
    lambda and K; ``slope`` and ``shift`` turn surprise into a chance of being toxic."""

    scores: dict
    other: float
    decay: float
    scale: float
    slope: float = 1.0
    shift: float = 0.0

    def segments(self, tokens: list) -> list:
        """All maximal-scoring segments as ``(first token, end token, score)``.

        Segments start and end at tokens with a positive score, so only those are visited. Each
        open segment is linked to the nearest one before it that starts at a lower total; the
        search for a partner follows these links, which keeps the scan linear.
        """
        get, total, at, open_, lower = self.scores.get, 0.0, 0, [], []
        for i, s in [(i, s) for i, t in enumerate(tokens) if (s := get(t)) is not None]:
            left = total + (i - at) * self.other
            total, at = left + s, i + 1
            if s <= 0:
                continue
            new, k = (i, i + 1, left, total), len(open_) - 1  # with the running totals before and after it
            while True:
                while k >= 0 and open_[k][2] >= new[2]:
                    k = lower[k]
                if k < 0 or open_[k][3] >= new[3]:
                    open_.append(new)
                    lower.append(k)
                    break
                new, before = (open_[k][0], new[1], open_[k][2], new[3]), lower[k]
                del open_[k:], lower[k:]
                k = before
        return [(a, b, after - before) for a, b, before, after in open_]

    def surprise(self, segments: list, n: int) -> float:
        """Log of how much the segments of a text of ``n`` tokens exceed chance, summed up."""
        expected = [math.log(self.scale * max(n, 1)) - self.decay * s for *_, s in segments]
        return sum(max(0.0, -e) for e in expected) if expected else 0.0

    def score(self, surprise: float) -> float:
        return 1 / (1 + math.exp(-max(-50.0, min(50.0, self.slope * surprise + self.shift))))


def _chance_law(scores: np.ndarray, shares: np.ndarray) -> tuple:
    """Lambda, the positive root of sum(share * exp(lambda * score)) = 1, and an upper bound for K."""
    low, high = 0.0, 1.0
    while (shares * np.exp(high * scores)).sum() < 1:
        high *= 2
    for _ in range(80):
        middle = (low + high) / 2
        low, high = (middle, high) if (shares * np.exp(middle * scores)).sum() < 1 else (low, middle)
    return high, max(1e-9, float(shares[scores > 0].sum()))


def _calibrated(surprise: np.ndarray, toxic: np.ndarray) -> tuple:
    """Slope and shift of a logistic curve from surprise to label, by Newton's method."""
    x, w = np.column_stack([surprise, np.ones(len(surprise))]), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w = w - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2), x.T @ (p - toxic) + 0.01 * w)
    return max(0.0, float(w[0])), float(w[1])


def learn(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> Model:
    """A model from the texts of ``docs`` that ``labels`` marks in the column ``toxic``.

    At most ``max_labelled`` labels are used. Labels without id or mark are left out, and of
    repeated ones the highest counts. Without texts of both kinds every text scores alike.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    words = texts.select("toxic", F.explode(F.array_distinct(F.regexp_extract_all(F.lower(whole(F.col("text"))), F.lit(_TOKEN), F.lit(0)))).alias("token"))
    counts = words.groupBy("token").agg(F.sum("toxic").alias("a"), F.sum(1 - F.col("toxic")).alias("b"))
    sums = counts.agg(F.sum("a").alias("a"), F.sum("b").alias("b")).first()
    if not sums["a"] or not sums["b"]:
        return Model({}, -1.0, 1.0, 1.0, 0.0, -5.0 if not sums["a"] else 5.0)
    prior = LEAST_PRIOR + PRIOR_WORDS * (F.col("a") + F.col("b")) / (sums["a"] + sums["b"])
    odds = lambda n, total: F.log((F.col(n) + prior) / (total + PRIOR_WORDS - F.col(n) - prior))
    scored = counts.withColumn("score", odds("a", sums["a"]) - odds("b", sums["b"])).withColumn(
        "z", F.col("score") / F.sqrt(1 / (F.col("a") + prior) + 1 / (F.col("b") + prior)))
    telling = scored.where((F.col("a") >= MIN_TEXTS) & (F.col("z") >= MIN_Z)).orderBy("token").collect()
    if not telling:
        return Model({}, -1.0, 1.0, 1.0, 0.0, math.log(sums["a"] / sums["b"]))
    scores = {r["token"]: float(r["score"]) for r in telling}
    # Chance is what texts that aren't toxic look like; unseen tokens count as one in a text there.
    shares = np.array([(r["b"] + 0.5) / sums["b"] for r in telling])
    values = np.array(list(scores.values()))
    other = -max(0.05, 2 * float((shares * values).sum()))
    decay, scale = _chance_law(np.append(values, other), np.append(shares, 1 - shares.sum()))
    model = Model(scores, other, decay, scale)
    fitted = _scan(texts.select("doc_id", "text", "toxic"), model).toPandas()
    slope, shift = _calibrated(fitted["surprise"].to_numpy(), fitted["toxic"].to_numpy())
    return Model(scores, other, decay, scale, slope, shift)


def _scan(texts: DataFrame, model: Model) -> DataFrame:
    """Surprise and label of labelled texts, of which there are at most ``MAX_LABELLED``."""
    @F.pandas_udf("double")
    def surprise(column: pd.Series) -> pd.Series:
        split = [_TOKEN_PY.findall((t or "").lower()) for t in column]
        return pd.Series([model.surprise(model.segments(t), len(t)) for t in split], dtype=float)

    return texts.select(F.col("toxic").cast("double").alias("toxic"), surprise("text").alias("surprise"))


def scored(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``score`` from 0 to 1 and the toxic ``passages`` (code points, end exclusive) of every row.

    Null and empty texts have no passage and get the score of a text without toxic tokens.
    """
    def scan(frames):
        for frame in frames:
            out = []
            for text in frame["text"]:
                text = text or ""
                # Lower-casing can change a text's length; such texts keep their case for the places.
                lower = text.lower()
                tokens = _TOKEN_PY.findall(lower)
                found = model.segments(tokens)
                passages = []
                high = [s for s in found if math.log(model.scale * len(tokens)) - model.decay * s[2] < math.log(MAX_EXPECTED)]
                if high:
                    places = [m.span() for m in _TOKEN_PY.finditer(lower if len(lower) == len(text) else text)]
                    passages = [{"start": places[a][0], "end": places[min(b, len(places)) - 1][1], "score": s} for a, b, s in high if a < len(places)]
                out.append((model.score(model.surprise(found, len(tokens))), passages))
            yield pd.DataFrame({"doc_id": frame["doc_id"], "score": [x[0] for x in out], "passages": [x[1] for x in out]})

    return docs.select("doc_id", "text").mapInPandas(scan, SCHEMA)
