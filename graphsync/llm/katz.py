"""Language-model scores of texts by Katz backoff.

N-gram counts of the training texts are discounted by Good-Turing estimates, and what that
frees in each context goes to words not seen there, in proportion to the next shorter context
(Katz, "Estimation of Probabilities from Sparse Data", 1987). Backoff weights make the
probabilities of every context sum to one exactly. The lowest order counts every word once more
than seen, and all unknown words as one.

The model is a Parquet table for each order, partitioned by ranges of the context's hash. Texts
are scored by joins, from the longest context down, each on the tokens that the one before
didn't know.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphsync.llm.text import let, whole, words
from graphsync.sources.sinks import new_run_dir, write_and_read

#: Longest n-grams.
ORDER = 2
#: Counts up to this are discounted.
MAX_DISCOUNTED = 5
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Hash of the end token and of what stands before a text; no word hashes the white space in them.
_END, _START = "\nend", "\nstart"


def tokens(text: Column) -> Column:
    """Hashes of a text's words, A-Z in lower case, then of one end token."""
    found = words(F.translate(whole(text), _UPPER, _LOWER))
    return F.concat(F.transform(found, lambda w: F.xxhash64(w)), F.array(F.xxhash64(F.lit(_END))))


def _grams(order: int):
    """Each token with the hashes of its contexts of one word less than ``order`` and fewer."""
    def context(t: Column, i: Column, n: int) -> Column:
        return F.xxhash64(*[F.coalesce(F.when(i >= k, F.get(t, i - k)), F.xxhash64(F.lit(_START))) for k in range(1, n)])

    return lambda t: F.transform(t, lambda w, i: F.struct(w.alias("word"), *[context(t, i, n).alias(f"context{n}") for n in range(2, order + 1)]))


def _positions(docs: DataFrame, order: int, *keep) -> DataFrame:
    return docs.select(*keep, F.explode(let(tokens(F.col("text")), _grams(order))).alias("at")).select(*keep, "at.*")


def _discounts(counts: DataFrame) -> Column:
    """The share of its count that an n-gram keeps, by Good-Turing counts of counts.

    Where those are too few to give shares between 0 and 1, half an occurrence is taken off.
    """
    k = MAX_DISCOUNTED
    seen = {r["n"]: r["count"] for r in counts.where(F.col("n") <= k + 1).groupBy("n").count().collect()}
    rest = (k + 1) * seen.get(k + 1, 0) / seen.get(1, 1)
    kept = [((r + 1) * seen.get(r + 1, 0) / (r * seen[r]) - rest) / (1 - rest) if r in seen and rest < 1 else 0.0 for r in range(1, k + 1)]
    if not all(0 < d < 1 for d in kept):
        kept = [(r - 0.5) / r for r in range(1, k + 1)]
    return F.when(F.col("n") <= k, F.get(F.array(*map(F.lit, kept)), F.col("n").cast("int") - 1)).otherwise(1.0)


class Model:
    """Tables of a trained model: ``unigrams`` (word, n, p), and for each longer order ``grams``
    (context, word, n_word, p) and ``backoff`` (context, weight). ``total`` counts all training tokens,
    ``types`` the distinct ones."""

    def __init__(self, unigrams: DataFrame, total: int, types: int):
        self.unigrams, self.total, self.types = unigrams, total, types
        self.grams: dict = {}
        self.backoff: dict = {}

    @property
    def unknown(self) -> float:
        return 1.0 / (self.total + self.types + 1)


def learn(docs: DataFrame, order: int = ORDER) -> Model:
    """Count n-grams of up to ``order`` tokens in every row of ``docs`` and write the model's tables.

    Without any row every token is unknown. Counts are summed up before they are shuffled, and
    the number of words in the model isn't limited.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "katz")
    one = write_and_read(spark, _positions(docs, 1).groupBy("word").agg(F.count(F.lit(1)).alias("n")), f"{folder}/counts-1")
    sums = one.agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("types")).first()
    total, types = sums["total"] or 0, sums["types"]
    model = Model(one.withColumn("p", (F.col("n") + 1) / (total + types + 1)), total, types)
    for n in range(2, order + 1):
        shorter = [f"context{n - 1}"] if n > 2 else []
        counts = _positions(docs, n).groupBy(F.col(f"context{n}").alias("context"), "word", *shorter).agg(F.count(F.lit(1)).alias("n"))
        counts = write_and_read(spark, counts, f"{folder}/counts-{n}")
        lower = _lower_probability(model, counts, n)
        sized = lower.withColumn("kept", F.col("n") * _discounts(counts))
        by_context = sized.groupBy("context").agg(F.sum("n").alias("all"), F.sum("kept").alias("kept_all"), F.sum("lower").alias("lower_all"))
        # A context whose counts are all too high for a discount still leaves one occurrence for other words.
        size = F.col("all") + F.when(F.col("kept_all") < F.col("all"), 0).otherwise(1)
        weight = (1 - F.col("kept_all") / size) / F.greatest(1 - F.col("lower_all"), F.lit(1e-12))
        backoff = write_and_read(spark, by_context.select("context", size.alias("size"), weight.alias("weight")), f"{folder}/backoff-{n}")
        grams = sized.join(backoff, "context").select(
            "context", "word", "n_word", (F.col("kept") / F.col("size")).alias("p"), F.shiftrightunsigned("context", 58).alias("part"))
        model.grams[n] = write_and_read(spark, grams, f"{folder}/grams-{n}", ["part"]).drop("part")
        model.backoff[n] = backoff.select("context", "weight")
    return model


def _lower_probability(model: Model, counts: DataFrame, n: int) -> DataFrame:
    """``counts`` with ``n_word`` and ``lower``, the word's probability in the next shorter context.

    Every n-gram's ending was counted in that context too, so it is in its table.
    """
    if n == 2:
        return counts.join(model.unigrams.select("word", F.col("n").alias("n_word"), F.col("p").alias("lower")), "word")
    shorter = model.grams[n - 1].select(F.col("context").alias(f"context{n - 1}"), "word", "n_word", F.col("p").alias("lower"))
    return counts.join(shorter, [f"context{n - 1}", "word"]).drop(f"context{n - 1}")


def scored(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` of every row of ``docs``.

    ``score`` is the log10 probability of the text and its end, ``base_score`` that by single
    words alone. A null or empty text is its end token. Rows that repeat id and text each get
    the same result.
    """
    spark = docs.sparkSession
    key = F.xxhash64("doc_id", "text").alias("row")
    rest = _positions(docs.select("text", key), max(model.grams, default=1), "row").withColumn("weight", F.lit(0.0))
    done = []
    for n in sorted(model.grams, reverse=True):
        # What a longer context knows is settled; the rest carries its backoff weights along.
        tried = rest.withColumnRenamed(f"context{n}", "context").join(model.grams[n], ["context", "word"], "left")
        tried = write_and_read(spark, tried, f"{new_run_dir(spark, 'katz')}/order-{n}")
        done.append(_sums(tried.where(F.col("p").isNotNull()), model))
        weight = F.coalesce(F.log10(F.col("_weight")), F.lit(0.0))
        rest = tried.where(F.col("p").isNull()).drop("p", "n_word").join(
            model.backoff[n].withColumnRenamed("weight", "_weight"), "context", "left").withColumn("weight", F.col("weight") + weight).drop("context", "_weight")
    last = rest.join(model.unigrams.select("word", F.col("n").alias("n_word"), "p"), "word", "left").withColumns(
        {"p": F.coalesce("p", F.lit(model.unknown)), "n_word": F.coalesce("n_word", F.lit(0))})
    sums = _sums(last, model)
    for d in done:
        sums = sums.unionByName(d)
    sums = sums.groupBy("row").agg(*[F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score")])
    rows = docs.select("doc_id", key)
    same = rows.groupBy("row").agg(F.count(F.lit(1)).alias("same"))
    each = sums.join(same, "row").select("row", *[(F.col(c) / F.col("same")).cast(t).alias(c) for c, t in (
        ("n_tokens", "bigint"), ("n_known", "bigint"), ("base_score", "double"), ("score", "double"))])
    return rows.join(each, "row").drop("row")


def _sums(at: DataFrame, model: Model) -> DataFrame:
    return at.groupBy("row").agg(
        F.count(F.lit(1)).alias("n_tokens"), F.sum((F.col("n_word") > 0).cast("bigint")).alias("n_known"),
        F.sum(F.log10((F.col("n_word") + 1) * F.lit(model.unknown))).alias("base_score"), F.sum(F.col("weight") + F.log10("p")).alias("score"))
