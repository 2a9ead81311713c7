"""Quality rules as learned decision lists.

Statistics of whole texts are compared with thresholds. Sequential covering learns the rules:
it grows a conjunction of conditions that picks out low-quality documents among the labelled
ones, prunes it on labelled documents it hasn't seen, sets the documents it covers aside and
starts the next rule (Cohen's IREP, "Fast Effective Rule Induction", ICML 1995). The result is
an ordered list of readable conditions, applied as one Spark expression.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphsync.llm.text import SPACES, fold, let, packed, where_computed, whole, words
from graphsync.sources.sinks import new_run_dir, write_and_read

#: Words in a window when looking for repetition within a text.
WINDOW_WORDS = 5
#: Labelled documents that rules are learned from, at most (chosen by a hash of their id).
MAX_LABELLED = 20_000
#: Thresholds tried for each statistic.
THRESHOLDS = 24
MAX_RULES = 8
MAX_CONDITIONS = 3
#: Share of low-quality documents among those a rule covers, unseen ones, that it must reach.
MIN_PRECISION = 0.9

#: What rules may compare with a threshold.
FEATURES = ("n_words", "mean_word_chars", "symbols_per_word", "dup_line_share", "repeat_word_share",
            "upper_share", "digit_share", "end_mark_share", "distinct_word_share")


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.feature)
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.6g}"


def _repeated_words(tokens: Column) -> Column:
    """Words that lie in a window of ``WINDOW_WORDS`` words found twice or more in the text."""
    size = WINDOW_WORDS
    windows = F.when(F.size(tokens) < size, F.array().cast("array<bigint>")).otherwise(F.transform(
        F.sequence(F.lit(0), F.size(tokens) - size), lambda i: F.xxhash64(*[F.get(tokens, i + k) for k in range(size)])))

    def covered(hashes: Column) -> Column:
        """Sorting brings equal windows together; their places, sorted, give the words they cover."""
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = let(placed, lambda s: F.filter(s, lambda x, k: (k > 0) & (F.get(s, k - 1)["h"] == x["h"]) | F.coalesce(F.get(s, k + 1)["h"] == x["h"], F.lit(False))))
        places = F.sort_array(F.transform(repeated, lambda x: x["i"]))
        return F.aggregate(places, F.struct(F.lit(-size).alias("last"), F.lit(0).alias("n")), lambda a, i: F.struct(
            i.alias("last"), (a["n"] + F.least(F.lit(size), i - a["last"])).alias("n")), lambda a: a["n"])

    return let(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))


def with_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with counts of each whole text and the ``FEATURES`` made of them.

    Counts: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``. A null
    text counts as empty; without words every share is 0. Columns of these names are replaced.
    """
    text = whole(F.col("text"))
    left = lambda pattern: F.length(F.regexp_replace(text, pattern, "")).cast("bigint")
    lines = F.array_remove(F.transform(F.split(text, "\n"), lambda x: F.when(x.rlike(r"[^\x20\x09-\x0D]"), x).otherwise("")), "")
    out = docs.withColumns({
        "_words": words(F.col("text")), "_lines": lines, "word_chars": left(SPACES), "n_symbols": left(r"[^#*$%&|<>]+"),
        "_upper": left(r"\P{Lu}+"), "_digits": left("[^0-9]+"), "_marks": left(r"[^.!?]+"),
    })
    out = out.withColumns({
        "n_words": F.size("_words").cast("bigint"), "_distinct": F.size(F.array_distinct("_words")),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint"), "_n_lines": F.size("_lines"),
        "n_repeat_words": _repeated_words(F.col("_words")).cast("bigint"),
    }).drop("_words", "_lines")
    per = lambda a, b: (F.col(a) / F.greatest(F.col(b), F.lit(1))).cast("double")
    return out.withColumns({
        "mean_word_chars": per("word_chars", "n_words"), "symbols_per_word": per("n_symbols", "n_words"),
        "dup_line_share": per("n_dup_lines", "_n_lines"), "repeat_word_share": per("n_repeat_words", "n_words"),
        "upper_share": per("_upper", "word_chars"), "digit_share": per("_digits", "word_chars"),
        "end_mark_share": per("_marks", "n_words"), "distinct_word_share": per("_distinct", "n_words"),
    }).drop("_n_lines", "_distinct", "_upper", "_digits", "_marks")


def labelled_statistics(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> DataFrame:
    """``FEATURES``, ``low`` (quality 0) and ``grow`` (seen when growing rules) of labelled documents.

    At most ``max_labelled`` labels are used, so their broadcast has a fixed bound. Labels
    without an id or a quality are left out; of repeated labels the lowest counts.
    """
    spark = docs.sparkSession
    known = labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull()).groupBy("doc_id").agg(
        (F.min("quality") == 0).alias("low"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    stats = with_statistics(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")).select(
        *FEATURES, "low", (fold(F.col("doc_id"), 3) != 0).alias("grow"))
    return write_and_read(spark, stats, f"{new_run_dir(spark, 'decision-lists')}/labelled")


def _best_condition(rows: DataFrame, thresholds: dict) -> Condition | None:
    """The condition with the highest information gain (FOIL) on ``rows``.

    One aggregation counts the rows of each class between neighbouring thresholds of every
    statistic; sums of those counts give the rows on either side of each threshold.
    """
    def slot(feature: str) -> Column:
        below = F.filter(F.array(*map(F.lit, thresholds[feature])), lambda t: t < F.col(feature))
        return F.struct(F.lit(feature).alias("f"), F.size(below).alias("slot"))

    slots = F.array(*map(slot, thresholds))
    counts: dict = {f: {True: [0] * (len(ts) + 1), False: [0] * (len(ts) + 1)} for f, ts in thresholds.items()}
    for r in rows.select("low", F.explode(slots).alias("at")).groupBy("low", "at.f", "at.slot").count().collect():
        counts[r["f"]][r["low"]][r["slot"]] = r["count"]
    found = []
    for f, c in counts.items():
        low, high = sum(c[True]), sum(c[False])
        if not low or not high:
            return None
        for k, t in enumerate(thresholds[f]):
            for above in (True, False):
                side = slice(k + 1, None) if above else slice(0, k + 1)
                p, n = sum(c[True][side]), sum(c[False][side])
                if p:
                    found.append((p * (math.log2(p / (p + n)) - math.log2(low / (low + high))), f, above, t))
    gain, f, above, t = max(found, default=(0, "", True, 0.0))
    return Condition(f, above, t) if gain > 0 else None


def _covers(rule) -> Column:
    out = F.lit(True)
    for c in rule:
        out = out & c.column()
    return out


def learn_rules(stats: DataFrame, max_rules: int = MAX_RULES, min_precision: float = MIN_PRECISION) -> list:
    """Rules, each a tuple of conditions that together mark a document as low in quality.

    ``stats`` comes from ``labelled_statistics``. Without documents of both classes there is
    no rule.
    """
    quantiles = [k / (THRESHOLDS + 1) for k in range(1, THRESHOLDS + 1)]
    cuts = stats.groupBy("low").agg(*[F.percentile_approx(f, quantiles).alias(f) for f in FEATURES]).collect()
    if len(cuts) < 2:
        return []
    thresholds = {f: sorted({float(t) for r in cuts for t in r[f]}) for f in FEATURES}
    rules, rest = [], stats
    while len(rules) < max_rules:
        rule, rows = (), rest.where("grow")
        while len(rule) < MAX_CONDITIONS and (best := _best_condition(rows, thresholds)):
            rule, rows = (*rule, best), rows.where(best.column())
        if not rule:
            break
        # Prune: of the rule's beginnings, keep what does best on documents it wasn't grown on.
        starts = [rule[: k + 1] for k in range(len(rule))]
        seen = rest.where(~F.col("grow")).agg(*[F.sum((_covers(s) & (F.col("low") == low)).cast("int")) for s in starts for low in (True, False)]).first()
        scored = [((p - n) / (p + n), -k, p / (p + n)) for k in range(len(starts)) if (p := seen[2 * k] or 0) + (n := seen[2 * k + 1] or 0)]
        worth, k, precision = max(scored, default=(0, 0, 0))
        if precision < min_precision:
            break
        rules.append(starts[-k])
        rest = rest.where(~_covers(starts[-k]))
    return rules


def verdict(rules: list) -> Column:
    """Ordered conditions: the number of the first rule that a document meets, else null."""
    out = F.lit(None).cast("int")
    for k in reversed(range(len(rules))):
        out = F.when(_covers(rules[k]), k + 1).otherwise(out)
    return out


def judged(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with their statistics, ``base_failed``, ``rule`` (that rejects it) and ``kept``.

    ``base_failed`` marks texts of fewer than 10 words or with over 20% of their words in
    repeated windows. Null and empty texts fail. Without usable labels only that counts.
    """
    rules = learn_rules(labelled_statistics(docs, labels))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return with_statistics(docs).withColumns({"base_failed": failed, "rule": verdict(rules)}).withColumn(
        "kept", ~F.col("base_failed") & F.col("rule").isNull())


def kept(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep, columns as given."""
    return where_computed(judged(packed(docs, "doc_id", "text"), labels), F.col("kept")).select("_row.*")
