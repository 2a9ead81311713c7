"""Personal data in texts, by weak supervision.

Strict patterns give spans that always count. Looser patterns add candidates: digit groups
and spelled-out mail addresses. Labelers vote on every candidate and strict span: its shape,
a gazetteer of number prefixes and mail endings, and the words before it; each may abstain.
Expectation-maximisation over the vote patterns estimates how reliable each labeler is and so
how likely each pattern means personal data (Dawid and Skene, 1979; Ratner et al., "Snorkel",
VLDB 2017). With these as targets, a logistic span classifier is trained on the span's own
features; it decides on the candidates.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphsync.llm.text import apart_from, by_kind, by_place, let, matches, packed, sha256_of, span_names, whole

KINDS = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = range(4)

# Possessive repeats and looks at the character before a start keep long runs linear.
_LOCAL = "A-Za-z0-9._%+-"
_EMAIL = rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}"
_IP_PARTS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})(?:\.|$)){4}$"
_DIGITS = r"[0-9](?<![0-9][\x20-]?[0-9])(?:[\x20-]?[0-9])++"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_SPELLED_EMAIL = r"[A-Za-z0-9._-]{2,64}+\x20?[(\[]at[)\]]\x20?[A-Za-z0-9-]{2,64}+(?:\x20?[(\[]dot[)\]]\x20?[A-Za-z0-9-]{2,64}+)++"

#: Words before a span that speak for and against personal data.
FOR_WORDS = ("phone", "tel", "call", "mobile", "fax", "contact", "card", "visa", "iban", "mail", "reach", "write")
AGAINST_WORDS = ("order", "invoice", "isbn", "version", "page", "serial", "build", "total", "sum", "part")
#: First digits of payment cards and of ten-digit phone numbers, and endings of mail addresses.
CARD_PREFIX = "^(?:4|5[1-5]|2[2-7]|3[47]|6011|65)"
PHONE_PREFIX = "^1?[2-9][0-9]{2}[2-9][0-9]{6}$"
MAIL_ENDINGS = r"(?:com|org|net|edu|gov|info|io|de|fr|es|uk|eu)$"

LABELERS = ("shape", "gazetteer", "context")
_MAX_STEPS = 100


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _luhn(digits: Column) -> Column:
    return F.call_function("luhn_check", digits)


def with_candidates(docs: DataFrame) -> DataFrame:
    """``docs`` with ``base``, the strict spans, and ``more``, candidates that overlap none of them."""
    text = whole(F.col("text"))
    found = lambda sign, pattern, kind: F.when(F.contains(text, F.lit(sign)), matches(text, pattern, kind)).otherwise(F.array())
    size = lambda s: F.length(_digits(s["value"]))
    out = docs.withColumns({
        "_email": found("@", _EMAIL, EMAIL),
        "_ip": F.filter(matches(text, _IP, IP), lambda s: s["value"].rlike(_IP_PARTS)),
        "_digits": matches(text, _DIGITS, CARD),
        "_phone": F.filter(found("+", _PHONE, PHONE), lambda s: size(s).between(8, 15)),
        "_spelled": found("at", _SPELLED_EMAIL, EMAIL),
    })
    is_card = lambda s: size(s).between(16, 19) & _luhn(_digits(s["value"]))
    out = out.withColumn("base", F.concat("_email", "_ip", F.filter("_digits", is_card), "_phone"))
    alone = lambda s: ~s["before"].rlike("[A-Za-z0-9]$") & ~s["after"].rlike("[A-Za-z0-9]")
    other_card = lambda s: size(s).between(13, 15) & _luhn(_digits(s["value"]))
    loose = F.transform(F.filter("_digits", lambda s: alone(s) & (size(s).between(7, 12) | other_card(s))),
                        lambda s: s.withField("kind", F.when(size(s) < 13, PHONE).otherwise(CARD)))
    return out.withColumn("more", apart_from(F.concat(loose, F.col("_spelled")), F.col("base"))).drop(
        "_email", "_ip", "_digits", "_phone", "_spelled")


def _votes(s: Column) -> dict:
    """What each labeler says of a span: 1 personal, 0 not, null no opinion."""
    digits, before = _digits(s["value"]), F.lower(s["before"])
    says = lambda words: before.rlike("|".join(words))
    grouped = s["value"].rlike(r"^[(]?[0-9]{3}[)]?[\x20-][0-9]{3}[\x20-][0-9]{4}$")
    card, phone = s["kind"] == CARD, s["kind"] == PHONE
    return {
        "shape": F.when(card, _luhn(digits)).when(phone, s["value"].startswith("+") | grouped).otherwise(True).cast("int"),
        "gazetteer": F.when(card, digits.rlike(CARD_PREFIX)).when(phone & ~s["value"].startswith("+"), digits.rlike(PHONE_PREFIX))
        .when(s["kind"] == EMAIL, s["value"].rlike(MAIL_ENDINGS)).cast("int"),
        "context": F.when(says(FOR_WORDS), 1).when(says(AGAINST_WORDS), 0),
    }


def _features(s: Column) -> list:
    """What the span classifier sees, each 0 or 1."""
    digits = _digits(s["value"])
    n, votes = F.length(digits), _votes(s)
    on = lambda c: F.coalesce(c.cast("int"), F.lit(0))
    return [
        on(s["kind"] == EMAIL), on(s["kind"] == IP), on(s["kind"] == CARD), on(s["kind"] == PHONE), on(n.between(7, 9)), on(n.between(10, 12)), on(n.between(13, 15)), on(n > 15),
        on(_luhn(digits)), on(s["value"].contains(" ") | s["value"].contains("-")), on(s["value"].startswith("+")),
        on(votes["gazetteer"] == 1), on(votes["context"] == 1), on(votes["context"] == 0),
    ]


def estimate(patterns: list) -> list:
    """How likely each vote pattern means personal data, by expectation-maximisation.

    ``patterns`` are ``(votes, count)``. Starts from the majority vote.
    """
    chance = [(1 + sum(v == 1 for v in votes)) / (2 + sum(v is not None for v in votes)) for votes, _ in patterns]
    for _ in range(_MAX_STEPS):
        prior = (1 + sum(p * n for p, (_, n) in zip(chance, patterns))) / (2 + sum(n for _, n in patterns))
        right = []  # for each labeler: chance of a vote 1 on personal data, and on other text
        for k in range(len(LABELERS)):
            said = [(p, votes[k], n) for p, (votes, n) in zip(chance, patterns) if votes[k] is not None]
            right.append((
                (4 + sum(p * n * v for p, v, n in said)) / (5 + sum(p * n for p, _, n in said)),
                (1 + sum((1 - p) * n * v for p, v, n in said)) / (5 + sum((1 - p) * n for p, _, n in said)),
            ))
        new = []
        for votes, _ in patterns:
            odds = math.log(prior / (1 - prior)) + sum(
                math.log(a / b) if v else math.log((1 - a) / (1 - b)) for v, (a, b) in zip(votes, right) if v is not None)
            new.append(1 / (1 + math.exp(-max(-30.0, min(30.0, odds)))))
        done = max(map(abs, (a - b for a, b in zip(new, chance))), default=0) < 1e-6
        chance = new
        if done:
            break
    return chance


def learn(found: DataFrame) -> list:
    """Weights of the span classifier, the constant first; empty without any span.

    ``found`` has ``base`` and ``more``. One aggregation counts the spans with the same votes
    and features. Both are small fixed sets, so what reaches the driver doesn't grow.
    """
    s = F.col("s")
    votes = F.array(*[v.cast("int") for v in _votes(s).values()])
    seen = found.select(F.explode(F.concat("base", "more")).alias("s")).groupBy(
        votes.alias("votes"), F.array(*_features(s)).alias("features")).count().orderBy("votes", "features").collect()
    if not seen:
        return []
    patterns: dict = {}
    for r in seen:
        patterns[tuple(r["votes"])] = patterns.get(tuple(r["votes"]), 0) + r["count"]
    chance = dict(zip(patterns, estimate(list(patterns.items()))))
    rows = [([1, *r["features"]], chance[tuple(r["votes"])], r["count"]) for r in seen]
    total, weights = sum(n for *_, n in rows), [0.0] * len(rows[0][0])
    for _ in range(300):  # gradient steps on the log loss
        slope = [0.001 * w for w in weights]
        for x, p, n in rows:
            off = (1 / (1 + math.exp(-sum(w for w, v in zip(weights, x) if v))) - p) * n / total
            slope = [g + off * v for g, v in zip(slope, x)]
        weights = [w - 1.5 * g for w, g in zip(weights, slope)]
    return weights


def with_spans(found: DataFrame, weights: list) -> DataFrame:
    """``found`` with ``spans``: the strict ones and the candidates that the classifier takes."""
    def personal(s: Column) -> Column:
        return F.lit(weights[0]) + sum((w * x for w, x in zip(weights[1:], _features(s))), F.lit(0.0)) > 0

    return found.withColumn("spans", F.concat("base", F.filter("more", personal)) if weights else F.col("base"))


def summary(found: DataFrame) -> DataFrame:
    """Counts of the strict spans of each kind, their digest and the names of all spans."""
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{KINDS[kind]}")
    return found.select("doc_id", *map(count, range(4)), sha256_of(span_names(by_kind(F.col("base")), KINDS)).alias("base_sha256"),
                        F.array_join(span_names(by_kind(F.col("spans")), KINDS), ",").alias("spans"))


def redacted(docs: DataFrame) -> DataFrame:
    """``docs`` with every span replaced by its kind in brackets, and ``n_chars`` to match.

    Texts without personal data, null and empty texts stay as they are. Spans that overlap
    are replaced as one.
    """
    found = with_candidates(packed(docs, "text"))
    found = with_spans(found, learn(found)).drop("base", "more").withColumn("spans", by_place(F.col("spans")))

    def joined(spans: Column) -> Column:
        """Overlapping spans as one; most texts have none."""
        overlap = F.exists(F.zip_with(spans, F.slice(spans, 2, F.greatest(F.size(spans), F.lit(1))), lambda a, b: F.coalesce(b["start"] < a["end"], F.lit(False))), lambda x: x)
        merged = F.aggregate(spans, F.slice(spans, 1, 0), lambda out, s: F.when(
            (F.size(out) > 0) & (s["start"] < F.element_at(out, -1)["end"]),
            F.concat(F.slice(out, F.lit(1), F.size(out) - 1), F.array(F.element_at(out, -1).withField("end", F.greatest(F.element_at(out, -1)["end"], s["end"])))),
        ).otherwise(F.concat(out, F.array(s))))
        return F.when(overlap, merged).otherwise(spans)

    tags = F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS])

    def rewritten(spans: Column) -> Column:
        start = lambda i: F.when(i == 0, 0).otherwise(F.get(spans, i - 1)["end"])
        parts = F.transform(spans, lambda s, i: F.concat(F.substring(F.col("text"), start(i) + 1, s["start"] - start(i)), F.get(tags, s["kind"])))
        return F.concat(F.array_join(parts, ""), F.substring(F.col("text"), F.element_at(spans, -1)["end"] + 1, F.length("text")))

    text = F.when(F.size("spans") > 0, let(joined(F.col("spans")), rewritten)).otherwise(F.col("text"))
    old, changed = F.col("_row"), F.size("spans") > 0
    new = {"text": F.col("_text"), "n_chars": F.when(changed, F.length("_text").cast("bigint")).otherwise(old["n_chars"]) if "n_chars" in docs.columns else None}
    return found.withColumn("_text", text).select(*[new.get(c, old[c]).alias(c) for c in docs.columns])
