"""Sketches, sampled pieces, language model and web archives."""

import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from graphsync.llm import katz, pieces, sketches, warc
from tests.llm.rows import ODD, documents

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_likeness_and_containment_come_near_the_truth(spark):
    rng = random.Random(7)
    words = [f"w{rng.getrandbits(40)}" for _ in range(4000)]
    long, part = " ".join(words), " ".join(words[1000:2000])
    row = spark.createDataFrame([(long, part)], "a string, b string").select(sketches.sketch(F.col("a")).alias("a"), sketches.sketch(F.col("b")).alias("b")).select(
        sketches.likeness(F.col("a"), F.col("b")), sketches.containment(F.col("b"), F.col("a")), sketches.merged(F.col("a"), F.col("b")) == F.col("a")).first()
    assert abs(row[0] - 996 / 3996) < 0.06 and row[1] == 1 and row[2]


def test_short_near_copies_are_alike(spark):
    rng = random.Random(9)
    word = lambda: f"w{rng.getrandbits(40)}"
    pairs = []
    for _ in range(200):
        common = [word() for _ in range(20)]
        pairs.append(tuple(" ".join(common + [word() for _ in range(10)]) for _ in range(2)))
    rows = spark.createDataFrame(pairs, "a string, b string").select(
        sketches.likeness(sketches.sketch(F.col("a")), sketches.sketch(F.col("b")))).collect()
    assert min(r[0] for r in rows) > 0 and abs(np.mean([r[0] for r in rows]) - 16 / 36) < 0.04


def test_equal_texts_alone_share_a_fingerprint(spark):
    rows = documents(spark, [*ODD, "a b c d e f g"]).orderBy("doc_id").select(sketches.fingerprint(sketches.sketch(F.col("text")))).collect()
    assert [r[0] for r in rows[:3]] == [""] * 3 and rows[3] == rows[4] and len({r[0] for r in rows}) == 5


def test_decoding_gives_every_text_back(spark):
    docs = documents(spark, [*ODD, "Hello, wörld!\n\n\tIndented  text " * 20])
    out = pieces.sampled(docs, MODEL, 3)
    rows = out.withColumn("decoded", pieces.decoded(F.col("ids"), MODEL)).join(docs, "doc_id").collect()
    assert {r["doc_id"] for r in rows} == set(range(1, len(ODD) + 2))
    assert all(r["decoded"] == (r["text"] or "") for r in rows)
    assert len({(r["doc_id"], tuple(r["ids"])) for r in rows}) == len(rows)
    # Draws don't depend on what else is encoded; sums of logs may differ in the last digits.
    again = {(r["doc_id"], r["sample"]): r for r in pieces.sampled(docs.repartition(3), MODEL, 3).collect()}
    assert len(again) == len(rows)
    for r in rows:
        other = again[r["doc_id"], r["sample"]]
        assert r["ids"] == other["ids"] and math.isclose(r["log_prob"], other["log_prob"], abs_tol=1e-6)


def test_samples_follow_their_probabilities():
    with open(MODEL, "rb") as file:
        vocab = pieces.vocabulary(file.read())
    drawn = pieces.draw(range(4000), ["this"] * 4000, vocab, 2)
    assert abs(np.mean([sum(math.exp(p) / q for _, p, q in found) for found in drawn]) - 1) < 0.02
    best = max((p, tuple(ids)) for found in drawn for ids, p, _ in found)
    assert abs(np.mean([tuple(found[0][0]) == best[1] for found in drawn]) - math.exp(best[0])) < 0.02


def test_long_runs_keep_all_their_segmentations():
    with open(MODEL, "rb") as file:
        vocab = pieces.vocabulary(file.read())
    single = set(vocab.byte_id.tolist())
    weight = {b: w for i, (b, w) in enumerate(zip(vocab.bytes_of, vocab.log_weight)) if b and i not in single}
    for text in ("internationalization" * 40, "中国人民大学" * 100 + "http://example.org/index" * 20, "x" * 700):
        data = (" " + text).encode()
        mass = np.full(len(data) + 1, -np.inf)
        mass[-1] = 0
        for p in reversed(range(len(data))):
            ways = [weight[data[p:q]] + mass[q] for q in range(p + 1, min(p + 48, len(data)) + 1) if data[p:q] in weight]
            mass[p] = np.logaddexp.reduce(ways) if ways else -np.inf
        for ids, log_prob, _ in pieces.draw([1], [text], vocab, 2)[0]:
            assert not single & set(ids.tolist())
            assert math.isclose(log_prob, vocab.log_weight[ids].sum() - mass[0], abs_tol=1e-6)


@pytest.mark.parametrize("order", [2, 3])
def test_probabilities_after_every_context_sum_to_one(spark, order):
    docs = documents(spark, ["a b a c a b", "b a A b c", "a b d", None])
    model = katz.learn(docs, order)
    grams = {n: {(r["context"], r["word"]): r["p"] for r in t.collect()} for n, t in model.grams.items()}
    weights = {n: dict(map(tuple, t.collect())) for n, t in model.backoff.items()}
    one = {r["word"]: r["p"] for r in model.unigrams.collect()}

    def p(n, at, word):
        if n == 1:
            return one.get(word, model.unknown)
        return grams[n].get((at[f"context{n}"], word)) or weights[n].get(at[f"context{n}"], 1.0) * p(n - 1, at, word)

    places = katz._positions(docs, order, "doc_id").collect()
    for at in places:
        assert abs(sum(p(order, at, w) for w in [*one, 0]) - 1) < 1e-9
    want = {i: sum(math.log10(p(order, at, at["word"])) for at in places if at["doc_id"] == i) for i in range(1, 5)}
    got = {r["doc_id"]: r["score"] for r in katz.scored(docs.unionByName(docs), model).collect()}
    assert got.keys() == want.keys() and all(abs(got[i] - want[i]) < 1e-6 for i in want)
    assert katz.scored(docs, katz.learn(docs.limit(0), order)).count() == 4


def test_archives_give_all_pages_back_however_they_are_split(spark, scratch):
    html = ["<p>one</p>", "<p>one</p>", None, "", "é" * 5000, "\x1f\x8b\x08 WARC/1.1", "<p>one</p>"]
    pages = spark.createDataFrame([(i, f"http://example.org/{i}", h) for i, h in enumerate(html)] + [(None, None, "no id")], "page_id bigint, url string, html string")
    files = warc.write(pages, scratch)
    for split in (97, 1 << 20):
        rows = {r["page_id"]: r for r in warc.read(files, split_bytes=split).collect()}
        assert len(rows) == 8 and all(r["intact"] for r in rows.values())
        assert [rows[i]["refers_to"] for i in range(7)] == [None, 0, None, 2, None, None, 0]
        assert [rows[i]["payload_bytes"] for i in range(7)] == [len((h or "").encode()) for h in html]
        assert rows[4]["payload"].decode() == html[4] and rows[5]["payload"].decode() == html[5]
    assert warc.read(warc.write(pages.limit(0), f"{scratch}/none")).count() == 0
