"""Ranked search against scoring every document for every item. Small texts are made up."""

import math
import random
import re
from collections import Counter

import pytest

from graphsync.llm import lexical_search
from tests.llm.rows import ODD, documents

_TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return _TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def _brute(docs, items, top):
    counted = {i: Counter(_terms(t)) for i, t in docs}
    counted = {i: c for i, c in counted.items() if c}
    n, total = len(counted), sum(c.total() for c in counted.values())
    df = Counter(t for c in counted.values() for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, c in counted.items():
            m = 50 + 50 * c.total() * n // total
            scores.append((-sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in set(_terms(text)) if t in c), i))
        out += [(item, k, i, -s) for k, (s, i) in enumerate(sorted(x for x in scores if x[0])[:top], 1)]
    return out


def _check(spark, docs, items, top):
    frame = spark.createDataFrame(items, "item_id bigint, text string")
    got = lexical_search.ranked(docs, frame, top).collect()
    plain = [(r["doc_id"], r["text"]) for r in docs.select("doc_id", "text").collect()]
    assert sorted(map(tuple, got)) == sorted(_brute(plain, items, top))


def test_few_words_and_many_ties(spark):
    rng = random.Random(13)
    word = lambda: rng.choice("aBcdé") * rng.randrange(1, 3)
    texts = [" ".join(word() for _ in range(rng.randrange(30))) for _ in range(400)]
    items = [(i, ",".join(word() for _ in range(5))) for i in range(20)] + [(20, None), (21, ""), (22, "unheard"), (23, "漢字 WORD")]
    _check(spark, documents(spark, [*ODD, *texts, *texts[:100]]).repartition(7), items, 5)


def test_items_with_over_64_terms(spark):
    rng = random.Random(14)
    words = [f"w{i}" for i in range(150)]
    docs = documents(spark, [" ".join(rng.choices(words, k=40)) for _ in range(300)])
    _check(spark, docs, [(1, " ".join(words)), (2, " ".join(words[:65]))], 10)


def test_the_small_tables(spark, data_dir, monkeypatch):
    monkeypatch.setattr(lexical_search, "QUERIES", 30)  # two searches
    docs = spark.read.parquet(f"{data_dir}/odd/documents.parquet")
    items = spark.read.parquet(f"{data_dir}/odd/benchmark.parquet")
    rows = [tuple(r) for r in items.select("item_id", "text").collect()]
    assert len({i for i, _ in rows}) == len(rows)
    _check(spark, docs, rows, 50)


def test_missing_ids_repeated_items_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b"), (2, "a b"), (2, "a b"), (3, "c d")], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "a"), (1, "c"), (None, "b")], "item_id bigint, text string")
    got = sorted((str(r["item_id"]), r["rank"], r["doc_id"]) for r in lexical_search.ranked(docs, items).collect())
    assert got == [("1", 1, 3), ("1", 2, 2), ("1", 3, 2), ("1", 4, None), ("None", 1, 2), ("None", 2, 2), ("None", 3, None)]
    assert not lexical_search.ranked(docs.limit(0), items).count() and not lexical_search.ranked(docs, items.limit(0)).count()


@pytest.mark.parametrize("size", [1, 3, 100])
def test_long_texts_are_split_whole(monkeypatch, size):
    monkeypatch.setattr(lexical_search, "SPLIT_BYTES", size)
    text = "One two,THREE é漢_x9 " * 3
    assert [t.decode() for part in lexical_search._term_lists(text.encode()) for t in part] == _terms(text)
