"""Quality rules, near-duplicates and source mixing."""

import random
from collections import Counter

import xxhash
from pyspark.sql import functions as F

from graphsync.llm import decision_lists, mixing, simhash
from tests.llm.rows import ODD, documents


def _prose(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n))


def test_counts_of_repetition_match_brute_force(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(40))) for _ in range(60)] + ["a b c d e\na b c d e\n \n \nx", *ODD]

    def want(text):
        w = (text or "").split()
        grams = [tuple(w[i : i + 5]) for i in range(len(w) - 4)]
        seen = Counter(grams)
        lines = [x for x in (text or "").split("\n") if x.split()]
        return len(w), len({i + k for i, g in enumerate(grams) if seen[g] > 1 for k in range(5)}), len(lines) - len(set(lines))

    rows = decision_lists.with_statistics(documents(spark, texts)).orderBy("doc_id").collect()
    assert [(r["n_words"], r["n_repeat_words"], r["n_dup_lines"]) for r in rows] == list(map(want, texts))


def test_rules_learned_from_labels_hold_on_unseen_documents(spark):
    rng = random.Random(2)
    texts = [_prose(rng, 40) if i % 3 else _prose(rng, 40).replace(" ", " ### ") for i in range(400)]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int((i - 1) % 3 > 0)) for i in range(1, 301)] + [(None, 0), (5, None)], "doc_id bigint, quality int")
    kept = decision_lists.kept(docs, labels)
    assert kept.columns == docs.columns and kept.first()["kept"] == "k"
    assert {r["doc_id"] for r in kept.collect()} == {i for i in range(1, 401) if (i - 1) % 3}


def test_without_labels_or_rows_only_the_fixed_limits_count(spark):
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    assert decision_lists.kept(documents(spark, ODD), labels).count() == 0
    assert decision_lists.kept(documents(spark, []), labels).count() == 0


def _fingerprint(text):
    w = (text or "").encode().lower().split()
    grams = [b" ".join(w[i : i + 3]) for i in range(max(1, len(w) - 2))] if w else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_groups_match_brute_force_and_keep_one_document(spark):
    rng = random.Random(3)
    base = [_prose(rng, 400) for _ in range(12)]
    near = [t.replace(t[600:605], "other", 1) for t in base for _ in range(2)]
    texts = base + near + [base[0]] * 40 + ODD
    prints = [_fingerprint(t) for t in texts]
    group = list(range(1, len(texts) + 1))
    for _ in texts:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 2) for p in prints]
    docs = documents(spark, texts)
    rows = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    assert [rows[i + 1]["fingerprint"] % 2**64 for i in range(len(texts))] == prints
    assert [rows[i + 1]["component_id"] for i in range(len(texts))] == group
    assert sorted(r["doc_id"] for r in simhash.keep_one_per_group(docs.unionByName(docs.limit(3))).collect()) == sorted(set(group))
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_every_group_keeps_a_document_without_ids_or_with_shared_ones(spark):
    rng = random.Random(8)
    texts = [_prose(rng, 60) for _ in range(6)]
    ids = [None, None, None, 7, 7, 8]
    rows = [*zip(ids, texts), (None, texts[0]), (None, texts[3]), (9, texts[5]), (7, texts[4])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(zip(ids, texts), key=str)


def test_crowded_entries_lose_no_link(spark):
    """A cloud of fingerprints that share their second half: too many for one table entry."""
    rng = random.Random(4)
    values = sorted({(rng.getrandbits(9) << 40 | 7) for _ in range(300)} | {(rng.getrandbits(6) | 5 << 50) for _ in range(60)})
    edges = simhash.links(spark.createDataFrame([(v,) for v in values], "fp bigint")).collect()
    assert all((e["v"] ^ e["u"]).bit_count() <= 2 for e in edges)

    def groups(pairs):
        root = {v: v for v in values}

        def find(v):
            while root[v] != v:
                v = root[v]
            return v

        for a, b in pairs:
            root[max(find(a), find(b))] = min(find(a), find(b))
        return [find(v) for v in values]

    assert groups([(e["v"], e["u"]) for e in edges]) == groups([(a, b) for a in values for b in values if (a ^ b).bit_count() <= 2])


def test_sources_come_near_their_targets(spark):
    rng = random.Random(5)
    docs = documents(spark, [_prose(rng, rng.randrange(1, 60)) for _ in range(300)], "big")
    for name, n in (("small", 12), (None, 90), ("also", 150)):
        docs = docs.unionByName(documents(spark, [_prose(rng, 20) for _ in range(n)], name))
    docs = docs.unionByName(documents(spark, ODD, "words missing"))
    out = mixing.mixed(docs).groupBy("source").agg(
        F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target"), F.first("source_size").alias("all"), F.max("copies").alias("most")).collect()
    for r in out:
        assert abs(r["taken"] - r["target"]) <= 60 and r["most"] <= 3 and r["target"] <= 3 * r["all"]
    assert abs(sum(r["target"] for r in out) - sum(r["all"] for r in out)) < 1e-6
    taken = mixing.taken(docs)
    assert taken.columns == docs.columns and taken.count() == mixing.mixed(docs).agg(F.sum("copies")).first()[0]
    assert mixing.taken(docs.limit(0)).count() == 0


def test_repeated_rows_are_cut_like_others(spark, scratch):
    """Rows equal in id and text, a third of a large source: targets are met within one document."""
    rng = random.Random(8)
    same = documents(spark, [_prose(rng, 10)]).withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(1000)))).drop("n")
    docs = same.unionByName(documents(spark, [_prose(rng, 10) for _ in range(500)])).unionByName(documents(spark, [_prose(rng, 10) for _ in range(3000)], "b"))
    docs = docs.unionByName(same.withColumn("source", F.lit("c")))
    docs.repartition(6).write.parquet(f"{scratch}/docs")
    docs = spark.read.parquet(f"{scratch}/docs")
    for seed in range(3):
        out = mixing.mixed(docs, seed=seed)
        for r in out.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target")).collect():
            assert abs(r["taken"] - r["target"]) <= 10
        count = out.groupBy("source", "doc_id", "copies").count()
        assert sorted(map(str, count.collect())) == sorted(map(str, mixing.mixed(docs, seed=seed).groupBy("source", "doc_id", "copies").count().collect()))
