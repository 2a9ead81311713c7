"""The best documents for every query text, by weighted terms.

Documents are first cut down to the terms that some query has. For each query, one bit per term
then marks which documents hold it, and documents with the same bits form a group. No document of
a group can score more than the sum of its terms' highest scores, so groups are scored from the
highest such ceiling down, until the next ceiling is below the last place. A first search over one
document in ``SAMPLE`` finds what the last place takes at least; that only saves work, as the
second search is over all documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from graphsync.llm.text import whole
from graphsync.sources.sinks import new_run_dir, write_and_read

#: Queries searched for at once, and bytes of their texts, about. More take further searches.
QUERIES, QUERY_BYTES = 5_000, 10_000_000
#: The first search reads one document in this many.
SAMPLE = 16
#: Bytes of a text that are split into terms at once, about.
SPLIT_BYTES = 16_000_000
#: How fast a term's repeats stop counting, and how much of a document's length counts, in percent.
LENGTH_PERCENT = 50

#: ASCII letters in lower case, digits and all bytes of other characters stay; the rest becomes a space.
_LETTERS = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
_NO_ID = np.iinfo(np.int64).max
POSTINGS = "doc_id bigint, n bigint, terms array<int>, counts array<int>"


def _term_lists(text: bytes) -> Iterator[list]:
    """The terms of a UTF-8 text in order, in lists of bounded size."""
    text, at = text.translate(_LETTERS), 0
    while at < len(text):
        end = text.find(b" ", at + SPLIT_BYTES)
        end = len(text) if end < 0 else end
        yield text[at:end].split()
        at = end


def postings(docs: DataFrame, numbers: dict) -> DataFrame:
    """``doc_id`` and number of terms ``n`` of every document with terms, and how often it holds those in ``numbers``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes, ends, terms, counts = [], [], [0], [], []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                n, found = 0, Counter()
                for part in _term_lists(text.as_py()):
                    n += len(part)
                    found.update(map(numbers.get, part))
                found.pop(None, None)
                if n:
                    ids.append(doc_id)
                    sizes.append(n)
                    terms.extend(found)
                    counts.extend(found.values())
                    ends.append(len(terms))
            lists = (pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, pa.int32())) for x in (terms, counts))
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), *lists], ["doc_id", "n", "terms", "counts"])

    return docs.select("doc_id", whole(F.col("text")).cast("binary").alias("text")).mapInArrow(count, POSTINGS)


class Block:
    """Some documents with what every term adds to their scores."""

    def __init__(self, batch: pa.RecordBatch, weights: np.ndarray, n_docs: int, n_terms: int):
        column = lambda name: batch[name].flatten().to_numpy().astype(np.int64)
        self.ids = batch["doc_id"].fill_null(_NO_ID).to_numpy()
        self.ends = np.concatenate([[0], np.cumsum(pa.compute.list_value_length(batch["terms"]).to_numpy())]).astype(np.int64)
        self.terms, counts = column("terms"), column("counts")
        length = 100 - LENGTH_PERCENT + LENGTH_PERCENT * batch["n"].to_numpy() * n_docs // n_terms
        doc = np.repeat(np.arange(len(self.ids)), np.diff(self.ends))
        self.adds = weights[self.terms] * (1_000_000_000 * counts // (1_000 * counts + 20 * length[doc]))
        self.most = np.zeros(len(weights), np.int64)
        np.maximum.at(self.most, self.terms, self.adds)
        by_term = np.argsort(self.terms, kind="stable")
        self.holders, self.first = doc[by_term], np.searchsorted(self.terms[by_term], np.arange(len(weights) + 1))

    def groups(self, query: np.ndarray) -> tuple:
        """Documents that hold a term of the query, from the group with the highest ceiling down, and each one's ceiling."""
        masks = np.zeros((-(-len(query) // 64), len(self.ids)), np.uint64)
        for bit, t in enumerate(query):
            masks[bit // 64, self.holders[self.first[t] : self.first[t + 1]]] |= np.uint64(1 << bit % 64)
        docs = np.flatnonzero(masks.any(0))
        group, sample = np.zeros(len(docs), np.int64), None
        for mask in masks[:, docs]:
            _, part = np.unique(mask, return_inverse=True)
            _, sample, group = np.unique(group * len(docs) + part, return_index=True, return_inverse=True)
        held = np.unpackbits(masks[:, docs[sample]].T.copy().view(np.uint8), axis=1, bitorder="little", count=len(query))
        ceiling = (held @ self.most[query])[group]
        order = np.argsort(-ceiling, kind="stable")
        return docs[order], ceiling[order]

    def scores(self, docs: np.ndarray, query: np.ndarray) -> np.ndarray:
        size = self.ends[docs + 1] - self.ends[docs]
        ends = np.cumsum(size)
        at = np.arange(size.sum()) + np.repeat(self.ends[docs] - ends + size, size)
        total = np.concatenate([[0], np.cumsum(self.adds[at] * np.isin(self.terms[at], query))])
        return total[ends] - total[ends - size]


def best(scores: np.ndarray, ids: np.ndarray, top: int) -> tuple:
    """The ``top`` highest scores above 0, equal ones by id."""
    order = np.lexsort((ids, -scores))[:top]
    order = order[scores[order] > 0]
    return scores[order], ids[order]


def search(block: Block, query: np.ndarray, found: tuple, last: tuple, top: int) -> tuple:
    """``found`` (scores and ids, best first) with what the block adds. ``last`` is a score and id that the last place has at least."""
    docs, ceiling = block.groups(query)
    at, step = 0, 2 * top
    while at < len(docs):
        if len(found[0]) == top:
            last = max(last, (found[0][-1], -found[1][-1]))
        docs = docs[: np.searchsorted(-ceiling, -last[0], side="right")]  # an equal score may still have a smaller id
        some = docs[at : at + step]
        scores, ids = block.scores(some, query), block.ids[some]
        in_time = (scores > last[0]) | ((scores == last[0]) & (-ids >= last[1]))
        found = best(np.append(found[0], scores[in_time]), np.append(found[1], ids[in_time]), top)
        at, step = at + step, 2 * step
    return found


def _searched(rows: DataFrame, queries: list, weights: np.ndarray, n_docs: int, n_terms: int, top: int, last: dict) -> DataFrame:
    """Each task's best documents: ``query`` (its number), ``doc_id`` and ``score``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, np.int64)
        found = [(none, none)] * len(queries)
        for batch in batches:
            if len(batch):
                block = Block(batch, weights, n_docs, n_terms)
                found = [search(block, q, found[i], last.get(i, (1, -_NO_ID)), top) for i, q in enumerate(queries)]
        scores, ids = (np.concatenate([none, *(f[k] for f in found)]) for k in (0, 1))
        number = np.repeat(np.arange(len(queries)), [len(f[0]) for f in found])
        yield pa.RecordBatch.from_arrays([pa.array(number, pa.int32()), pa.array(ids, pa.int64(), mask=ids == _NO_ID), pa.array(scores, pa.int64())], ["query", "doc_id", "score"])

    rows = rows.mapInArrow(run, "query int, doc_id bigint, score bigint")
    place = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return rows.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= top)


def _ranked(docs: DataFrame, items: DataFrame, top: int, folder: str) -> DataFrame:
    """``ranked`` for items that fit in memory."""
    terms: dict = {}
    for r in items.select("item_id", whole(F.col("text")).cast("binary").alias("text")).toLocalIterator():
        terms.setdefault(r["item_id"], set()).update(*_term_lists(bytes(r["text"])))
    names = sorted(set().union(*terms.values()))
    numbers = dict(zip(names, range(len(names))))
    rows = write_and_read(docs.sparkSession, postings(docs, numbers), folder)
    total = rows.agg(F.count(F.lit(1)).alias("docs"), F.sum("n").alias("terms")).first()
    held = dict(map(tuple, rows.select(F.explode("terms").alias("t")).groupBy("t").count().collect()))
    weights = np.array([math.floor(1000 * math.log((2 * total["docs"] + 2) / (2 * held.get(t, 0) + 1))) for t in range(len(names))], np.int64)
    queries = [np.array(sorted(numbers[t] for t in found if numbers[t] in held), np.int64) for found in terms.values()]
    known = [(i, q) for i, q in zip(terms, queries) if len(q)]
    ids, queries = [i for i, _ in known], [q for _, q in known]
    args = queries, weights, total["docs"], total["terms"] or 1, top
    sample = _searched(rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLE)) == 0), *args, {}).where(F.col("rank") == top).collect()
    last = {r["query"]: (r["score"], -(_NO_ID if r["doc_id"] is None else r["doc_id"])) for r in sample}
    names_of = docs.sparkSession.createDataFrame(list(enumerate(ids)), f"query int, item_id {items.schema['item_id'].dataType.simpleString()}")
    return _searched(rows, *args, last).join(F.broadcast(names_of), "query").select("item_id", "rank", "doc_id", "score")


def ranked(docs: DataFrame, items: DataFrame, top: int = 50) -> DataFrame:
    """The ``top`` documents for every item: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``, which is above 0.

    Terms are runs of ASCII letters and digits and of all other characters beyond ASCII; A to Z
    count as a to z. Rare terms weigh more, repeats of a term ever less, and long documents need
    more of them. Equal scores rank by doc_id, rows without one last. An item counts its terms
    once each; rows that share an item_id are one item with the terms of all. Items and documents
    without terms, or a missing text, find nothing and are not found.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "lexical-search")
    size = items.agg(F.count(F.lit(1)).alias("n"), F.sum(F.octet_length("text")).alias("bytes")).first()
    parts = max(1, -(-size["n"] // QUERIES), -(-(size["bytes"] or 0) // QUERY_BYTES))
    part = F.pmod(F.xxhash64("item_id"), F.lit(parts))
    return reduce(DataFrame.unionByName, (_ranked(docs, items.where(part == k), top, f"{folder}/postings-{k}") for k in range(parts)))
