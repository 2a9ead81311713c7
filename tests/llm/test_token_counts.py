"""Token counts against the library the vocabulary belongs to, and against merging by a full search."""

import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from graphsync.llm.token_counts import counter, merged_count, n_tokens
from tests.llm.rows import ODD, documents

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def test_merging_matches_a_search_for_the_lowest_pair():
    rng = random.Random(11)
    for _ in range(300):
        ranks = {}
        while len(ranks) < 12:
            known = ["a", "b", "c", *("".join(p) for p in ranks)]
            ranks.setdefault((rng.choice(known), rng.choice(known)), len(ranks))
        symbols = [rng.choice("abc") for _ in range(rng.randrange(14))]
        slow = list(symbols)
        while True:
            pairs = [(ranks[p], i) for i, p in enumerate(zip(slow, slow[1:])) if p in ranks]
            if not pairs:
                break
            i = min(pairs)[1]
            slow[i : i + 2] = [slow[i] + slow[i + 1]]
        assert merged_count(symbols, ranks) == len(slow)


def test_every_character_counts_as_in_the_library(library):
    with open(PATH, encoding="utf-8") as file:
        count = counter(file.read()).count
    for first in range(0, 0x110000, 0x100):
        chars = [chr(c) for c in range(first, first + 0x100) if not 0xD800 <= c < 0xE000]
        text = "".join(f"a{c}1{c} {c}!{c}{c}\n" for c in chars)
        assert count(text) == len(library.encode(text, add_special_tokens=False)), hex(first)


def test_columns_match_the_library(spark, data_dir, library):
    odd = [*ODD, "<|endoftext|>", "a <|endoftext|> <|endoftext|>b<|endoftext", "it's  we'LL 'll\r\n\t x", "\u0000", "ab" * 30_000, "   x\u0085"]
    docs = documents(spark, odd).select("doc_id", "text").unionByName(
        spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text"))
    rows = docs.select("text", n_tokens(F.col("text"), PATH).alias("n")).collect()
    assert len(rows) > len(odd)
    for r in rows:
        assert r["n"] == (len(library.encode(r["text"], add_special_tokens=False)) if r["text"] else 0)
    assert docs.limit(0).select(n_tokens(F.col("text"), PATH)).count() == 0


def test_other_kinds_of_tokenizer_are_refused():
    with pytest.raises(ValueError):
        n_tokens(F.lit("a"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
