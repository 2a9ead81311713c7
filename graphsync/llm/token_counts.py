"""How many tokens a byte-pair tokenizer makes of a text.

A text is cut at added tokens, then into words, and every word into the characters that stand
for its bytes. Adjacent symbols are then merged, always the pair of the lowest rank, of equal
ones the leftmost. A heap holds the pairs and a linked list the symbols, so that a word of n
bytes takes O(n log n) steps, however long it is. The count is the number of symbols less the
merges; token ids never come up.
"""

from __future__ import annotations

import json
import re
import unicodedata
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import groupby

import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Words whose count a Python worker remembers at a time, and the length of the longest of them.
MEMO_WORDS, MEMO_CHARS = 500_000, 64
#: Texts above this many characters are read word by word, so that their words needn't fit in memory.
LONG_TEXT = 1_000_000
#: Most texts have no character from here on, and so none that is new.
_RARE = re.compile(r"[\u0500-\U0010FFFF]")

_WORD = regex.compile(r"'(?:[stmd]|re|ve|ll)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def merged_count(symbols: list, ranks: dict) -> int:
    """Symbols left when no adjacent pair has a rank any more."""
    n = len(symbols)
    symbols, after, before = list(symbols), list(range(1, n + 1)), list(range(-1, n - 1))
    heap = [(rank, i) for i, pair in enumerate(zip(symbols, symbols[1:])) if (rank := ranks.get(pair)) is not None]
    heapify(heap)
    count = n
    while heap:
        rank, i = heappop(heap)
        j = after[i]
        # Merges since the pair was found may have taken or changed one of its symbols.
        if symbols[i] is None or j >= n or ranks.get((symbols[i], symbols[j])) != rank:
            continue
        symbols[i], symbols[j], after[i] = symbols[i] + symbols[j], None, after[j]
        count -= 1
        if after[i] < n:
            before[after[i]] = i
            if (rank := ranks.get((symbols[i], symbols[after[i]]))) is not None:
                heappush(heap, (rank, i))
        if before[i] >= 0 and (rank := ranks.get((symbols[before[i]], symbols[i]))) is not None:
            heappush(heap, (rank, before[i]))
    return count


def _byte_letters() -> dict:
    """The character that stands for each byte: itself where it prints, else one from U+0100 on."""
    prints = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in prints]
    return {b: chr(b) for b in prints} | {b: chr(0x100 + k) for k, b in enumerate(others)}


def _newer() -> str:
    """Letters and numbers of the newest version of Unicode only, as ranges for a pattern."""
    known = regex.compile(r"[\p{L}\p{N}]")
    runs = groupby(range(0x110000), lambda c: unicodedata.category(chr(c)) == "Cn" and bool(known.match(chr(c))))
    spans = [(run[0], run[-1]) for new, run in ((new, list(run)) for new, run in runs) if new]
    return "".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in spans)


class _WordCounts(dict):
    """Token counts of words, worked out when first asked for."""

    def __init__(self, ranks: dict):
        super().__init__()
        self.ranks, self.letters = ranks, _byte_letters()

    def __missing__(self, word: str) -> int:
        n = merged_count([self.letters[b] for b in word.encode()], self.ranks)
        if len(word) <= MEMO_CHARS:
            if len(self) >= MEMO_WORDS:
                self.clear()
            self[word] = n
        return n


class Counter:
    """Counts tokens by the rules of a byte-level BPE file of the ``tokenizers`` library.

    Strings of added tokens inside a text count as one token each, as in that library. Files
    with other kinds of model, normalizer or added tokens are refused.
    """

    def __init__(self, content: str):
        spec = json.loads(content)
        model, split, added = spec["model"], spec["pre_tokenizer"] or {}, spec["added_tokens"]
        plain = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
        odd_model = model["type"] != "BPE" or any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))
        odd_added = any(t[k] for t in added for k in ("single_word", "lstrip", "rstrip", "normalized"))
        if odd_model or odd_added or spec["normalizer"] or not plain.items() <= split.items():
            raise ValueError("only byte-level BPE files without normalizer are supported")
        pairs = (tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"])
        self.counts = _WordCounts({pair: rank for rank, pair in enumerate(pairs)})
        names = sorted((t["content"] for t in added), key=len, reverse=True)
        self.added = regex.compile("|".join(map(regex.escape, names)) or r"(?!)")
        self.newer, self.library = re.compile(f"[{_newer()}]"), Tokenizer.from_str(content).pre_tokenizer

    def words(self, text: str):
        """The words that merges stay within."""
        if _RARE.search(text) and self.newer.search(text):  # what these are is up to the library's version
            return (text[a:b] for _, (a, b) in self.library.pre_tokenize_str(text))
        return _WORD.findall(text) if len(text) <= LONG_TEXT else (m[0] for m in _WORD.finditer(text))

    def count(self, text: str) -> int:
        parts = self.added.split(text)
        return len(parts) - 1 + sum(sum(map(self.counts.__getitem__, self.words(part))) for part in parts)


@lru_cache(maxsize=2)
def counter(content: str) -> Counter:
    return Counter(content)


def n_tokens(text: Column, tokenizer: str) -> Column:
    """Number of tokens of a text column, whole texts; 0 for null and empty texts.

    ``tokenizer`` is the path of a ``tokenizers`` file; its content travels with the tasks.
    """
    with open(tokenizer, encoding="utf-8") as file:
        content = file.read()
    counter(content)  # refuse a file here, not in the tasks

    @F.pandas_udf("bigint")
    def count(texts: pd.Series) -> pd.Series:
        of = counter(content).count
        return pd.Series([of(t) if t else 0 for t in texts], dtype="int64")

    return count(text)
