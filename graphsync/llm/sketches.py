"""Document fingerprints by threshold-scaled sketches.

A sketch keeps every shingle hash below a fixed fraction of the hash range (Irber et al.,
"Lightweight compositional analysis of metagenomes with FracMinHash", 2022). It grows with its
text, so that shares of a very short text within a very long one can be told, and the sketch
of texts taken together is that of their sketches.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from graphsync.llm.text import let, words

SHINGLE_WORDS = 5
#: One in how many shingle hashes is kept.
SCALE = 2


def _kept(hashes: Column, scale: int) -> Column:
    """Hashes below the threshold, else the smallest, so that no text with words has an empty sketch."""
    threshold = -(2**63) + 2**64 // scale
    low = F.filter(hashes, lambda h: h < F.lit(threshold))
    return let(low, lambda x: F.when((F.size(x) > 0) | (F.size(hashes) == 0), x).otherwise(F.array(F.array_min(hashes))))


def sketch(text: Column, shingle_words: int = SHINGLE_WORDS, scale: int = SCALE) -> Column:
    """Sorted, distinct kept hashes of a text's shingles; empty for null, empty and blank texts.

    A text of fewer words than a shingle is one shingle.
    """
    def hashes(w: Column) -> Column:
        return F.when(F.size(w) == 0, F.array().cast("array<bigint>")).when(
            F.size(w) < shingle_words, F.array(F.xxhash64(F.array_join(w, " ")))).otherwise(F.transform(
                F.sequence(F.lit(0), F.size(w) - shingle_words), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(shingle_words)])))

    return F.sort_array(F.array_distinct(let(let(words(text), hashes), lambda h: _kept(h, scale))))


def merged(a: Column, b: Column, scale: int = SCALE) -> Column:
    """The sketch of two texts taken together, each with its own shingles."""
    return F.sort_array(let(F.array_union(a, b), lambda h: _kept(h, scale)))


def _common(a: Column, b: Column) -> Column:
    return F.size(F.array_intersect(a, b))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of all shingles of two texts that both have; 1 if neither has any."""
    either = F.size(a) + F.size(b) - _common(a, b)
    return F.when(either == 0, 1.0).otherwise(_common(a, b) / either)


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the first text's shingles that the second has; 1 if the first has none."""
    return F.when(F.size(a) == 0, 1.0).otherwise(_common(a, b) / F.size(a))


def fingerprint(hashes: Column) -> Column:
    """A sketch as text: its hashes in hexadecimal."""
    return F.lower(F.array_join(F.transform(hashes, lambda h: F.lpad(F.hex(h), 16, "0")), ""))
