"""Key columns and ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def length_prefixed(*parts: Column) -> Column:
    """Unambiguous text for a tuple of strings: each part as ``<length>:<part>``.

    Plain separators collide when a part contains the separator; a length prefix does not.
    A null part is written as ``-``.
    """
    pieces = []
    for p in parts:
        pieces.append(F.coalesce(F.concat(F.length(p).cast("string"), F.lit(":"), p), F.lit("-")))
    return F.concat(*pieces)


def stable_id(prefix: str, *parts: Column) -> Column:
    """Deterministic id from key parts: ``prefix`` plus the SHA-256 of the length-prefixed key.

    Reruns and retried tasks assign the same id to the same key, which keeps loads idempotent.
    """
    return F.concat(F.lit(prefix), F.sha2(length_prefixed(*parts), 256))


def no_null_part(names) -> Column:
    cond = F.lit(True)
    for c in names:
        cond = cond & F.col(c).isNotNull()
    return cond


def any_null_part(names) -> Column:
    return ~no_null_part(names)
