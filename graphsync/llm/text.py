"""Column expressions that the text operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A run of the six ASCII white-space characters; words are what stands between them.
SPACES = r"[\x20\x09-\x0D]+"


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def whole(text: Column) -> Column:
    """The text, with null as the empty text."""
    return F.coalesce(text, F.lit(""))


def packed(docs: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of ``docs``, and all columns as the struct ``_row``.

    What an operator computes can then have any name, and ``select("_row.*")`` gives the rows back.
    """
    return docs.select(*columns, F.struct(*docs.columns).alias("_row"))


def where_computed(df: DataFrame, condition: Column) -> DataFrame:
    """``df.where(condition)`` for a condition on costly columns.

    The optimizer moves a plain filter below the columns it uses and so computes them twice,
    or far more often where they build on each other. It doesn't move rows through ``explode``.
    """
    once = F.when(condition, F.array(F.lit(True))).otherwise(F.array().cast("array<boolean>"))
    return df.withColumn("_kept", F.explode(once)).drop("_kept")


def words(text: Column) -> Column:
    """Words of a text in order; none for a null, empty or blank text."""
    return F.array_remove(F.split(whole(text), SPACES), "")


def n_words(text: Column) -> Column:
    return F.size(words(text)).cast("bigint")


def fold(doc_id: Column, parts: int) -> Column:
    """A stable part number from 0 to ``parts`` - 1 for a document id (null counts as '')."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % parts


def sha256_of(items: Column) -> Column:
    """Lowercase hex SHA-256 of the comma-joined strings."""
    return F.sha2(F.array_join(items, ","), 256)


def running_totals(values: Column) -> Column:
    """For every element of an int array, the sum of it and all before it.

    Spark has no scan over arrays. Sums over blocks of about the square root of the length
    come first, so that texts with very many matches don't take quadratic time.
    """
    add = lambda a, b: a + b
    total = lambda xs: F.aggregate(xs, F.lit(0), add)

    def blocks(xs: Column, size: Column) -> Column:
        sums = F.transform(F.sequence(F.lit(0), F.floor((F.size(xs) - 1) / size).cast("int")), lambda b: total(F.slice(xs, b * size + 1, size)))
        before = let(sums, lambda s: F.transform(s, lambda _, b: total(F.slice(s, F.lit(1), b))))
        return let(before, lambda s: F.transform(xs, lambda x, i: F.get(s, F.floor(i / size).cast("int")) + total(
            F.slice(xs, F.floor(i / size).cast("int") * size + 1, i % size + 1))))

    return F.when(F.size(values) == 0, values).otherwise(
        let(values, lambda xs: let(F.ceil(F.sqrt(F.size(xs))).cast("int"), lambda size: blocks(xs, size))))


#: A match: what it is, where it lies in code points (end exclusive), its text and what stands around it.
SPAN = "array<struct<start:int,end:int,kind:int,value:string,before:string,after:string>>"
#: Characters kept of what stands before a match; one is kept of what follows.
BEFORE_CHARS = 24


def matches(text: Column, pattern: str, kind: int) -> Column:
    """All leftmost, non-overlapping matches of a pattern that can't match nothing, as ``SPAN``.

    The text between matches, together with the matches, gives their places.
    """
    def placed(found: Column, between: Column, ends: Column) -> Column:
        return F.transform(found, lambda x, i: F.struct(
            (F.get(ends, i) - F.length(x)).alias("start"), F.get(ends, i).alias("end"), F.lit(kind).alias("kind"), x.alias("value"),
            F.right(F.get(between, i), F.lit(BEFORE_CHARS)).alias("before"), F.left(F.get(between, i + 1), F.lit(1)).alias("after")))

    def ends(found: Column, between: Column) -> Column:
        return running_totals(F.transform(found, lambda x, i: F.length(x) + F.length(F.get(between, i))))

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: F.when(F.size(found) == 0, F.array().cast(SPAN)).otherwise(
        let(F.split(text, pattern, -1), lambda between: let(ends(found, between), lambda e: placed(found, between, e)))))


def span_names(spans: Column, kinds) -> Column:
    """``kind:start:end`` of every span."""
    names = F.array(*map(F.lit, kinds))
    return F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string")))


def apart_from(spans: Column, others: Column) -> Column:
    """The spans that overlap none of the others."""
    return F.filter(spans, lambda s: ~F.exists(others, lambda o: (o["start"] < s["end"]) & (s["start"] < o["end"])))


def by_place(spans: Column) -> Column:
    """Spans by start, then kind."""
    return F.transform(F.sort_array(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s.alias("span")))), lambda x: x["span"])


def by_kind(spans: Column) -> Column:
    """Spans by kind, then start."""
    return F.transform(F.sort_array(F.transform(spans, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s.alias("span")))), lambda x: x["span"])
