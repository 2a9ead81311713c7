"""Property-list column functions.

Delivered properties are JSON text meant to be an array of ``{"name": .., "value": ..}``
objects. Decoding is strict: the text, ignoring JSON white space around it, must be one
JSON array (double quotes only, no NaN, nothing after it) whose elements are all objects
with a string member ``name``. Each element becomes ``(name, value)``, the value being a
JSON string's content, another value's JSON text, or null when null or absent. Other
members are ignored; order and repeats are kept.

Everything here is a Column expression evaluated on the executors; no Python UDFs.
``from_json`` reads ``name`` and ``value`` as VARIANT so that their JSON types stay
visible, and a number name is rejected. A variant doesn't keep how a number was written, nor
an object with repeated members, so where such values occur the text is read again as strings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from graphsync.schema import RESERVED

_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_VARIANT_LIST = "array<struct<name:variant,value:variant>>"
_STRING_LIST = "array<struct<name:string,value:string>>"
_WS = r"[ \t\n\r]*+"
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
# From the start or the last match, up to a member whose value is a number.
_NUMBER_MEMBER = rf'\G((?:[^"]++|{_STRING}(?!{_WS}:{_WS}-?[0-9]))*+{_STRING}{_WS}:{_WS})(-?[0-9][0-9.eE+-]*+)'
_PLAIN = r'"[^"\\\x00-\x1F]*+"'
_ENTRY = rf'\{{{_WS}"name"{_WS}:{_WS}{_PLAIN}{_WS},{_WS}"value"{_WS}:{_WS}(?:{_PLAIN}|null){_WS}\}}{_WS}'
# A whole list of entries with just a name and a string or null, written without escapes.
_SIMPLE = rf"^{_WS}\[{_WS}(?:{_ENTRY}(?:,{_WS}(?=\{{)|(?=\])))*+\]{_WS}\z"
# JSON white space: space, tab, line feed, carriage return.
_JSON_WS = " \t\n\r"


def trim_json(text: Column) -> Column:
    """The text without JSON white space at either end."""
    return F.btrim(text, F.lit(_JSON_WS))


def closes_at_end(trimmed: Column) -> Column:
    """True when the opening bracket closes at the last character, so nothing follows.

    String literals are removed first so that only structural brackets remain; the
    bracket depth must return to zero exactly once, at the end.
    """
    # Unrolled, possessive form: one regex step per escape sequence, not per character,
    # so multi-kilobyte values cannot exhaust the matcher's stack.
    no_strings = F.regexp_replace(trimmed, r'"[^"\\]*+(?:\\.[^"\\]*+)*+"', "")
    brackets = F.regexp_replace(no_strings, r"[^\[\]{}]", "")

    def step(state, c):
        depth = state["d"] + F.when(c.isin("[", "{"), 1).otherwise(-1)
        return F.struct(depth.alias("d"), (state["z"] + F.when(depth == 0, 1).otherwise(0)).alias("z"))

    return F.aggregate(
        F.split(brackets, ""),
        F.struct(F.lit(0).alias("d"), F.lit(0).alias("z")),
        step,
        lambda s: (s["d"] == 0) & (s["z"] == 1),
    )


def parse_variant_list(trimmed: Column) -> Column:
    """``from_json`` into ``array<struct<name: variant, value: variant>>``; null when malformed."""
    return F.from_json(trimmed, _VARIANT_LIST, _JSON_OPTIONS)


def is_simple(text: Column) -> Column:
    """True for lists that are valid as they stand and need no look at types: most of them."""
    return F.coalesce(text.rlike(_SIMPLE), F.lit(False))


def decoded_simple(text: Column) -> Column:
    """The ``(name, value)`` list of a text for which ``is_simple`` holds."""
    return F.from_json(text, _STRING_LIST, _JSON_OPTIONS)


def value_text(v: Column, plain: Column, quoted: Column) -> Column:
    """A JSON string's content, another value's JSON text, or null for JSON null or absent.

    ``plain`` is the value read as a string, ``quoted`` the same with numbers as written.
    """
    return (
        F.when(v.isNull(), plain)
        .when(F.is_variant_null(v), F.lit(None).cast("string"))
        .when(F.schema_of_variant(v) == "STRING", F.variant_get(v, "$", "string"))
        .when(json_type(v) == "number", quoted)
        .otherwise(F.to_json(v))
    )


def json_type(v: Column) -> Column:
    """JSON type of a variant value: string, number, boolean, null, object or array."""
    t = F.schema_of_variant(v)
    return (
        F.when(v.isNull() | F.is_variant_null(v), F.lit("null"))
        .when(t == "STRING", F.lit("string"))
        .when(t == "BOOLEAN", F.lit("boolean"))
        .when(t.startswith("OBJECT"), F.lit("object"))
        .when(t.startswith("ARRAY"), F.lit("array"))
        .otherwise(F.lit("number"))
    )


def properties_are_valid(text: Column, parsed: Column) -> Column:
    """Strict validity of delivered property text, given ``parse_variant_list`` of it.

    Assumes ``text`` is not null. Evaluated as a short-circuit chain so that the
    bracket scan only runs on text that already parsed.
    """
    trimmed = trim_json(text)
    names_are_strings = F.forall(
        parsed, lambda e: e.isNotNull() & e["name"].isNotNull() & (F.schema_of_variant(e["name"]) == "STRING")
    )
    return (
        F.when(~(trimmed.startswith("[") & trimmed.endswith("]")), F.lit(False))
        .when(parsed.isNull(), F.lit(False))
        .when(~names_are_strings, F.lit(False))
        .otherwise(closes_at_end(trimmed))
    )


def decoded_properties(text: Column, parsed: Column) -> Column:
    """The ``(name, value)`` list of a valid property text, given ``parse_variant_list`` of it."""
    def strings(needed: str, source: Column) -> Column:
        """Values read as strings, if the text has any that need it; else an empty list."""
        return F.coalesce(F.when(text.rlike(f":{_WS}{needed}"), F.from_json(source, _STRING_LIST, _JSON_OPTIONS)), F.array().cast(_STRING_LIST))

    plain = strings(r"[{\[]", trim_json(text))
    quoted = strings("-?[0-9]", F.regexp_replace(trim_json(text), _NUMBER_MEMBER, '$1"$2"'))
    both = F.zip_with(parsed, plain, lambda e, p: F.struct(e.alias("e"), p["value"].alias("plain")))
    return F.zip_with(
        both, quoted,
        lambda x, q: F.struct(
            F.variant_get(x["e"]["name"], "$", "string").alias("name"),
            value_text(x["e"]["value"], x["plain"], q["value"]).alias("value"),
        ),
    )


def decoded(text: Column) -> Column:
    """The ``(name, value)`` list of a valid property text."""
    return F.when(is_simple(text), decoded_simple(text)).otherwise(decoded_properties(text, parse_variant_list(trim_json(text))))


def entry_types(parsed: Column) -> Column:
    """Per entry of a valid parsed array: ``(name, type)`` with the JSON type of its value."""
    return F.transform(
        parsed,
        lambda e: F.struct(
            F.variant_get(e["name"], "$", "string").alias("name"),
            json_type(e["value"]).alias("type"),
        ),
    )


def is_reserved(name: Column) -> Column:
    return name.isin(*RESERVED)


def strip_reserved(props: Column) -> Column:
    """Drop every entry whose name is a bookkeeping name; keep the rest in order."""
    return F.filter(props, lambda e: ~F.coalesce(is_reserved(e["name"]), F.lit(False)))


def canonical(props: Column) -> Column:
    """Comparison form: bookkeeping entries removed, sorted by name then value (nulls first)."""
    return F.array_sort(strip_reserved(props))


def same_properties(a: Column, b: Column) -> Column:
    """True when two property lists have equal canonical forms (byte-for-byte strings).

    Lists that are equal as they stand, as most repeats are, need not be sorted.
    """
    return a.eqNullSafe(b) | canonical(a).eqNullSafe(canonical(b))
