"""Property test: the Spark decoder agrees with a strict Python JSON decoder on random
property texts, well formed and damaged (truncated, trailing text, wrong shapes)."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st

from graphsync.operators.records import validate


def reference_decode(text):
    """Strict decoding in plain Python: the decoded list, or None when not loadable."""

    def no_constants(x):
        raise ValueError(x)

    try:
        v = json.loads(text.strip(" \t\n\r"), parse_constant=no_constants)
    except ValueError:
        return None
    if not isinstance(v, list):
        return None
    out = []
    for e in v:
        if not isinstance(e, dict) or not isinstance(e.get("name"), str):
            return None
        val = e.get("value")
        if val is None:
            out.append((e["name"], None))
        elif isinstance(val, str):
            out.append((e["name"], val))
        elif isinstance(val, bool):
            out.append((e["name"], "true" if val else "false"))
        else:
            out.append((e["name"], str(val)))
    return out


text_chars = st.text(alphabet=st.characters(codec="utf-8", exclude_categories=("Cs",)), max_size=12) | st.sampled_from(
    ['a"b', "x]", "[{", "}", "\\", "é", "é", "", " ", "line\nbreak"]
)
values = st.none() | text_chars | st.integers(-10**12, 10**12) | st.booleans()
entry = st.builds(lambda n, v, has_v: {"name": n, "value": v} if has_v else {"name": n},
                  text_chars, values, st.booleans())
odd_entry = st.sampled_from([{"value": "orphan"}, {"name": None}, {"name": 5}, "s", 7, [], {}])
seps = st.sampled_from([(",", ":"), (", ", ": "), (" ,", " : ")])
ws = st.sampled_from(["", " ", "\n", "\t ", "  \r\n"])


@st.composite
def property_text(draw):
    items = draw(st.lists(entry, max_size=5))
    if draw(st.integers(0, 9)) == 0:
        items.insert(draw(st.integers(0, len(items))), draw(odd_entry))
    item_sep, key_sep = draw(seps)
    body = json.dumps(items, separators=(item_sep, key_sep), ensure_ascii=draw(st.booleans()))
    damage = draw(st.integers(0, 9))
    if damage == 0 and len(body) > 1:
        body = body[: draw(st.integers(1, len(body) - 1))]
    elif damage == 1:
        body = body + draw(st.sampled_from(["]", " x", "[]", "}", ","]))
    elif damage == 2:
        body = body.replace('"', "'")
    elif damage == 3:
        body = json.dumps({"name": "k", "value": 1})
    return draw(ws) + body + draw(ws)


@settings(max_examples=4, deadline=None)
@given(st.lists(property_text(), min_size=60, max_size=120))
def test_decoder_agrees_with_strict_python(spark, texts):
    rows = [("l", f"n{i}", t, 1) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "nodelabel string, nodename string, properties string, timestamp bigint")
    got = {r["nodeName"]: (None if r["reason"] else [tuple(e) for e in r["properties"]])
           for r in validate(df, "node").collect()}
    for i, t in enumerate(texts):
        assert got[f"n{i}"] == reference_decode(t), t
