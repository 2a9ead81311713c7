"""Small documents that the tests make up, odd ones included."""

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, kept string, spans string, size string, copies string, n_words string"


def documents(spark, texts, source="a"):
    """Documents numbered from 1 with the given texts, and further columns whose names operators use too."""
    return spark.createDataFrame([(i, t, "en", source, None if t is None else len(t), "k", "s", "z", "c", "w") for i, t in enumerate(texts, 1)], SCHEMA)


#: Null, empty, blank, one word, a repeat, and a long text without spaces.
ODD = [None, "", " \n\t ", "word", "word", "x" * 50_000, "𝒳 é ▁ 漢字  two  spaces "]
