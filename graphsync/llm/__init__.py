"""Preparing text corpora for language-model training: filtering, near-duplicates, privacy,
mixing, tokenizing, scoring and web archives. Each module is one operator over DataFrames
with the columns of ``documents`` (doc_id, text, lang, source, n_chars)."""
