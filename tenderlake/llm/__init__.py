"""Operators that prepare text corpora for training language models.

Each module holds one operator with its parameters, and the query that applies
it to whole tables. Tables are ``documents`` (doc_id, text, lang, source,
n_chars), ``benchmark`` (item_id, text) and ``conversations``.
"""
