"""Corpus preparation for language model training: filter, deduplicate, mix, format and pack.

Documents are rows with `doc_id` and `text` columns; some operators also need `source` or `lang`.
All operators treat null text as empty and split words on ASCII whitespace.
"""
