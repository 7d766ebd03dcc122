"""Prepare text corpora for language-model training: filtering, deduplication, mixing, tokenization and archiving.

Operators read their documented input columns, usually ``doc_id`` (an integer) and ``text``. Other columns are
ignored, or passed through where documented; an input column with the same name as an output column is overwritten.
Empty input produces empty output.
"""
