"""Preparing text corpora for language-model training.

Each module holds one operator over a table of documents (or conversations):
quality ranking, line-template dedup, near-duplicate groups, repeated spans,
benchmark leaks, language spans, fingerprints, token counts, chat formatting
and sequence packing. `queries` applies them to a folder of tables.
"""
