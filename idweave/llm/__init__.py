"""Corpus preprocessing for language model training: filtering, deduplication, redaction and packing.

Operators accept any DataFrame with the required columns and ignore all other columns, regardless of name.
``idweave.llm.jobs`` applies them to a directory of tables. Nothing else in the library depends on this package.
"""
