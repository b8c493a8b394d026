"""Operators that prepare text for training language models.

Each module holds one operator on Spark DataFrames: secret scan, document
fingerprints, byte-level tokens, language identification, near-duplicates,
language-model scores, repeated passages, chat formatting, common lines and
benchmark leaks. :mod:`faregrid.llm.queries` applies them to the tables.
"""
