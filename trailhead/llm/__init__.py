"""Preparing text corpora for training language models.

Operators over ``documents`` (doc_id, text, lang, source, n_chars) and the tables
beside it. Each has a general interface on DataFrames and a thin job taking ``(spark, folder)``.
"""
