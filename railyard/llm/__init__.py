"""Preparation of text corpora for language-model training.

Operators over documents, web pages and embeddings: token counts, secret
scans, repeated passages, main text of pages, nearest neighbours, near-copies,
subword encoding, sequence packing, quality rules and a quality classifier.
Each takes DataFrames and returns a DataFrame.
"""
