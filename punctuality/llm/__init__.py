"""Preparing text corpora for training language models.

Operators over tables of documents, pages and embeddings: token files and
token counts, benchmark decontamination, exact vector search, toxicity and
language classifiers, near-duplicate and repeated-passage removal, source
mixing and main-text extraction from web pages.  ``queries`` applies each of
them to the tables of a folder.
"""
