"""Preparing text corpora for language-model training.

Every module holds one operation on a table of texts, web pages or captures:
cleaning, deduplication, filtering, mixing, sharding and tokenising.
"""
