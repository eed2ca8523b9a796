"""Corpus preparation for language model training: archiving, deduplication, filtering and mixing.

Unless documented otherwise, operators take DataFrames with an integer ``doc_id`` and a string ``text`` column and
ignore all other columns. Null text is treated as empty. Documents are never split, so task memory scales with the
length of the longest document.
"""
