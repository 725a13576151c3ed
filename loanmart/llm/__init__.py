"""Preparing a text corpus for language-model training.

Each module holds one operator on a documents table (``doc_id``, ``text``, ``source``, ...):
licence notices, toxicity, token counts, repeated passages, exact and near copies, benchmark
passages, URL rules and source mixing. ``queries`` applies each of them, with production
parameters, to the whole tables of one folder.
"""
