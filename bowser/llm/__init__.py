"""Preparation of text corpora for language-model training.

Each module holds one operator on a table of documents (``doc_id``, ``text`` and
any further columns) and the report over the stored tables that applies it.
"""
