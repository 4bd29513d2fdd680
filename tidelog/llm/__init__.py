"""Preparing text corpora for language-model training.

Every operator takes a DataFrame of documents with the columns ``doc_id`` and
``text`` (others are ignored or passed on) and returns a DataFrame. ``jobs``
applies each of them to a folder of tables.
"""
