"""Preparing text corpora for training language models: filtering, deduplicating, mixing, packing.

Every operator takes a table of documents with a ``text`` column and, where needed, an integer
``doc_id`` and a ``source``. See the README in this folder for details.
"""
