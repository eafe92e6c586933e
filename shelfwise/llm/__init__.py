"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operation on documents, conversations or vectors; the
functions in ``queries`` apply them to whole tables.
"""
