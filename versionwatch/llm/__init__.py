"""Preparation of text corpora for language-model training, as Spark jobs.

Every operator takes a DataFrame of documents (``doc_id``, ``text``, further columns
ignored or carried through) and returns a DataFrame; ``queries`` applies them to the
stored tables.
"""
