"""Preparation of text corpora for language-model training, one module per operation.

The operators take DataFrames of documents (``doc_id``, ``text`` and any further columns) and
return DataFrames; ``jobs`` binds each of them to the tables of one folder. Unless a module says
otherwise, a word is a run of bytes other than the six ASCII white-space characters, a NULL text
counts as an empty one, rows that repeat a ``doc_id`` are separate documents, and input columns
that an operator does not name are ignored, whatever they are called.
"""
