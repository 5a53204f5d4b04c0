"""Preparing text corpora for language-model training.

Operators over a table of documents (``doc_id``, ``text``, ``lang``,
``source``) or of embeddings.  Nothing else in the library depends on this
subpackage.
"""
