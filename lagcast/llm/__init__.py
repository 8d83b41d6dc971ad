"""Operators that prepare a text corpus and its embeddings for training a language model.

Documents are rows with an integer ``doc_id`` and a ``text``; vectors are rows with an integer ``vec_id`` and an
``embedding``. Nothing else in the library depends on this package.
"""
