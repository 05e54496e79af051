"""Text corpus preparation for language-model training: filtering, deduplication, mixing and encoding.

Operators take a DataFrame of documents with ``doc_id`` (an integer) and ``text``. Each module documents
how its operator handles edge cases. Nothing else in the library depends on this package.
"""
