"""Text corpus preparation for language model training: filtering, deduplication, mixing and tokenization.

Document tables have an integer ``doc_id`` and a ``text`` column. Nothing else in the library depends on this package.
"""
