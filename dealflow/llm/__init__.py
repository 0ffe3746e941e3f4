"""Operators that prepare text for training language models.

Each module holds one operator over a table of documents (``doc_id``, ``text``
and any further columns) and the report that applies it to a whole table.
"""
