"""Operators for preparing text corpora for language-model training.

Each module holds one operator: a function from a documents DataFrame (``doc_id``, ``text`` and any other
columns) to its result, and a job that applies it to the ``documents`` table of a tables folder.  The rest of
the library does not depend on this subpackage.
"""
