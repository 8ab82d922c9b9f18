"""Operators that prepare a text corpus for language model training.

Each operator reads ``doc_id``, ``text`` and any columns listed in its docstring. Other columns do not
affect it, regardless of their names. Every row is treated as a document, even if its ID is null or
duplicated. Null text is treated as empty, and empty input produces empty output. Nothing else in
the library depends on this package.
"""
