"""Operators that prepare a text corpus for language-model training. Nothing else in the library depends on them.

A *document table* has the columns ``doc_id`` and ``text``. Unless documented otherwise, an operator reads only the
columns it lists, so other columns can have any name; null text is treated as empty; and every row produces a result,
even if its ID is null or duplicated. Empty input produces an empty result with the usual schema. Text offsets are
zero-based code point indices, and end offsets are exclusive.
"""
