"""Operators that turn a table of documents into training data for language models.

All operators read the columns ``doc_id`` and ``text`` and, unless documented otherwise, handle edge
cases the same way. Null text is treated as empty. A null or duplicate ``doc_id`` is passed through,
with one output row per input row. Empty input produces an empty result. Other columns are ignored,
regardless of name. Each text is processed whole, so memory use scales with the longest text.
"""
