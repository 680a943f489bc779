"""Operators that turn a raw text corpus into training data for language models.

The input is a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Other columns are ignored,
regardless of name: reporting operators return only their own output columns, and filtering operators return their input
rows unchanged. IDs may be null or duplicated, and empty input produces empty output.

Nothing outside this package depends on it.
"""
