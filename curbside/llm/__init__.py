"""Operators that prepare a text corpus for training a language model.

Nothing else in the library depends on this package. Each operator reads only its documented columns,
usually `doc_id` and `text`. Reporting operators ignore all other columns, while operators that filter
or transform documents pass them through unchanged, regardless of column name.
"""
