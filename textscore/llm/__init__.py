"""Operators that turn a raw corpus into training data for language models.

Nothing else in the library imports this package. It requires ``xxhash``, ``zstandard`` and ``tokenizers``.

Row-wise operators add their columns to the input, replace columns of the same name and keep every row. Operators
that compare rows identify them by an integer id, as described in ``rows.deduplicate_by_id``.
"""
