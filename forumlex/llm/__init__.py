"""Operators that turn raw documents, pages and conversations into training data.

Each operator selects its required columns and ignores all others, regardless of their names.
Nothing else in the library depends on this package.
"""
