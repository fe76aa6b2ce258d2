"""Operators that turn raw text tables into training data for language models.

Each module holds one operator on DataFrames; `jobs` applies them to the tables
of a folder. Nothing else in the library depends on this package.
"""
