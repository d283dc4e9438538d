"""Operators that turn raw text into training data for language models.

Every operator takes a DataFrame and the names of its input columns. A *report* returns the id and
its result columns, ignoring all other columns. A *filter* returns the input columns unchanged,
regardless of their names. Null text is always treated as an empty string.
"""
