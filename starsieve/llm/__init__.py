"""Operators that turn a raw text corpus into training data for language models.

Operators that return a DataFrame select only the input columns specified by the caller, so other columns
cannot collide with their own. Rows with a null id are dropped, since no output row could reference them.
"""
