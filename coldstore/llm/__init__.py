"""Operators that prepare a text corpus for training language models.

They expect DataFrames with an integer `doc_id` column and a `text` column. Nothing else in the
library depends on this package, and only this package runs Python on the executors.
"""
