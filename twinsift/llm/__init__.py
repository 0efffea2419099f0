"""Operators that turn crawled pages and documents into training data for language models.

All operators treat null text as an empty string and return an empty result for empty input. Operators that add
columns preserve every input row and column, but overwrite input columns with the same name as an output column.
"""
