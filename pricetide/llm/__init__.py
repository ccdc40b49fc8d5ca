"""Operators that turn a raw text corpus into training data.

Each module holds one operator over plain DataFrames; ``queries`` applies them
to a folder of corpus tables. Nothing outside this package imports it.
"""
