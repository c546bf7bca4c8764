"""Operators that prepare text corpora for training language models.

Each module holds one operator; ``jobs`` applies them to a folder of tables.
"""
