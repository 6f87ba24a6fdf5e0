"""Operators for preparing text corpora to train language models on.

Nothing else in the library imports this subpackage. Each module holds one operator; ``queries``
applies them to the tables of a data folder.
"""
