"""Operators that prepare web-scale text for training language models.

Each module holds one operator and works on any DataFrame with an id and a
text column. ``jobs`` applies them to the tables of a corpus folder. Nothing
outside this subpackage imports it.
"""
