"""Operators that prepare a text corpus for training language models.

Each module holds one operator as functions from DataFrame to DataFrame (or Column to
Column); ``queries`` applies them to the tables of a data folder. Nothing outside this
subpackage imports it.
"""
