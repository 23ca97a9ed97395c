"""Operators that prepare text collections for language-model training.

Each module holds one operator as a function from DataFrame to DataFrame and
a small job that applies it to the tables of a folder.
"""
