"""Operators that prepare a text corpus for language-model training.

Each module holds one operator on DataFrames and the job that applies it to
the tables of a folder.  Nothing else in the library imports this package.
"""
