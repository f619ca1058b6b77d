"""Preparation of text corpora for language-model training.

Each module holds one operator on a table of documents; ``queries`` applies
them to the tables of a folder.  Nothing else in the library imports this
subpackage.
"""
