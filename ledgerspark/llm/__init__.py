"""Preparation of text corpora for language-model training.

Each module holds one operator over a table of documents; ``jobs`` applies
them to a folder of tables. Nothing else in the library imports this package.
"""
