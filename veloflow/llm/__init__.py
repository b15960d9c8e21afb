"""Preparing text corpora for language-model training.

Each module holds one operator on a table of documents (an integer id and a
text) or web pages; ``queries`` applies them to the tables of a data folder.
"""
