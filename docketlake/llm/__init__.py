"""Operators for preparing language-model training data from document tables.

Each module holds one operator with its own interface; ``jobs`` applies them
to whole tables of a folder.
"""
