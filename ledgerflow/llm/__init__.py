"""Operators for preparing language-model training data.

Each module holds one operator; ``queries`` applies them to the document,
page, conversation and embedding tables. Nothing else in the library imports
this subpackage.
"""
