"""Operators for preparing language-model training text.

Each module holds one operator on a table of documents (``doc_id``, ``text``);
``jobs`` applies them to the tables of a folder. Nothing outside this
subpackage imports it.
"""
