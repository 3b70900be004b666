"""Operators that prepare text for training language models. The rest of the package does not use them.

A document DataFrame has an integer ``doc_id`` column and a ``text`` column. Operators that return the
documents preserve all other columns, but an added column overwrites an existing one of the same name.
"""
