"""Operators that prepare text collections for training language models.

Each module holds one operator on a DataFrame of documents or vectors;
:mod:`slicecopy.llm.jobs` applies them to the tables of a folder.
"""
