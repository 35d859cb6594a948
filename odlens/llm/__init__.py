"""Operators that prepare text corpora for training language models.

Each module holds one operator on plain DataFrames; ``odlens.llm.jobs`` applies
them to the tables of a data folder.
"""
