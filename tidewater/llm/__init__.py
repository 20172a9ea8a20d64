"""Operators for preparing text corpora that language models are trained on.

Each module holds one operator with a general interface on DataFrames;
``jobs`` applies them to the stored tables.
"""
