"""Preparation of text, page and embedding corpora for language-model training.

Each module holds one operator: a function that takes DataFrames and returns
DataFrames. ``queries`` binds the operators to a folder of Parquet tables.
"""
