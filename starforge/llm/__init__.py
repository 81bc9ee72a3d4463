"""Operators for preparing text corpora for language-model training.

Each module holds one operator on DataFrames of documents (``doc_id``,
``text`` and any other columns).  ``queries`` applies them to a folder of
Parquet tables.  Nothing else in the package imports this one.
"""
