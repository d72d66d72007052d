"""Preparing text and embedding corpora for model training, as Spark jobs.

Operators take and return DataFrames.  ``rowtide.llm.queries`` applies each of
them to landed tables; nothing outside this package depends on it.
"""
