"""Operators for preparing text corpora: identify, deduplicate, filter, score and encode documents.

Each module holds one operator that takes DataFrames and parameters;
:mod:`gridmeter.llm.queries` applies them to the tables of a data folder.
"""
