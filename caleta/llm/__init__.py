"""Operators for preparing language-model training text: filters, de-duplication, scoring, scans and tokens.

Every operator takes a DataFrame and returns a DataFrame. Columns are named by
argument, and only those columns are read, so further columns of any name do
no harm. :mod:`caleta.llm.queries` applies each operator to a stored table.
"""
