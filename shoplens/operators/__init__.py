"""Operators on page-view tables: routing, ranking, matrix and reports.

Every operator takes and returns DataFrames and works unchanged on batch
and streaming inputs unless its docstring says otherwise.
"""
