"""Operators for preparing language-model training data.

Each module holds one operator over DataFrames and a job that applies it to a
folder of Parquet tables.  Nothing else in the library imports this package.
"""
