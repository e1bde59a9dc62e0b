"""Operators that prepare text corpora for training language models.

Each module holds one operator: its functions take and return DataFrames, and a
function of ``(spark, data_dir)`` runs it over a folder of Parquet tables.
"""
