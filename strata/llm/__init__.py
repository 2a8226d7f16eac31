"""Operators that prepare text and embedding corpora for training language models.

Each module holds one operator with its own interface on DataFrames, and a thin
job taking ``(spark, tables_dir)`` that applies it to a whole stored table.
"""
