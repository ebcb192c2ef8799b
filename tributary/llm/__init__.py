"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own interface, and a job
``(spark, tables_dir) -> DataFrame`` that applies it to a whole table.
"""
