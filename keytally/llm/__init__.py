"""Operators that prepare text corpora for training language models.

Each module holds one operator as DataFrame -> DataFrame functions plus a
``(spark, tables_dir)`` report that applies it to a whole table.  Nothing
outside this package imports it.
"""
