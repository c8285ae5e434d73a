"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own general interface, and one query
function taking ``(spark, tables)`` that applies it to whole tables.
"""
