"""Operators that prepare text corpora for training language models.

Every module has one operator with its own general interface, and a job
``name(spark, folder)`` that applies it to the whole of a given table.
"""
