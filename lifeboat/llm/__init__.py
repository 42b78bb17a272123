"""Preparation of text corpora for training language models.

Each module holds one operator with a general interface over DataFrames, and a thin
job of ``(spark, folder of tables)`` that applies it to a whole table.
"""
