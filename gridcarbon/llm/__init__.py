"""Operators that prepare text corpora for language-model training.

Each module holds one operator over DataFrames and a thin job of
(spark, data_dir) that applies it to the landed ``documents`` table.
"""
