"""Preparing text corpora for language-model training on Spark.

Each module holds one operator with a general interface (DataFrame in,
DataFrame out) and the thin query that applies it to a folder of tables.
"""
