"""Preparation of text corpora for language-model training, on Spark.

Each module holds one operator: a general function over DataFrames, and a
query function of (spark, folder) that applies it to the stored tables.
"""
