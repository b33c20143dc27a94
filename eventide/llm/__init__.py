"""Operators that prepare text and vectors for training language models.

Each module holds one operator with a general interface over DataFrames, and a
job ``(spark, folder)`` that applies it to the tables of a folder. Work on whole
texts runs in Arrow batches; what has to meet across documents is exchanged as
fingerprints, never as expanded rows for every word or byte.
"""
