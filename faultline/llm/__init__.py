"""Operators that prepare text corpora for training language models.

Each module holds one operator as a DataFrame-to-DataFrame function with its
own parameters, and a thin query of ``(spark, data_dir)`` that applies it to a
whole table.
"""
