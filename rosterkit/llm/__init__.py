"""Preparing text corpora for language-model training.

Every module holds one operator: a function from DataFrames to a DataFrame
that the rest of a pipeline can use, and a query of ``(spark, folder)`` that
applies it to the tables of a folder and returns one digest row per input row.
"""
