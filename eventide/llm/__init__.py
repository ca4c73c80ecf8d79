"""Text operators for building language-model training data.

Each module holds one operator as functions from DataFrames to DataFrames, and a
job of ``(spark, folder)`` that runs it over a table of the folder.
"""
