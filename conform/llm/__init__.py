"""Operators for preparing language-model training text on Spark.

Each module holds one operator as functions of DataFrames, and a function of
``(spark, tables_dir)`` that applies it to the stored tables.
"""
