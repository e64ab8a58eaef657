"""Operators for preparing language-model training data with Spark.

Each module holds one operator with a general interface over DataFrames.
`jobs` applies them to the tables of a folder.
"""
