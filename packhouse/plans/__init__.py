"""Predefined queries: each takes a SparkSession and a folder of input tables, and returns a DataFrame.

Queries that write data also take an ``output`` folder, which defaults to a new folder under
``spark.checkpoint.dir``.
"""
