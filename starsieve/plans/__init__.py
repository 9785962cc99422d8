"""Predefined queries. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Queries that write results take an ``output`` directory, which defaults to a new one under the shared directory.
"""
