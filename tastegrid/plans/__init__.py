"""Named queries. Each takes a SparkSession and a table source, and returns a DataFrame.

Queries that can be expressed in SQL are followed by their reference SQL in a `*_SQL` constant.
"""
