"""Predefined queries over a folder of input tables. Each takes a SparkSession and that folder, and returns a DataFrame.

Queries that write tables use a new store in the shared temp directory and return the data read back from it. Each
module has a companion ``<module>_sql`` with equivalent DuckDB SQL, which the tests use to verify the results.
"""
