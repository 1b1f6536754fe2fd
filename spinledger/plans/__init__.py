"""Named queries. Each takes a SparkSession and the input data directory, and returns a DataFrame.

Queries only compose sources, operators and jobs. Each module has a companion `<module>_sql` with
reference DuckDB SQL, which the tests use to verify the query results.
"""
