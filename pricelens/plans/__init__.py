"""Predefined queries and jobs over an archive directory. Each takes `(spark, data_dir)` and returns a DataFrame.

Most modules have a companion `_sql` module with an independent reference implementation in DuckDB SQL.
The tests compare the results of the two.
"""
