"""The library's jobs configured for a shop schema; each takes `(spark, data_dir)` and returns a DataFrame.

The tables in `data_dir` are never modified. Jobs that write output use a new scratch folder and
return the data read back from it. Each `*_sql` module defines the expected results of the
corresponding job module in plain DuckDB SQL.
"""
