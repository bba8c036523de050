"""Predefined queries over a directory of fleet tables. Each takes `(spark, data_dir)` and returns a DataFrame.

Plans only read tables and compose operators. Plans that run a job write its tables to a new directory under
`spark.checkpoint.dir` and read the result back. The `.sql` files next to the queries are reference
implementations in DuckDB SQL, written for clarity rather than scale. The tests check that the results match.
"""
