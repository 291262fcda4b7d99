"""Named queries over a data directory: each takes `(spark, data_dir)` and returns a DataFrame.

The data directory is never modified. A query that runs a job performs a dry run against a scratch
copy in the shared directory. Each module has a companion `*_sql` module with an independent
reference implementation in DuckDB SQL; the tests compare the two. Where a query takes `as_of`,
it defaults to today.
"""
