"""Predefined jobs that run on a directory of the standard tables.

Every job is a function of `(spark, tables)` that returns a DataFrame. Jobs that write data also accept an `output`
directory, which defaults to a new working directory. Each module has a companion `<module>_sql` with equivalent
DuckDB queries, which the tests use as a reference.
"""
