"""Jobs that apply the operators to the site, game and player sources.

A job is a function of `(spark, source_dir, ...)` that returns a DataFrame, and can be run by name
from the command line. Jobs that persist tables take a `warehouse_dir`, reuse its existing tables
and build any missing ones first. If it is omitted, they use a new scratch warehouse.

Each module has a companion `_sql` module with equivalent DuckDB reference queries for the tests.
"""
