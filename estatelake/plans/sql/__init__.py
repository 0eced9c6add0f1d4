"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``{name}.sql`` beside this module computes the job of the same name
over views registered under the input table names; tests compare the Spark
job with it.  ``_silver.sql`` holds the shared silver-table definitions as
common table expressions prepended to every statement.
"""
