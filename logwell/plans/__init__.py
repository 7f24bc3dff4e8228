"""Named queries: each is a function of (spark, tables_dir) returning a DataFrame.

Result SQL constants (DuckDB dialect, over views named like the tables)
state independently what several queries return; the tests compare both.
"""
