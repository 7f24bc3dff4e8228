"""logwell: web-click and text-stream analytics on Spark DataFrames.

The same column functions and DataFrame operators serve batch tables and
Structured Streaming micro-batches:

* ``functions``  column expressions (UTF-8 repair, Java-style splitting,
  access-log field parsing, epoch-aligned time buckets);
* ``sources``    table and stream readers with declared schemas;
* ``operators``  DataFrame -> DataFrame building blocks (tokens, clicks,
  blocklists, counter cells, ranking, running totals);
* ``plans``      the named queries, each a function of (spark, tables_dir);
* ``streaming``  long-running jobs with checkpoints and replay-safe writes;
* ``sinks``      writers for JDBC, message topics, text reports and keyed
  Parquet tables.
"""

__version__ = "0.1.0"
