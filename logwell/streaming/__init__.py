"""Long-running Structured Streaming jobs built from the same operators as the table queries.

Each job is a function that takes a streaming DataFrame (from
:mod:`logwell.sources.streams`), output and checkpoint locations, and returns
the started :class:`~pyspark.sql.streaming.StreamingQuery`. Batch functions
write replay-safe outputs (see :mod:`logwell.sinks.tables`), so a batch that
is re-run after a failure changes nothing.
"""
