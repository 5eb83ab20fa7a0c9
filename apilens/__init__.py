"""apilens: HTTP API log analytics on Spark.

Turns platform-log messages and gateway access-log lines into typed request
tables, collapses URLs into endpoint templates, and computes daily call
counts, response-time totals, peak calls per minute, module hits, hourly
client-IP traffic and the busiest endpoints of each hour and minute.  The same
DataFrame operators run in batch jobs and under Structured Streaming, with
replay-safe output to tables, key-value stores and JDBC databases.

Layout:

- ``functions``: column expressions (endpoint templates, UTC day and minute
  arithmetic, lenient JSON number handling).
- ``sources``: table, file, bus and landing-folder readers.
- ``operators``: ``DataFrame -> DataFrame`` transforms (parsing, filters,
  aggregates, window reports, metric-store layout, offsets, sketches).
- ``sinks``: partitioned tables, versioned tables, key-value hashes, JDBC.
- ``plans``: whole jobs over a folder of tables, one function per report.
- ``streaming``: Structured Streaming jobs built from the same operators.
"""

__version__ = "0.1.0"
