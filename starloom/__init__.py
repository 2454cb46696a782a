"""starloom: warehouse, clickstream and log analytics as Spark DataFrame jobs.

The package is organised by what a piece of code does:

* ``sources``   -- readers and writers for Parquet, JSON, CSV, text and JDBC.
* ``functions`` -- Column-level helpers (time decoding, keys, labels, UDF hooks).
* ``operators`` -- DataFrame -> DataFrame building blocks (cleaning, joins,
  aggregates, windows, merges, layouts, quality checks, text parsing).
* ``plans``     -- the dimensional models and reports composed from them.
* ``streaming`` -- Structured Streaming versions of the play-log jobs.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
