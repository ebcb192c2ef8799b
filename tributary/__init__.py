"""Micro-batch stream analytics on PySpark.

Transforms are plain ``DataFrame -> DataFrame`` functions that know nothing
about transport, so the same code runs over a static table (a replay of many
batches, with ``batch_id`` as a grouping column) and inside
``foreachBatch`` of a Structured Streaming query (one batch at a time).

Sub-packages:

* ``sources``   -- readers for landed files, line feeds, message logs and tables
* ``functions`` -- column expressions: splitting, JSON decoding, profile fields
* ``operators`` -- reusable DataFrame operators: tokens, joins, keyed upserts,
  offset audits, ordered and approximate aggregates
* ``plans``     -- the jobs, each a function ``(spark, tables_dir) -> DataFrame``
* ``sinks``     -- console, text, JDBC, keyed document store, quarantine
* ``streaming`` -- per-batch runner with checkpoints, empty-batch skipping and
  ordered fan-out to several sinks
"""

__version__ = "0.1.0"
