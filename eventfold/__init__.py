"""eventfold: turn raw event feeds into queryable tables with Spark.

The package is a set of plain functions from DataFrame to DataFrame (they
compose with ``DataFrame.transform``), plus readers, sinks and streaming jobs
built on them. Stateless transforms accept batch and streaming input alike.

Subpackages:

- ``functions``: column expressions (strict integer parsing, field splitting,
  strict JSON decoding, epoch-millisecond time, UTF-8 handling).
- ``sources``: table, text, JSON and message-log readers with declared schemas.
- ``operators``: parsing with quarantine, views and computed columns,
  aggregates, de-duplication, change folding and nested-data flattening.
- ``sinks``: exactly-once file sinks, changelog tagging, keyed snapshots.
- ``streaming``: Structured Streaming jobs with checkpoints and restarts.
- ``plans``: the named jobs, each a function of ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
