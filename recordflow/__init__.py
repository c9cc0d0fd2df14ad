"""recordflow: batch and streaming jobs over typed user records and document collections.

The library is a set of plain functions that take and return Spark DataFrames
(or Columns), so they compose with ``DataFrame.transform`` and leave planning to
Catalyst. It never creates or stops the caller's session.

Packages:

* ``recordflow.sources``   – in-memory inputs, Parquet tables and document collections.
* ``recordflow.functions`` – Column functions: strict and relaxed JSON reading, integer operators.
* ``recordflow.operators`` – DataFrame operators: binding to the user record, grouping,
  de-duplication, version selection, profiles and caller-supplied Python functions.
* ``recordflow.plans``     – multi-step plans: match stages, appended keyed tables, exports.
* ``recordflow.streaming`` – Structured Streaming jobs with checkpointed, exactly-once sinks.
* ``recordflow.jobs``      – runnable jobs, each a function of ``(spark, folder)`` that reads
  the stored tables in ``folder`` and returns its result DataFrame.
* ``recordflow.cli``       – runs one job from the command line and writes its result.
"""

__version__ = "0.1.0"
