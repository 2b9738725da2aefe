"""Sensor telemetry on Spark: ingest JSON device messages into a partitioned point store and
answer monitoring questions over it, in batch and as Structured Streaming jobs.

Subpackages: ``functions`` (column expressions), ``sources`` (log and store readers and
writers), ``operators`` (DataFrame-to-DataFrame steps), ``plans`` (the named jobs and their
reference SQL) and ``streaming`` (streaming ingest, live aggregates, continuous upsert, tap).
"""
