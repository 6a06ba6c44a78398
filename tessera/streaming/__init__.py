"""Structured Streaming jobs: message logs, windowed counts, running totals, watched files.

Stream jobs are built from two stages.  ``MessageLog`` turns a stream of
delivered lines (with redeliveries) into an exactly-once log of first
deliveries.  Stateful counting then runs as ordinary Structured Streaming
aggregations (windows, watermarks, state store, ``applyInPandasWithState``)
over that log.  Every query keeps its progress in a checkpoint folder and
every sink is written once per batch id, so a restart neither loses nor
repeats a batch.
"""
