"""Structured Streaming versions of the load and the monitors.

Every job reads its source as a stream with a checkpoint, so each message or
row is processed once across stops and restarts.  Sinks are written per
micro-batch into a folder named by the batch id and overwritten on replay,
which makes ``foreachBatch`` output exactly-once.
"""
