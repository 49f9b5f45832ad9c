"""Structured Streaming versions of the sync, gold and monitoring jobs.

Sinks are versioned Parquet tables updated from `foreachBatch`. A version is named by
the micro-batch id and the table's pointer records the last applied batch, so a batch
replayed after a failure is recognised and changes nothing (exactly-once effect on
top of the checkpointed source offsets).
"""
