"""Structured Streaming versions of the intake jobs.

Request logs arrive as files of Parquet rows. Repeat deliveries are dropped
with state keyed by request id, bounded by a watermark on the time the files
arrived. Micro-batches are written with
``foreachBatch`` into one folder per batch id (overwritten on a replay), so
a restarted query never leaves a second copy of a batch.
"""
