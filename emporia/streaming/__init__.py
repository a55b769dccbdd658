"""Structured Streaming jobs: continuous login summaries and alerts, order
upserts and exactly-once ingestion of arriving login files.

Every job keeps its progress in a checkpoint folder and can be stopped and
restarted without loss or double counting; sinks are written from
``foreachBatch`` with writes that are idempotent per micro-batch.
"""
