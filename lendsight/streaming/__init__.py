"""Restart-safe Structured Streaming jobs over the event logs."""

from lendsight.streaming.sinks import BatchSink, read_batches, read_upserts

__all__ = ["BatchSink", "read_batches", "read_upserts"]
