"""Structured Streaming jobs over the snapshot topic: the archive, the feeds and the live
rankings. Every job takes its source stream, output paths and checkpoint folder as arguments,
and resumes from its checkpoint after a restart."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter


def with_trigger(writer: DataStreamWriter, trigger: dict | None) -> DataStreamWriter:
    """Apply a trigger given as keyword arguments, e.g. {'availableNow': True} or
    {'processingTime': '1 minute'}; None keeps Spark's default (run batches back to back)."""
    return writer.trigger(**trigger) if trigger else writer
