"""Structured Streaming jobs; every job takes its checkpoint folder and a trigger.

``trigger`` is passed to ``DataStreamWriter.trigger`` (for example ``{"processingTime": "2 seconds"}``
for a running job, ``{"availableNow": True}`` to process what is there and stop).
"""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter

# Micro-batch interval of the live jobs.
LIVE_TRIGGER = {"processingTime": "2 seconds"}
# Process everything available now, then stop.
DRAIN_TRIGGER = {"availableNow": True}


def with_trigger(writer: DataStreamWriter, trigger: dict | None) -> DataStreamWriter:
    """Applies ``trigger`` (default: the live two-second interval)."""
    return writer.trigger(**(trigger or LIVE_TRIGGER))
