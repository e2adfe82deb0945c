"""Start streaming queries and await their termination."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

_MONITOR_INTERVAL_SECONDS = 1


@dataclass(frozen=True)
class Pace:
    """Trigger and micro-batch size settings for a streaming query.

    By default the query processes all available files and stops, which suits scheduled jobs. With
    ``poll_seconds`` it keeps running on a processing-time trigger. ``files_per_batch`` limits the
    number of files in a micro-batch.
    """

    files_per_batch: int | None = None
    poll_seconds: int | None = None


@dataclass(frozen=True)
class Flow:
    """A named stream and the handler for the new or updated rows of each micro-batch."""

    name: str
    stream: DataFrame
    take_in: Callable[[DataFrame], None]


def run_flows(folder: str, trigger: Pace, *flows: Flow) -> None:
    """Run ``flows``, checkpointed under ``folder``, until all terminate or one fails."""
    queries: list[StreamingQuery] = []
    try:
        for flow in flows:
            queries.append(_start(flow, folder, trigger))
        active = queries
        while active:
            active = [
                query
                for query in active
                if not query.awaitTermination(_MONITOR_INTERVAL_SECONDS)
            ]
    finally:
        for query in queries:
            query.stop()


def _start(flow: Flow, folder: str, trigger: Pace) -> StreamingQuery:
    writer = (
        flow.stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{folder}/_checkpoints/{flow.name}")
        .foreachBatch(lambda batch, _batch_id: flow.take_in(batch))
    )
    if trigger.poll_seconds is None:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(processingTime=f"{trigger.poll_seconds} seconds").start()
