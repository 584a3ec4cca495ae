"""Start a streaming job."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def run_available_now(writer: DataStreamWriter, checkpoint_dir: str) -> None:
    """Process all new data since the checkpoint, then stop. Suitable for scheduled runs."""
    writer.option("checkpointLocation", str(checkpoint_dir)).trigger(
        availableNow=True
    ).start().awaitTermination()


def follow(
    writer: DataStreamWriter, checkpoint_dir: str, every: str = "1 minute"
) -> StreamingQuery:
    """Process new data on a processing-time trigger until the returned query is stopped."""
    return (
        writer.option("checkpointLocation", str(checkpoint_dir))
        .trigger(processingTime=every)
        .start()
    )
