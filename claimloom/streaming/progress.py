"""Checkpoint location and trigger configuration for streaming queries."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


@dataclass(frozen=True)
class StreamConfig:
    """``folder`` is this stream's dedicated checkpoint location on shared storage; reusing it resumes the stream.

    With a trigger ``interval`` such as "5 minutes" the stream keeps running. Without one it processes
    all available data and stops.
    """

    folder: str
    interval: str | None = None

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start or resume a stream."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", self.folder).trigger(**trigger).start()
        )

    def for_each_batch(
        self,
        df: DataFrame,
        handler: Callable[[DataFrame, int], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start or resume a stream that calls ``handler(batch, batch_id)``, which must be idempotent under replay."""
        return self.start(df.writeStream.outputMode(output_mode).foreachBatch(handler))
