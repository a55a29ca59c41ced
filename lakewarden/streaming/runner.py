"""Start streaming queries that are checkpointed in the lake."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lakewarden.lake import Lake
from lakewarden.sources.storage import freeing_scratch


@dataclass(frozen=True)
class Stream:
    """A named stream. Reusing a name resumes from its checkpoint; a new name starts over.

    With a trigger `interval` such as ``"1 minute"``, the query runs until stopped. Without one,
    it processes all available data and stops.
    """

    lake: Lake
    name: str
    interval: str | None = None

    def path(self, subdir: str) -> str:
        return self.lake.control_path("streams", self.name, subdir)

    def batch(self, batch_id: int) -> str:
        """Return the output name for a micro-batch. Names sort in batch order."""
        return f"{self.name}-{batch_id:010d}"

    def start(
        self,
        df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Run `process_batch` on each micro-batch. The last batch is replayed after a crash."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            df.writeStream.outputMode(output_mode)
            .foreachBatch(freeing_scratch()(process_batch))
            .option("checkpointLocation", self.path("checkpoint"))
            .trigger(**trigger)
            .start()
        )
