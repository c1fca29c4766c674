"""Base class for streaming jobs, with checkpointing and exactly-once writes per micro-batch."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

log = logging.getLogger(__name__)


class StreamJob(ABC):
    """A streaming job that incrementally updates the tables under one output directory.

    On restart, Spark replays the unfinished batch. Every table write is tagged with the batch ID,
    so committed writes are skipped and the rest are retried.
    """

    source: ClassVar[str]

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Transform the stream before ``foreachBatch``, where filters can still be pushed down to the file scan."""
        return stream

    @abstractmethod
    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Update the output tables with one prepared micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result as of the last completed batch."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Trigger a batch every ``interval``, such as '1 minute'; if omitted, process all available input and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.prepare(stream).writeStream.foreachBatch(self._process)
        return (
            writer.option("checkpointLocation", f"{self.output}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all input that has arrived since the last run and return the result."""
        self.start(stream).awaitTermination()
        return self.result()

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        self.write_batch(batch, batch_id)
        log.info("%s finished batch %d", type(self).__name__, batch_id)
