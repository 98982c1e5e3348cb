"""Base class for streaming jobs, covering query startup, triggers and checkpointing."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfline.schema import Table
from shelfline.sources.tables import DataFolder

# Late data is always accepted, so state is never evicted. RocksDB keeps it off-heap and checkpoints only changes.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming job that reads `source` and stores its tables and checkpoint in `output_dir`."""

    source: ClassVar[Table]

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.spark = spark
        self.output_dir = output_dir

    @classmethod
    def for_folder(cls, data: DataFolder, output_dir: str) -> StreamJob:
        """Create the job, reading any static tables it needs from the data folder."""
        return cls(data.spark, output_dir)

    @classmethod
    def run_over(
        cls, data: DataFolder, output_dir: str, interval: str | None = None
    ) -> DataFrame:
        """Run the job on its source table in the data folder, await termination and return the result."""
        job = cls.for_folder(data, output_dir)
        job.start(data.stream(cls.source), interval).awaitTermination()
        return job.result()

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every `interval`. Without one, process all available data and stop.

        Any `STATE_STORE_SETTINGS` not already set on the session are applied to it.
        """
        for key, value in STATE_STORE_SETTINGS.items():
            self.spark.conf.set(key, self.spark.conf.get(key, value))
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.transform(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self.write_batch)
            .option("checkpointLocation", f"{self.output_dir}/_checkpoint")
            .trigger(**trigger)
            .start()
        )

    @abstractmethod
    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch's new or updated rows to the tables. A batch may be replayed after a restart."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's main table as of the last completed micro-batch."""
