"""Base class for streaming jobs, providing an output directory, checkpointing and exactly-once table writes."""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from edgeloom.sources.stored_table import VersionedTable

# Without a watermark, state grows with the event log, so store it on executor disks rather than on the heap.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_QUERY_START_LOCK = threading.Lock()


class StreamJob(ABC):
    """A streaming query that incrementally updates the table at ``<folder>/table``.

    On restart, Spark replays at most the last micro-batch, with the same batch ID. Writes are labeled
    with that ID, so each table commits the batch exactly once. Jobs with additional tables must
    write the main table last.
    """

    SCHEMA: str
    KEY: tuple[str, ...] = ()
    BUCKET_BY: tuple[str, ...] = ()
    OUTPUT_MODE = "update"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self.table = VersionedTable(
            spark, f"{folder}/table", self.SCHEMA, self.KEY, bucket_by=self.BUCKET_BY
        )

    @abstractmethod
    def transform(self, stream: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to ``write``."""

    def write(self, batch_df: DataFrame, batch: str) -> None:
        """Write one micro-batch of output to the table."""
        self.table.merge(batch_df, batch)

    def result(self) -> DataFrame:
        """Return the job's current results."""
        return self.table.read()

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 minute"``, or with ``availableNow`` if omitted."""
        trigger = (
            {"availableNow": True}
            if trigger_interval is None
            else {"processingTime": trigger_interval}
        )
        with _use_state_store_defaults(stream.sparkSession):
            return (
                self.transform(stream)
                .writeStream.outputMode(self.OUTPUT_MODE)
                .option("checkpointLocation", f"{self.folder}/checkpoint")
                .foreachBatch(self._on_batch)
                .trigger(**trigger)
                .start()
            )

    def drain(self, stream: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(stream).awaitTermination()

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        batch = f"batch-{batch_id}"
        if self.table.has_batch(batch):
            # A replayed batch must still be evaluated for Spark's state store to advance.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.write(batch_df, batch)


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs, so a query inherits them at startup."""
    with _QUERY_START_LOCK:
        unset_keys = [
            key for key in ROCKSDB_STATE_STORE_CONF if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, ROCKSDB_STATE_STORE_CONF[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
