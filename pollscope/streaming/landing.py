"""The landing zone file source and the query startup logic shared by all streaming jobs."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pollscope.session import unless_set
from pollscope.sources.exports import resolve_read_schema

# RocksDB keeps state on disk rather than on the heap, and changelog checkpointing uploads only each batch's changes.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class LandingZone:
    """A folder where new Parquet files for each table arrive under ``<folder>/<table>/``.

    With an ``interval`` such as ``"1 minute"``, a job polls for new files at that interval until it is stopped.
    Without one, it processes the available files and terminates.
    """

    spark: SparkSession
    folder: str
    files_per_batch: int = 1_000
    interval: str | None = None

    def stream(self, table: str) -> DataFrame:
        """Read a table as a stream. Its first files must already exist so that the schema can be validated."""
        location = f"{self.folder}/{table}"
        reader = self.spark.readStream.schema(
            resolve_read_schema(self.spark, table, location)
        )
        return reader.option("maxFilesPerTrigger", self.files_per_batch).parquet(
            location
        )

    def start(
        self,
        df: DataFrame,
        table_path: str,
        process_batch: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        """Start a query that passes each batch's new or updated rows to ``process_batch``.

        ``process_batch`` must be idempotent, because the last batch may be replayed. The checkpoint is stored next to
        the table so that the two are always retained or deleted together.
        """
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            df.writeStream.outputMode("update")
            .trigger(**trigger)
            .foreachBatch(process_batch)
        )
        # A query copies the session config when it starts, so the defaults only need to be set during startup.
        with unless_set(self.spark, STATE_DEFAULTS):
            return writer.option(
                "checkpointLocation", f"{table_path}_checkpoint"
            ).start()


def batch_label(batch_id: int) -> str:
    """Return the version label under which a batch is stored."""
    return f"batch-{batch_id}"
