"""Base class for streaming jobs with a file source, a checkpoint, and tables to merge into."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from tallymill.session import SHUFFLE_PARTITIONS, default_settings, task_count
from tallymill.sources import folders
from tallymill.sources.merge_table import MergeTable
from tallymill.sources.tables import SCHEMAS

# By default, Spark ignores files more than a week older than the newest file it has seen.
MAX_FILE_AGE = "36500d"

# Changelog checkpointing stays off: with it, Spark 4.1 fails the retry of an interrupted task.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    )
}

# By default, Spark launches one task per new file just to look up its size.
LISTING_PARALLELISM = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


class StreamJob(ABC):
    """Stream files from ``input_path``, storing the checkpoint and tables under ``output_path``.

    On restart, Spark replays the unfinished micro-batch with the same id, and each table skips
    batches it has already applied. No rows are lost or duplicated, wherever the job stopped.

    Jobs set no watermark because late data must always be counted. State therefore grows with the
    number of distinct keys, and is stored in RocksDB unless the session configures a state store.
    ``keep_versions`` is the retention setting for the job's tables.
    """

    input_table: str
    """The name of the declared schema for the input Parquet files."""

    result: MergeTable
    """The job's main output table."""

    def __init__(
        self,
        spark: SparkSession,
        input_path: str,
        output_path: str,
        max_batch_bytes: int = 2**36,
        keep_versions: int | None = None,
    ):
        self.spark = spark
        self.input_path = input_path
        self.output_path = output_path
        self.max_batch_bytes = max_batch_bytes
        self.keep_versions = keep_versions
        self._tables: dict[str, MergeTable] = {}

    @property
    def written_last(self) -> MergeTable:
        """The table whose commit marks a micro-batch as complete."""
        return self.result

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 minute"``, or ``availableNow``."""
        checkpoint = f"{self.output_path}/checkpoint"
        if not folders.exists(self.spark, checkpoint) and self.result.applied_batches():
            # Batch ids would restart at 0, and the tables would skip the new batches.
            raise FileNotFoundError(f"the job has results, but has lost {checkpoint}")
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.transform(self.read_input())
            .writeStream.outputMode("update")
            .foreachBatch(self._on_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger)
        )
        # The number of state partitions cannot change after the first run.
        defaults = {**ROCKSDB_STATE_CONF, SHUFFLE_PARTITIONS: task_count(self.spark)}
        with default_settings(self.spark, defaults):
            return writer.start()

    def catch_up(self) -> None:
        """Process all available input, then stop."""
        with default_settings(
            self.spark, {LISTING_PARALLELISM: task_count(self.spark)}
        ):
            self.start().awaitTermination()

    def read_input(self) -> DataFrame:
        return self.reader().schema(SCHEMAS[self.input_table]).parquet(self.input_path)

    def land(self, df: DataFrame) -> None:
        """Append rows to the input folder in the job's input format."""
        df.write.mode("append").parquet(self.input_path)

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, including any stateful operations."""
        return stream

    @abstractmethod
    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch into the job's tables, ending with ``written_last``."""

    def reader(self) -> DataStreamReader:
        return self.spark.readStream.options(
            maxFileAge=MAX_FILE_AGE, maxBytesPerTrigger=self.max_batch_bytes
        )

    def table(
        self,
        name: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame] | None = None,
        sort_by: Sequence[str] = (),
    ) -> MergeTable:
        path = f"{self.output_path}/{name}"
        keep_versions = self.keep_versions
        table = MergeTable(
            self.spark, path, schema, merge, sort_by, keep_versions=keep_versions
        )
        return self._tables.setdefault(name, table)

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        if str(batch_id) in self.written_last.applied_batches():
            # Spark commits a batch's state only after all of its rows are consumed.
            batch.write.format("noop").mode("append").save()
        else:
            self.store(batch, batch_id)
