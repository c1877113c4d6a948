"""Base classes for streaming jobs: file source, deduplication of redelivered rows, and exactly-once output."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from regionrisk.schema import TABLE_SCHEMAS
from regionrisk.sources import files
from regionrisk.sources.scratch import checkpoint_with_size_stats, staged
from regionrisk.sources.tables import LogTable

# By default, Spark skips files that are more than a week older than the newest file it has seen.
_SOURCE_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}

# There is no watermark, so state is never evicted and must be kept on disk rather than on the heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """Streams a directory of Parquet files into tables under `location`.

    Spark replays an interrupted micro-batch on restart. Every table write uses the batch's tag as an
    idempotency key, so restarting the job neither loses nor duplicates data.
    """

    feed_schema = TABLE_SCHEMAS["crimes_long"]
    output_mode = "update"
    own_settings: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    @abstractmethod
    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, tag: str) -> bool:
        """Write one micro-batch. Return False if it was already committed and was not consumed."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the stored result as of the last committed batch."""

    def start(
        self,
        input_dir: str,
        available_now: bool = False,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start or resume the query on `input_dir`. With `available_now`, stop after processing the existing files.

        `state_partitions` defaults to the session's shuffle partitions and cannot change after the first start.
        """
        stream_df = (
            self.spark.readStream.schema(self.feed_schema)
            .options(**_SOURCE_OPTIONS)
            .parquet(str(input_dir))
        )
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.path("checkpoint"))
            .foreachBatch(self._on_batch)
        )
        settings = {
            key: value
            for key, value in _STATE_STORE_DEFAULTS.items()
            if self.spark.conf.get(key, None) is None
        }
        settings.update(self.own_settings)
        if state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(state_partitions)
        with _override_session_conf(self.spark, settings):
            return (
                writer.trigger(availableNow=True) if available_now else writer
            ).start()

    def path(self, name: str) -> str:
        """Return the path of a table or directory under the job's location."""
        return files.join(self.location, name)

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.write_batch(batch_df, f"batch-{batch_id}"):
            # Spark only updates the state store when the batch is consumed, so force it with a no-op write.
            batch_df.write.format("noop").mode("append").save()


class DeduplicatingStreamJob(StreamJob):
    """A job that processes each row once, in the first batch containing it, however late its duplicates arrive.

    Rows with the same `id_column` value are duplicates, so only a log of seen IDs is stored. The log is sorted
    within each file, and a batch reads only the part that overlaps its own ID range.
    """

    id_column = "entry_id"
    output_mode = "append"

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.seen = LogTable(spark, self.path("seen"))

    @abstractmethod
    def write_new(self, new_df: DataFrame, tag: str) -> None:
        """Write the rows that were not seen in any earlier batch."""

    def parts(self) -> dict[str, Column]:
        """Return extra columns for `write_new`. The staged batch is partitioned by them to allow partition pruning."""
        return {}

    def write_batch(self, batch_df: DataFrame, tag: str) -> bool:
        if self.seen.versions.has(tag):
            return False
        # Every action on a micro-batch reads and transforms all its columns, so observe the ID range while staging it.
        id_range = Observation()
        bounds = F.min(self.id_column).alias("least"), F.max(self.id_column).alias(
            "greatest"
        )
        partition_columns = self.parts()
        with staged(
            self.spark,
            batch_df.distinct()
            .withColumns(partition_columns)
            .observe(id_range, *bounds),
            list(partition_columns),
        ) as staged_df:
            new_df = self._unseen(staged_df, **id_range.get)
            self.write_new(new_df, tag)
            # Commit the IDs last, so a batch retried before that commit treats the same rows as new.
            self.seen.append(
                new_df.select(self.id_column).sortWithinPartitions(self.id_column), tag
            )
        return True

    def _unseen(
        self, df: DataFrame, least: int | None, greatest: int | None
    ) -> DataFrame:
        """Drop rows whose ID appeared in an earlier batch. Only the IDs are shuffled for the join with the log."""
        if not self.seen.exists():
            return df
        seen_ids_df = self.seen.read().filter(
            F.col(self.id_column).between(F.lit(least), F.lit(greatest))
        )
        if seen_ids_df.isEmpty():
            return df
        duplicate_ids_df = checkpoint_with_size_stats(
            df.select(self.id_column).join(seen_ids_df, self.id_column, "semi")
        )
        return (
            df
            if duplicate_ids_df.isEmpty()
            else df.join(duplicate_ids_df, self.id_column, "anti")
        )


@contextmanager
def _override_session_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override the session config. A query copies it on start, so it can be restored right after."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
