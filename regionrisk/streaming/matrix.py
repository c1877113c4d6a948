"""Streaming aggregations over the long-format feed. The running sums are kept in the state store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regionrisk.functions.measures import sum_or_zero
from regionrisk.operators.districts import hotspots
from regionrisk.operators.features import (
    filter_feature_entries,
    training_matrix,
    with_reporting_keys,
)
from regionrisk.operators.skew import top_n_per_key
from regionrisk.schema import KEYS
from regionrisk.sources.tables import BUCKET, KeyedTable, SnapshotTable
from regionrisk.streaming.feed import StreamJob


class MatrixStream(StreamJob):
    """Keeps the training matrix current. A batch writes only the districts that it changed."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.matrix = KeyedTable(spark, self.path("matrix"), KEYS)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return training_matrix(stream_df)

    def write_batch(self, batch_df: DataFrame, tag: str) -> bool:
        return self.matrix.upsert(batch_df, tag)

    def result(self) -> DataFrame:
        return self.matrix.read()


class HotspotStream(StreamJob):
    """Publishes the top `count` districts by total after every batch.

    A correction can drop a district from the top N and promote one that is not in the batch. `leaders` therefore
    stores the exact top N for each bucket of the running totals, and a batch recomputes only the buckets it updated.
    """

    def __init__(self, spark: SparkSession, location: str, count: int = 15):
        super().__init__(spark, location)
        self.count = count
        self.totals = KeyedTable(spark, self.path("totals"), KEYS, bucket_by=KEYS)
        self.leaders = SnapshotTable(spark, self.path("leaders"))
        self.hotspots = SnapshotTable(spark, self.path("hotspots"))

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return (
            with_reporting_keys(filter_feature_entries(stream_df))
            .groupBy(*KEYS)
            .agg(sum_or_zero("crime_count").alias("total"))
        )

    def write_batch(self, batch_df: DataFrame, tag: str) -> bool:
        batch_consumed = self.totals.upsert(batch_df, tag)
        updated_buckets = self.totals.buckets_written(tag)
        top_n_df = top_n_per_key(
            self.totals.read_buckets(updated_buckets),
            [BUCKET],
            [F.desc("total"), *KEYS],
            self.count,
        )
        if self.leaders.exists():
            top_n_df = top_n_df.union(
                self.leaders.read().filter(~F.col(BUCKET).isin(updated_buckets))
            )
        self.leaders.replace(top_n_df, tag)
        self.hotspots.replace(hotspots(self.leaders.read(), self.count), tag)
        return batch_consumed

    def result(self) -> DataFrame:
        return self.hotspots.read()
