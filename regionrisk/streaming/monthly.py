"""Case counts by state and reporting month, updated as late data arrives."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regionrisk.functions.measures import sum_columns
from regionrisk.operators.features import filter_detail_rows, with_reporting_state
from regionrisk.session import run_concurrently
from regionrisk.sources.tables import LogTable, SnapshotTable
from regionrisk.streaming.feed import DeduplicatingStreamJob

LATE_THRESHOLD = timedelta(hours=168)

_MICROSECOND = timedelta(microseconds=1)


def compute_monthly_counts(entries_df: DataFrame) -> DataFrame:
    """Count entries, cases and late entries by raw state name and UTC month, regardless of the session time zone."""
    reported_micros = F.unix_micros("reported_at")
    micros_per_day = timedelta(days=1) // _MICROSECOND
    utc_date = F.date_from_unix_date(
        (
            (reported_micros - F.pmod(reported_micros, micros_per_day)) / micros_per_day
        ).cast("int")
    )
    is_late = (
        F.unix_micros("received_at") - reported_micros > LATE_THRESHOLD // _MICROSECOND
    )
    return entries_df.groupBy("state", F.trunc(utc_date, "month").alias("month")).agg(
        F.count("*").alias("entries"),
        F.sum("crime_count").alias("cases"),
        F.count_if(is_late).alias("late_entries"),
    )


class MonthlyCountStream(DeduplicatingStreamJob):
    """Counts each entry once in its reporting month. No watermark is used, because it would drop late entries.

    Entries with a null `reported_at` are routed to the `untimed` table.
    """

    # Spark sorts before a partitioned write unless a task may keep more files open than there are partition values.
    own_settings = {"spark.sql.maxConcurrentOutputFileWriters": "3"}

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.months = SnapshotTable(spark, self.path("months"))
        self.untimed = LogTable(spark, self.path("untimed"))

    def transform(self, stream_df: DataFrame) -> DataFrame:
        # Only entries routed to `untimed` need these columns, so null them out elsewhere to reduce the shuffle size.
        detail_columns = {
            name: F.when(F.isnull("reported_at"), F.col(name))
            for name in ("district", "year", "crime_type")
        }
        return filter_detail_rows(stream_df).withColumns(detail_columns)

    def parts(self) -> dict[str, Column]:
        return {"timed": F.isnotnull("reported_at")}

    def write_new(self, new_df: DataFrame, tag: str) -> None:
        counts_df = with_reporting_state(
            compute_monthly_counts(new_df.filter(F.col("timed")))
        )
        if self.months.exists():
            counts_df = counts_df.union(self.months.read())
        updated_counts_df = counts_df.groupBy("state", "month").agg(
            *sum_columns(["entries", "cases", "late_entries"])
        )
        run_concurrently(
            self.spark,
            [
                lambda: self.months.replace(updated_counts_df, tag),
                lambda: self.untimed.append(
                    new_df.filter(~F.col("timed")).drop("timed"), tag
                ),
            ],
        )

    def result(self) -> DataFrame:
        return self.months.read()
