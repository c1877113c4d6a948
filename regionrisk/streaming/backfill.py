"""Backfill a streaming job from historical data, in batches small enough for its state to handle."""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regionrisk.sources import files
from regionrisk.sources.versions import VersionStore
from regionrisk.streaming.feed import StreamJob

MAX_BATCH_BYTES = 64 * 1024**3
MIN_BATCHES = 3

_BATCH_COLUMN = "delivery"
_BYTES_PER_STATE_PARTITION = 2 * 1024**3
_MIN_ROWS_PER_FILE = 40_000


def backfill(
    job: StreamJob,
    history_df: DataFrame,
    arrival_column: str,
    num_batches: int | None = None,
) -> DataFrame:
    """Replay `history_df` unchanged through the job in batches ordered by `arrival_column`, and return the result.

    `num_batches` defaults to an estimate from the input size. Batches are staged, then moved one at a time into the
    job's `inbox`, where live data can follow. After an interruption, calling again resumes with the remaining batches.
    """
    spark, input_dir = job.spark, job.path("inbox")
    staging_store = VersionStore(spark, job.path("backfill"))
    if staging_store.current() is None:
        with staging_store.create() as output_dir:
            _write_batches(
                history_df,
                F.col(arrival_column),
                num_batches or estimate_batch_count(history_df),
                output_dir,
            )
    staging_dir = staging_store.current().path

    files.make_folder(spark, input_dir)
    partitions_by_size = ceil(
        files.size(spark, staging_dir) / _BYTES_PER_STATE_PARTITION
    )
    query = job.start(
        input_dir,
        state_partitions=max(partitions_by_size, spark.sparkContext.defaultParallelism),
    )
    try:
        query.processAllAvailable()
        batch_ids = [
            name.partition("=")[2] for name in files.list_names(spark, staging_dir)
        ]
        for batch_id in sorted(filter(None, batch_ids), key=int):
            files.move(
                spark,
                files.join(staging_dir, f"{_BATCH_COLUMN}={batch_id}"),
                files.join(input_dir, f"backfill-{batch_id}"),
            )
            query.processAllAvailable()
    finally:
        query.stop()
    return job.result()


def estimate_batch_count(
    history_df: DataFrame, max_batch_bytes: int = MAX_BATCH_BYTES
) -> int:
    """Estimate the number of batches needed to keep each under `max_batch_bytes`, based on the input file size."""
    size_bytes = (
        history_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        if history_df.inputFiles()
        else 0
    )
    return max(ceil(size_bytes / max_batch_bytes), MIN_BATCHES)


def _write_batches(
    history_df: DataFrame, timestamp: Column, num_batches: int, output_dir: str
) -> None:
    """Partition rows into consecutive time ranges of similar row count in one write. Null timestamps go first."""
    micros = F.unix_micros(timestamp)
    quantiles = F.percentile_approx(
        micros, [i / num_batches for i in range(num_batches)], 30 * num_batches
    )
    row_count, lower_bounds = history_df.agg(F.count("*"), quantiles).first()
    if not lower_bounds:
        history_df.write.parquet(files.join(output_dir, f"{_BATCH_COLUMN}=0"))
        return
    batch_id = F.size(
        F.filter(
            F.lit(lower_bounds[1:]).cast("array<long>"), lambda bound: bound <= micros
        )
    )
    # Write enough files per batch to use every core.
    rows_per_file = max(
        ceil(
            row_count
            / num_batches
            / history_df.sparkSession.sparkContext.defaultParallelism
        ),
        _MIN_ROWS_PER_FILE,
    )
    writer = history_df.withColumn(_BATCH_COLUMN, batch_id).write.option(
        "maxRecordsPerFile", rows_per_file
    )
    writer.partitionBy(_BATCH_COLUMN).parquet(output_dir)
