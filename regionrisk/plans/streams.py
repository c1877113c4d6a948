"""Backfills of the streaming jobs from stored feeds. Each returns the job's output after the final micro-batch."""

from pyspark.sql import DataFrame, SparkSession

from regionrisk.jobs.reporting import write_store
from regionrisk.operators.features import reporting_matrix
from regionrisk.sources import files
from regionrisk.sources.inputs import read_table
from regionrisk.sources.models import read_model
from regionrisk.sources.scratch import new_scratch_path
from regionrisk.streaming.alerts import BandAlertStream
from regionrisk.streaming.backfill import backfill
from regionrisk.streaming.feed import StreamJob
from regionrisk.streaming.matrix import HotspotStream, MatrixStream
from regionrisk.streaming.monthly import MonthlyCountStream
from regionrisk.streaming.requests import ProfileRequestStream
from regionrisk.streaming.state_risk import StateRiskStream


def stream_feature_matrix(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """The training matrix of the tallies, updated batch by batch."""
    return _backfill_from_long_counts(
        MatrixStream(spark, output or new_scratch_path(spark, "matrix-stream")), tables
    )


def stream_hotspots(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Publish the top 15 hotspot districts from `crimes_long` after each micro-batch."""
    return _backfill_from_long_counts(
        HotspotStream(spark, output or new_scratch_path(spark, "hotspot-stream")),
        tables,
    )


def stream_monthly_state_counts(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Count entries and cases by state and month, deduplicating redelivered entries and including late arrivals."""
    return _backfill_from_long_counts(
        MonthlyCountStream(spark, output or new_scratch_path(spark, "monthly-stream")),
        tables,
    )


def stream_band_alerts(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Return the entries at which each district's running total first reached intensity bands 2 and 3."""
    return _backfill_from_long_counts(
        BandAlertStream(spark, output or new_scratch_path(spark, "alert-stream")),
        tables,
    )


def stream_state_risk(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Score `crimes_long` with the stored model, updating state risk levels in each micro-batch."""
    model = read_model(spark, tables)
    registry_df = read_table(spark, tables, "state_registry")
    state_risk_df = _backfill_from_long_counts(
        StateRiskStream(
            spark, output or new_scratch_path(spark, "risk-stream"), model, registry_df
        ),
        tables,
    )
    return state_risk_df.select(
        "state",
        "districts",
        "total_crimes",
        "mean_score",
        "risk_level",
        "inherited_from",
    )


def stream_profile_requests(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Return the response log for district lookups, with one row per request, including unmatched requests."""
    output = output or new_scratch_path(spark, "request-stream")
    matrix_df = reporting_matrix(read_table(spark, tables, "crimes_wide"))
    store = write_store(
        matrix_df,
        read_table(spark, tables, "published_risks"),
        files.join(output, "store"),
    )
    job = ProfileRequestStream(spark, output, store.profiles())
    return backfill(job, read_table(spark, tables, "profile_requests"), "requested_at")


def _backfill_from_long_counts(job: StreamJob, tables: str) -> DataFrame:
    return backfill(job, read_table(job.spark, tables, "crimes_long"), "received_at")
