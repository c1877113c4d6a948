"""Queries that build canonical names and feature matrices from the raw crime counts."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regionrisk.functions.names import canonical_district, canonical_state
from regionrisk.jobs.prepare import prepare, refresh_matrix
from regionrisk.operators.features import (
    merge_districts,
    spelling_counts,
    training_matrix,
)
from regionrisk.sources.inputs import read_table, table_location
from regionrisk.sources.matrix_csv import read_matrix
from regionrisk.sources.scratch import new_scratch_path

INCREMENTAL_LOAD_START = datetime(2013, 1, 1, tzinfo=UTC)


def canonical_state_names(spark: SparkSession, tables: str) -> DataFrame:
    """Map each raw state name in the wide and long tables to its canonical name."""
    wide_df, long_df = (
        read_table(spark, tables, name).select("state")
        for name in ("crimes_wide", "crimes_long")
    )
    return spelling_counts(wide_df.union(long_df), "state", canonical_state())


def canonical_district_names(spark: SparkSession, tables: str) -> DataFrame:
    """Map each raw district name in the yearly returns to its canonical name."""
    return spelling_counts(
        read_table(spark, tables, "crimes_wide"), "district", canonical_district()
    )


def prepare_features_wide(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Store the training matrix of the yearly returns as CSV, and read it back."""
    return _write_and_reload_matrix(
        spark, table_location(tables, "crimes_wide"), output
    )


def prepare_features_long(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Store the training matrix of the running tallies as CSV, and read it back."""
    return _write_and_reload_matrix(
        spark, table_location(tables, "crimes_long"), output
    )


def _write_and_reload_matrix(
    spark: SparkSession, source_path: str, output: str | None
) -> DataFrame:
    output = output or new_scratch_path(spark, "matrix")
    prepare(spark, source_path, output)
    return read_matrix(spark, output)


def merge_district_features(spark: SparkSession, tables: str) -> DataFrame:
    """Return the reporting matrix with the number of name variants merged into each district."""
    return merge_districts(training_matrix(read_table(spark, tables, "crimes_wide")))


def incremental_matrix_refresh(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    incremental_start: datetime = INCREMENTAL_LOAD_START,
) -> DataFrame:
    """Write the matrix for returns received before `incremental_start`, then load the rest incrementally."""
    output = output or new_scratch_path(spark, "refreshed-matrix")
    returns_df = read_table(spark, tables, "crimes_wide")
    is_new = F.col("received_at") >= incremental_start
    refresh_matrix(returns_df.filter(~is_new), "opening-returns", output)
    return refresh_matrix(returns_df.filter(is_new), "latest-returns", output)
