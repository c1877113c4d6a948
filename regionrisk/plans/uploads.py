"""Queries on uploaded CSV files, which are stored line by line in the `csv_lines` table."""

from pyspark.sql import DataFrame, SparkSession

from regionrisk.jobs.history import consolidate
from regionrisk.jobs.upload_report import build_report_from_uploads
from regionrisk.jobs.uploads import (
    ingest_uploads,
    prepare_from_uploads,
    publish_source_view,
    store_records,
    validate_uploads,
)
from regionrisk.operators.uploads import unpivot_source_rows
from regionrisk.sources.inputs import read_table
from regionrisk.sources.matrix_csv import read_matrix
from regionrisk.sources.scratch import new_scratch_path


def validate_csv_files(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Return each file's layout and line counts. The stored report also lists missing columns for rejected files."""
    report_df = validate_uploads(
        spark,
        read_table(spark, tables, "csv_lines"),
        output or new_scratch_path(spark, "checked-uploads"),
    )
    return report_df.drop("missing_columns")


def ingest_csv_counts(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Ingest wide and long files into one typed table, recording the source file and line of each count."""
    return ingest_uploads(
        spark,
        read_table(spark, tables, "csv_lines"),
        output or new_scratch_path(spark, "ingested"),
    )


def prepare_features_from_csv(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Store one training matrix for all files, each read by its own header, and read it back."""
    lines_df = read_table(spark, tables, "csv_lines")
    return read_matrix(
        spark,
        prepare_from_uploads(
            spark, lines_df, output or new_scratch_path(spark, "upload-matrix")
        ),
    )


def csv_to_state_risk(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Build features from the uploaded files, train the tier model and rate each registered state."""
    lines_df = read_table(spark, tables, "csv_lines")
    registry_df = read_table(spark, tables, "state_registry")
    return build_report_from_uploads(
        spark, lines_df, registry_df, output or new_scratch_path(spark, "upload-report")
    )


def read_csv_records(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Parse whole files to support multiline quoted fields, returning each record's raw and numeric values."""
    return store_records(
        spark,
        read_table(spark, tables, "csv_lines"),
        output or new_scratch_path(spark, "records"),
    )


def source_crimes_view(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Publish the files as the `crimes` view with their original headers, and unpivot to one row per source cell."""
    lines_df = read_table(spark, tables, "csv_lines")
    return unpivot_source_rows(
        publish_source_view(
            spark, lines_df, output or new_scratch_path(spark, "source-view")
        )
    )


def consolidate_crime_sources(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Build one history per district from `crimes_wide`, filling missing years from `crimes_long`, then uploads."""
    source_dfs = [
        read_table(spark, tables, name)
        for name in ("crimes_wide", "crimes_long", "csv_lines")
    ]
    return consolidate(*source_dfs, output or new_scratch_path(spark, "history"))
