"""Jobs that process uploaded CSV files. Malformed files and lines are quarantined instead of failing the job.

`uploads` is a path to a CSV file or a directory of them, or a DataFrame with `file_id`, `line_no` and `line`.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regionrisk.errors import MissingInputError
from regionrisk.jobs.console import register_crimes_view
from regionrisk.operators.features import training_matrix
from regionrisk.operators.records import get_quarantined_records, read_records
from regionrisk.operators.skew import lookup
from regionrisk.operators.uploads import (
    get_accepted_headers,
    validate_lines,
    build_file_reports,
    get_quarantined_lines,
    parse_source_rows,
    parse_long_counts,
    parse_wide_features,
)
from regionrisk.schema import LONG_COLUMNS, MAX_SOURCE_COLUMNS, SOURCE_HEADERS
from regionrisk.session import run_concurrently
from regionrisk.sources import files
from regionrisk.sources.csv_folder import read_lines
from regionrisk.sources.inputs import collect_bounded
from regionrisk.sources.matrix_csv import MATRIX_FOLDER, write_matrix
from regionrisk.sources.scratch import checkpoint
from regionrisk.sources.tables import read_parquet, read_versions, write_parquet
from regionrisk.sources.versions import VERSION_COLUMN, VersionStore, require_path

Uploads = DataFrame | str

# Output datasets that a run writes to its version directory.
FILES = "files"
QUARANTINE = "quarantine"
COUNTS = "counts"
ROWS = "rows"
UNREADABLE = "unreadable"
RECORDS = "records"


def validate_uploads(
    spark: SparkSession, uploads: Uploads, output_path: str
) -> DataFrame:
    """Validate the uploads, quarantine invalid lines, and return a report with one row per file."""
    return read_parquet(
        spark, files.join(process_uploads(spark, uploads, output_path), FILES)
    )


def prepare_from_uploads(
    spark: SparkSession, uploads: Uploads, output_path: str
) -> str:
    """Build one training matrix from the good lines of all files, and return its location."""

    def write_training_matrix(validated_df: DataFrame, version_dir: str) -> None:
        write_matrix(
            training_matrix(parse_wide_features(validated_df)),
            files.join(version_dir, MATRIX_FOLDER),
        )

    return files.join(
        process_uploads(spark, uploads, output_path, write_training_matrix),
        MATRIX_FOLDER,
    )


def ingest_uploads(spark: SparkSession, uploads: Uploads, path: str) -> DataFrame:
    """Load the uploads into the typed counts table at `path` and return the table.

    The load is incremental: only the new files' rows are written. Reloading a file replaces all its previous rows.
    """

    def write_counts(validated_df: DataFrame, version_dir: str) -> None:
        write_parquet(parse_long_counts(validated_df), files.join(version_dir, COUNTS))

    process_uploads(spark, uploads, path, write_counts)
    return read_ingested(spark, path)


def read_ingested(spark: SparkSession, path: str, dataset: str = COUNTS) -> DataFrame:
    """Read the counts, file reports or quarantined lines from the latest load of each file."""
    versions = VersionStore(spark, path).finished()
    if not versions:
        raise MissingInputError(f"no uploads have been loaded into {path}")
    if len(versions) == 1:
        return read_parquet(spark, files.join(versions[0].path, dataset))
    latest_df = (
        read_versions(spark, versions, FILES)
        .groupBy("file_id")
        .agg(F.max(VERSION_COLUMN).alias(VERSION_COLUMN))
    )
    return lookup(
        read_versions(spark, versions, dataset), latest_df, ["file_id", VERSION_COLUMN]
    ).drop(VERSION_COLUMN)


def publish_source_view(
    spark: SparkSession, uploads: Uploads, output_path: str
) -> DataFrame:
    """Write the detail rows with all source columns, register them as the `crimes` view, and return them.

    Columns keep their source headers, so SQL written against the files runs unchanged. The stored rows also
    include `file_id` and `line_no`. Unparseable numbers are stored as null and listed in `unreadable`.
    """
    lines_df = _lines(spark, uploads)
    found_headers = [
        row[0]
        for row in collect_bounded(
            get_accepted_headers(lines_df), MAX_SOURCE_COLUMNS, "the list of headers"
        )
    ]
    # Put known headers first so that they are never the ones numbered to resolve a name collision.
    known_headers = [
        header
        for header in (*SOURCE_HEADERS.values(), *LONG_COLUMNS)
        if header in found_headers
    ]
    headers = known_headers + sorted(set(found_headers) - set(known_headers))

    def write_source_rows(validated_df: DataFrame, version_dir: str) -> None:
        datasets = zip(parse_source_rows(validated_df, headers), (ROWS, UNREADABLE))
        run_concurrently(
            spark,
            [
                partial(write_parquet, df, files.join(version_dir, name))
                for df, name in datasets
            ],
        )

    return open_source_view(
        spark,
        process_uploads(
            spark, lines_df, output_path, write_source_rows, more_headers=headers
        ),
    )


def open_source_view(spark: SparkSession, path: str) -> DataFrame:
    """Register the rows written by `publish_source_view` as the `crimes` view in this session and return them."""
    source_df = read_parquet(spark, require_path(spark, path, "source rows", ROWS))
    register_crimes_view(source_df.drop("file_id", "line_no"))
    return source_df


def store_records(spark: SparkSession, uploads: Uploads, output_path: str) -> DataFrame:
    """Parse whole files permissively, quarantine malformed records, and write and return all records."""
    lines_df = _lines(spark, uploads)
    with VersionStore(spark, output_path).create() as version_dir:
        write_parquet(read_records(lines_df), files.join(version_dir, RECORDS))
        records_df = read_parquet(spark, files.join(version_dir, RECORDS))
        write_parquet(
            get_quarantined_records(lines_df, records_df),
            files.join(version_dir, QUARANTINE),
        )
    return records_df.filter(F.col("part") == 0).drop("part", "text")


def process_uploads(
    spark: SparkSession,
    uploads: Uploads,
    output_path: str,
    *writers: Callable[[DataFrame, str], None],
    more_headers: Sequence[str] = (),
) -> str:
    """Parse the lines once and atomically publish the file report, quarantined lines and each writer's output."""
    validated_df = validate_lines(_lines(spark, uploads), more_headers)
    validated_df = checkpoint(
        validated_df if writers else validated_df.drop("cells", "places")
    )
    with VersionStore(spark, output_path).create() as version_dir:
        run_concurrently(
            spark,
            [
                *[partial(writer, validated_df, version_dir) for writer in writers],
                lambda: write_parquet(
                    build_file_reports(validated_df), files.join(version_dir, FILES)
                ),
                lambda: write_parquet(
                    get_quarantined_lines(validated_df),
                    files.join(version_dir, QUARANTINE),
                ),
            ],
        )
    return version_dir


def _lines(spark: SparkSession, uploads: Uploads) -> DataFrame:
    return uploads if isinstance(uploads, DataFrame) else read_lines(spark, uploads)
