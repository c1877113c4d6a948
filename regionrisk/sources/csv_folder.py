"""Read a CSV file, or a folder of CSV files, as numbered lines of text."""

from collections.abc import Iterator
from urllib.parse import quote, unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regionrisk.errors import MissingInputError
from regionrisk.functions.measures import null_to_zero
from regionrisk.sources import files
from regionrisk.sources.inputs import create_local_dataframe
from regionrisk.sources.scratch import checkpoint

_CSV_EXTENSIONS = (".csv", ".csv.gz")
_CSV_GLOB = "*.[cC][sS][vV]{,.gz}"


def is_csv_name(name: str) -> bool:
    """Return whether the file name has a CSV extension."""
    return name.lower().endswith(_CSV_EXTENSIONS)


def read_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read a file, or all CSV files under a folder, as `file_id` (the file path), `line_no` and `line`.

    Every file appears in the result. An empty file yields a null line 1 with `fault` set to `empty_file`. A file that
    Spark skips yields the same row with `hidden_file`. Spark skips a file when a component of its path starts with
    `_` or `.`, the naming convention for in-progress files.
    """
    location = str(location)
    if not files.exists(spark, location):
        raise MissingInputError(f"CSV uploads not found at {location}")
    glob_filter = None if files.is_file(spark, location) else _CSV_GLOB
    raw_df = spark.read.text(
        location, pathGlobFilter=glob_filter, recursiveFileLookup=True
    )
    input_paths = {unquote(urlsplit(uri).path) for uri in raw_df.inputFiles()}
    all_files_df = create_local_dataframe(
        spark,
        _iter_csv_files(spark, location, input_paths),
        "file_id string, fault string",
    )

    # Large files are read in splits by multiple tasks, each of which numbers its own lines. Offsetting by the
    # cumulative line count of the preceding splits gives the line number within the file.
    lines_df = checkpoint(
        raw_df.select(
            F.col("_metadata.file_path").alias("file_id"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("serial"),
            F.col("value").alias("line"),
        )
    )
    splits_df = lines_df.groupBy("file_id", "split").agg(
        F.min("serial").alias("first"), F.count("*").alias("lines")
    )
    preceding_window = (
        Window.partitionBy("file_id")
        .orderBy("split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = null_to_zero(F.sum("lines").over(preceding_window)) + 1 - F.col("first")
    offsets_df = splits_df.select("file_id", "split", offset.alias("shift"))
    numbered_df = lines_df.join(offsets_df, ["file_id", "split"]).select(
        "file_id", (F.col("serial") + F.col("shift")).alias("line_no"), "line"
    )

    decoded_path = F.url_decode(
        F.replace(F.parse_url("file_id", F.lit("PATH")), F.lit("+"), F.lit("%2B"))
    ).alias("path")
    unread_files_df = all_files_df.select("*", decoded_path).join(
        splits_df.select(decoded_path), "path", "anti"
    )
    return numbered_df.unionByName(
        unread_files_df.select("file_id", F.lit(1).alias("line_no"), "fault"),
        allowMissingColumns=True,
    )


def _iter_csv_files(
    spark: SparkSession, location: str, input_paths: set[str]
) -> Iterator[tuple[str, str]]:
    """Yield the URI of each CSV file at `location`, with the error reason to report if it produces no lines."""

    def walk(
        current_path: str, uri: str, is_candidate: bool
    ) -> Iterator[tuple[str, str]]:
        if unquote(urlsplit(uri).path) in input_paths:
            yield uri, "empty_file"
        elif is_candidate and files.is_file(spark, current_path):
            yield uri, "hidden_file"
        else:
            for name in files.list_names(spark, current_path):
                yield from walk(
                    files.join(current_path, name),
                    files.join(uri, quote(name, "=+,()")),
                    is_csv_name(name),
                )

    filesystem, path = files.resolve_path(spark, location)
    return walk(
        location,
        filesystem.makeQualified(path).toUri().toString().replace(":///", ":/", 1),
        True,
    )
