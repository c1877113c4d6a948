"""Read crime counts from Parquet or CSV. Invalid CSV data is quarantined and logged."""

import logging
from collections import defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regionrisk.errors import MissingInputError
from regionrisk.functions.csv_records import null_if_missing, parse_exact_integer
from regionrisk.operators.records import get_quarantined_records, read_records
from regionrisk.operators.skew import lookup
from regionrisk.schema import (
    FEATURES,
    HEADER_METADATA_KEY,
    KEYS,
    LONG_COLUMNS,
    MAX_SOURCE_COLUMNS,
    MEASURES,
    NUMERIC_COLUMN_TYPES,
    SOURCE_HEADERS,
    column_name,
    with_column_names,
)
from regionrisk.sources import files
from regionrisk.sources.csv_folder import is_csv_name, read_lines
from regionrisk.sources.inputs import collect_bounded
from regionrisk.sources.scratch import checkpoint, new_scratch_path
from regionrisk.sources.tables import read_parquet, write_parquet

log = logging.getLogger(__name__)

# Subfolder of a job's output that holds error records from reading counts. Readers of the output ignore it.
QUARANTINE_FOLDER = "_quarantine"

_PARQUET_MAGIC = b"PAR1"


def read_counts(
    spark: SparkSession, location: str, quarantine: str | None = None
) -> DataFrame:
    """Read crime counts in wide or long layout, keeping all source columns.

    `location` is a file or folder with any name; the format (Parquet or CSV) is detected from its contents. CSV
    errors are logged and written to the new folder `quarantine`, which defaults to a path under the checkpoint folder.
    """
    location = str(location)
    if not files.exists(spark, location):
        raise MissingInputError(f"crime counts not found at {location}")
    if not _is_csv_source(spark, location):
        return with_column_names(spark.read.parquet(location))
    return counts_of_lines(
        read_lines(spark, location), quarantine or new_scratch_path(spark, "quarantine")
    )


def counts_of_lines(lines: DataFrame, quarantine: str) -> DataFrame:
    """Parse numbered CSV lines into typed rows, resolving columns from each file's own header.

    A count or year may be any decimal that represents an in-range integer, such as `+5`, `12.00` or `1e3`. Other
    values become null and are written to `quarantine` as `unusable_number`, along with malformed records and unread
    files. If only some files match a layout, the rest are quarantined as `rejected_file`. If both layouts are
    present, all rows are returned in the long layout.
    """
    records_df = checkpoint(read_records(lines).drop("numbers"))
    headers_df = records_df.filter(F.col("status") == "header")
    header_names_df = headers_df.select(F.explode("cells")).distinct()
    headers_by_column = defaultdict(list)
    for (header,) in sorted(
        collect_bounded(header_names_df, MAX_SOURCE_COLUMNS, "the list of headers")
    ):
        if name := column_name(header):
            headers_by_column[name].append(header)

    def get_position(name: str) -> Column:
        return F.array_position(
            F.transform(
                "cells", lambda cell: cell.isin(headers_by_column.get(name, []))
            ),
            True,
        ).cast("int")

    def has_required_columns(*names: str) -> Column:
        return F.least(*map(get_position, (*KEYS, *names))) > 0

    layout = F.when(has_required_columns(*LONG_COLUMNS), "long").when(
        has_required_columns(*FEATURES), "wide"
    )
    file_layouts_df = headers_df.select(
        "file_id",
        layout.alias("layout"),
        F.array(*map(get_position, headers_by_column)).alias("places"),
    )
    layouts = {
        row.layout for row in file_layouts_df.select("layout").distinct().collect()
    } - {None}
    joined_df = lookup(
        records_df.filter(F.col("status").isin("header", "ok")),
        file_layouts_df,
        ["file_id"],
    )
    is_rejected = F.isnull("layout") & F.lit(bool(layouts))
    valid_df = joined_df.filter((F.col("status") == "ok") & ~is_rejected)

    string_cols = {
        name: null_if_missing(F.get("cells", F.get("places", index) - 1))
        for index, name in enumerate(headers_by_column)
    }
    numeric_cols = {
        name: parse_exact_integer(string_cols[name], data_type)
        for name, data_type in NUMERIC_COLUMN_TYPES.items()
        if name in string_cols
    }
    parse_errors = [
        F.when(F.isnull(col), F.concat(F.lit(f"{name}: "), string_cols[name]))
        for name, col in numeric_cols.items()
    ]
    error_dfs = [
        get_quarantined_records(lines, records_df),
        _to_error_records(
            joined_df.filter(is_rejected), "rejected_file", F.to_json("cells")
        ),
        _to_error_records(
            valid_df,
            "unusable_number",
            F.explode(F.array_compact(F.array(*parse_errors).cast("array<string>"))),
        ),
    ]
    _report_errors(
        reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), error_dfs
        ),
        quarantine,
    )

    output_cols = string_cols | numeric_cols
    if len(layouts) > 1:
        valid_df = valid_df.withColumn(
            "entry", F.explode(_to_long_entries(output_cols))
        )
        output_cols = {
            name: col for name, col in output_cols.items() if name not in MEASURES
        }
        output_cols |= {name: F.col("entry")[name] for name in LONG_COLUMNS}
    return valid_df.select(
        *[
            col.alias(name, metadata={HEADER_METADATA_KEY: headers_by_column[name][0]})
            for name, col in output_cols.items()
        ]
    )


def _to_long_entries(cols_by_name: dict[str, Column]) -> Column:
    """Build an array of (crime_type, crime_count) structs: one for a long row, one per measure for a wide row."""

    def build_entry(crime_type: Column, count: Column) -> Column:
        return F.struct(crime_type.alias("crime_type"), count.alias("crime_count"))

    wide_entries = [
        build_entry(F.lit(SOURCE_HEADERS[name]), cols_by_name[name])
        for name in MEASURES
        if name in cols_by_name
    ]
    long_entry = build_entry(*map(cols_by_name.get, LONG_COLUMNS))
    return F.when(F.col("layout") == "long", F.array(long_entry)).otherwise(
        F.array(*wide_entries)
    )


def _to_error_records(records_df: DataFrame, reason: str, text: Column) -> DataFrame:
    return records_df.select(
        "file_id",
        "record_no",
        "part",
        F.lit(reason).alias("reason"),
        text.alias("text"),
    )


def _report_errors(errors_df: DataFrame, quarantine: str) -> None:
    write_parquet(errors_df, quarantine)
    first_occurrence = F.min(F.struct("file_id", "record_no"))
    summary_df = (
        read_parquet(errors_df.sparkSession, quarantine)
        .groupBy("reason")
        .agg(F.count("*"), first_occurrence)
    )
    for reason, count, (file_id, record_no) in sorted(summary_df.collect()):
        error_location = f"{file_id}, record {record_no}" if record_no else file_id
        log.warning(
            "%d x %s, first in %s; all are listed in %s",
            count,
            reason,
            error_location,
            quarantine,
        )


def _is_csv_source(spark: SparkSession, location: str) -> bool:
    """Detect CSV input: by magic bytes for a file, or by the first Parquet or CSV extensions found in a folder."""

    def detect_csv_by_extension(folder: str) -> bool | None:
        names = files.list_names(spark, folder)
        if any(name.endswith(".parquet") for name in names):
            return False
        child_results = (
            detect_csv_by_extension(files.join(folder, name)) for name in names
        )
        return any(map(is_csv_name, names)) or next(
            (is_csv for is_csv in child_results if is_csv is not None), None
        )

    if files.is_file(spark, location):
        return (
            files.read_first_bytes(spark, location, len(_PARQUET_MAGIC))
            != _PARQUET_MAGIC
        )
    return bool(detect_csv_by_extension(location))
