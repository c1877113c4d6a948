"""Validate and parse uploaded CSV files, supplied as numbered lines. Each file is parsed using its own header."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regionrisk.functions.csv_records import (
    null_if_missing,
    parse_csv_line,
    parse_integer,
    strip_bom,
)
from regionrisk.functions.names import canonical_crime_type, is_detail
from regionrisk.functions.text import null_to_empty
from regionrisk.schema import (
    FEATURES,
    HEADER_METADATA_KEY,
    KEYS,
    LONG_COLUMNS,
    MEASURES,
    NUMERIC_COLUMN_TYPES,
    SOURCE_HEADERS,
    make_names_unique,
)

LINES_PER_BLOCK = 4096

_HEADER_BY_COLUMN = {**SOURCE_HEADERS, **{column: column for column in LONG_COLUMNS}}
_KNOWN_COLUMNS = list(_HEADER_BY_COLUMN)
_LINEAGE_COLUMNS = ("file_id", "line_no")


def validate_lines(lines: DataFrame, extra_headers: Sequence[str] = ()) -> DataFrame:
    """Validate every line against the header of its file.

    `status` is header, blank, bad or good. A bad line keeps its text and gets a `reason`. A good line gets
    its parsed `cells` and, in `places`, the cell index of each known column followed by each of `extra_headers`.
    The header is replicated to each block of a file's lines, so a large file is distributed across tasks.
    """
    lines_with_block = lines.withColumn(
        "block", F.floor(F.col("line_no") / LINES_PER_BLOCK)
    )
    is_header = F.col("line_no") == 1
    blocks = (
        lines_with_block.select("file_id", "block")
        .distinct()
        .join(_parse_headers(lines), "file_id", "left")
    )
    blocks = _detect_layout(blocks, extra_headers)
    parsed = lines_with_block.join(blocks, ["file_id", "block"], "left").withColumn(
        "cells", parse_csv_line(F.col("line"))
    )

    is_blank = null_to_empty("line") == ""
    is_rejected = F.col("layout") == "rejected"
    file_error = F.col("fault") if "fault" in lines.columns else F.lit(None)
    reason = (
        F.when(
            is_header & is_rejected, F.coalesce(file_error, F.lit("unusable_header"))
        )
        .when(is_header | is_blank, None)
        .when(is_rejected, "rejected_file")
        .when(F.isnull("cells"), "broken_quoting")
        .when(F.size("cells") > F.size("header"), "too_many_cells")
        .when(F.col("cells") == F.col("header"), "repeated_header")
    )
    status = (
        F.when(is_header, "header")
        .when(is_blank, "blank")
        .when(F.isnull("reason"), "good")
        .otherwise("bad")
    )
    return (
        parsed.withColumn("reason", reason)
        .withColumns(
            {"status": status, "line": F.when(F.isnotnull("reason"), F.col("line"))}
        )
        .drop("block", "header", "fault")
    )


def get_accepted_headers(lines: DataFrame) -> DataFrame:
    """Return the distinct, non-empty header names of the files with a recognised layout."""
    accepted = _detect_layout(_parse_headers(lines)).filter(
        F.col("layout") != "rejected"
    )
    return accepted.select(F.explode(F.array_remove("header", ""))).distinct()


def _parse_headers(lines: DataFrame) -> DataFrame:
    first_lines = lines.filter(F.col("line_no") == 1)
    return first_lines.select(
        "file_id", parse_csv_line(strip_bom("line")).alias("header")
    )


def _detect_layout(files: DataFrame, extra_headers: Sequence[str] = ()) -> DataFrame:
    """Infer the layout and column indices from `header`. A rejected file's `missing_columns` refer to the closest layout."""
    empty_array = F.array().cast("array<string>")

    def find_missing_headers(columns: Sequence[str]) -> Column:
        return F.array_except(
            F.lit([_HEADER_BY_COLUMN[column] for column in columns]),
            F.coalesce("header", empty_array),
        )

    missing_long = find_missing_headers((*KEYS, *LONG_COLUMNS))
    missing_wide = find_missing_headers((*KEYS, *FEATURES))
    is_long = F.size(missing_long) == 0
    is_wide = F.size(missing_wide) == 0
    is_closer_to_long = F.size(find_missing_headers(LONG_COLUMNS)) / len(
        LONG_COLUMNS
    ) < F.size(find_missing_headers(FEATURES)) / len(FEATURES)
    indices = F.transform(
        F.lit([*_HEADER_BY_COLUMN.values(), *extra_headers]),
        lambda name: F.array_position("header", name) - 1,
    )
    return files.withColumns(
        {
            "layout": F.when(is_long, "long")
            .when(is_wide, "wide")
            .otherwise("rejected"),
            "missing_columns": F.when(is_long | is_wide, empty_array)
            .when(is_closer_to_long, missing_long)
            .otherwise(missing_wide),
            "places": indices.cast("array<int>"),
        }
    )


def build_file_reports(validated_lines: DataFrame) -> DataFrame:
    """Return one row per file with its layout, its line counts and, if it was rejected, its missing columns."""
    counts = {
        f"{status}_lines": F.count_if(F.col("status") == status)
        for status in ("good", "bad", "blank")
    }
    files = validated_lines.groupBy("file_id", "layout", "missing_columns").agg(
        *[n.alias(name) for name, n in counts.items()]
    )
    return files.select("file_id", "layout", *counts, "missing_columns")


def get_quarantined_lines(validated_lines: DataFrame) -> DataFrame:
    """Return the invalid lines and the headers of rejected files, with their file, line number and rejection reason."""
    return validated_lines.filter(F.isnotnull("reason")).select(
        "file_id", "line_no", "reason", "missing_columns", "line"
    )


def parse_long_counts(validated_lines: DataFrame) -> DataFrame:
    """Parse valid lines into the long layout, unpivoting each wide line into one row per measure in its file.

    A year or count that is not an integer becomes null, and the row is flagged as `unreadable`.
    """
    lines = _parse_number_column(_select_valid_cells(validated_lines, "year"), "year")
    is_long = F.col("layout") == "long"
    count_columns = F.when(
        is_long, F.lit([_KNOWN_COLUMNS.index("crime_count")])
    ).otherwise(F.lit([_KNOWN_COLUMNS.index(measure) for measure in MEASURES]))
    cell_index = F.get("places", "column")
    counts = lines.withColumn("column", F.explode(count_columns)).filter(
        cell_index >= 0
    )
    counts = _parse_number_column(
        counts.withColumn("crime_count", _cell_at(cell_index)), "crime_count"
    )
    crime_type = F.when(is_long, F.col("crime_type")).otherwise(
        F.get(F.lit(list(_HEADER_BY_COLUMN.values())), "column")
    )
    return counts.select(
        "file_id",
        "line_no",
        *KEYS,
        F.col("year").cast("int"),
        crime_type.alias("crime_type"),
        "crime_count",
        (F.col("unreadable_year") | F.col("unreadable_crime_count")).alias(
            "unreadable"
        ),
    )


def parse_wide_features(validated_lines: DataFrame) -> DataFrame:
    """Parse valid lines that report a feature into the wide layout: one row per line, with its file and year."""
    is_wide = F.col("layout") == "wide"
    crime_type = F.col("crime_type")
    raw_values = {
        name: F.when(is_wide, F.col(name)).when(
            crime_type == _HEADER_BY_COLUMN[name], F.col("crime_count")
        )
        for name in FEATURES
    }
    has_feature = is_wide | crime_type.isin(*map(_HEADER_BY_COLUMN.get, FEATURES))
    lines = _select_valid_cells(
        validated_lines, "year", "crime_count", *FEATURES
    ).filter(has_feature)
    numeric_columns = [
        parse_integer(F.col(name)).alias(name) for name in ("year", *FEATURES)
    ]
    return (
        lines.withColumns(raw_values)
        .select("file_id", *KEYS, *numeric_columns)
        .withColumn("year", F.col("year").cast("int"))
    )


def parse_source_rows(
    validated_lines: DataFrame, headers: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the valid detail lines with one column per header, and the numeric cells that failed to parse.

    The lines must have been validated with the same `headers`. Years and counts are cast to numbers; the rest stay strings.
    SQL is case-insensitive, so a header that differs from an earlier one only by case gets a numbered column name.
    """
    lines = _select_valid_cells(validated_lines).filter(is_detail())
    raw_values = {
        header: _cell_at(F.get("places", index))
        for index, header in enumerate(headers, len(_HEADER_BY_COLUMN))
    }
    types = {
        _HEADER_BY_COLUMN[column]: data_type
        for column, data_type in NUMERIC_COLUMN_TYPES.items()
    }
    numbers = {
        header: parse_integer(value).cast(types[header])
        for header, value in raw_values.items()
        if header in types
    }
    names = make_names_unique([*_LINEAGE_COLUMNS, *headers])[len(_LINEAGE_COLUMNS) :]
    columns = [
        numbers.get(header, raw_values[header]).alias(
            name, metadata={HEADER_METADATA_KEY: header}
        )
        for name, header in zip(names, headers)
    ]
    unparseable = {
        header: F.when(F.isnull(number), raw_values[header])
        for header, number in numbers.items()
    }
    return lines.select(*_LINEAGE_COLUMNS, *columns), _unpivot_by_header(
        lines, unparseable
    )


def unpivot_source_rows(df: DataFrame) -> DataFrame:
    """Unpivot rows from `parse_source_rows` into one row per non-null cell, with its original `header` and string value."""
    headers = [
        field.metadata[HEADER_METADATA_KEY]
        for field in df.schema[len(_LINEAGE_COLUMNS) :]
    ]
    names = [f"cell_{index}" for index in range(len(headers))]
    return _unpivot_by_header(
        df.toDF(*_LINEAGE_COLUMNS, *names), dict(zip(headers, map(F.col, names)))
    )


def _unpivot_by_header(df: DataFrame, values: Mapping[str, Column]) -> DataFrame:
    cells = F.array(
        *[
            F.struct(F.lit(name), value.cast("string").alias("value"))
            for name, value in values.items()
        ]
    )
    unpivoted = df.select(
        *_LINEAGE_COLUMNS,
        F.inline(cells.cast("array<struct<header string, value string>>")),
    )
    return unpivoted.filter(F.isnotnull("value"))


def _select_valid_cells(validated_lines: DataFrame, *columns: str) -> DataFrame:
    """Filter to valid lines and extract the key columns, the canonical crime type and any extra `columns` as strings."""
    cells = {
        name: _cell_at(F.get("places", _KNOWN_COLUMNS.index(name)))
        for name in (*KEYS, "crime_type", *columns)
    }
    return (
        validated_lines.filter(F.col("status") == "good")
        .withColumns(cells)
        .withColumn("crime_type", canonical_crime_type())
    )


def _cell_at(index: Column) -> Column:
    return null_if_missing(F.get("cells", index))


def _parse_number_column(df: DataFrame, column: str) -> DataFrame:
    number = parse_integer(F.col(column))
    return df.withColumns(
        {column: number, f"unreadable_{column}": F.isnull(number) & F.isnotnull(column)}
    )
