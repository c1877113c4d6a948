"""Column names, CSV header mappings and input table schemas."""

import re
from collections.abc import Callable, Iterable
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionrisk.errors import InvalidInputError

KEYS = ("state", "district")
FEATURES = ("theft", "hurt", "other_theft", "auto_theft", "burglary")
MEASURES = ("murder", "rape", "dowry_deaths", *FEATURES, "total_ipc")
LONG_COLUMNS = ("crime_type", "crime_count")

# Headers of the published CSV files, including the source's misspelling. In the long layout,
# the measure headers are the values of crime_type.
SOURCE_HEADERS = {
    "state": "STATE/UT",
    "district": "DISTRICT",
    "year": "YEAR",
    "murder": "MURDER",
    "rape": "RAPE",
    "dowry_deaths": "DOWRY DEATHS",
    "theft": "THEFT",
    "hurt": "HURT/GREVIOUS HURT",
    "other_theft": "OTHER THEFT",
    "auto_theft": "AUTO THEFT",
    "burglary": "BURGLARY",
    "total_ipc": "TOTAL IPC CRIMES",
}
_COLUMN_BY_HEADER = {header: column for column, header in SOURCE_HEADERS.items()}

NUMERIC_COLUMN_TYPES = {
    "year": "int",
    "crime_count": "bigint",
    **dict.fromkeys(MEASURES, "bigint"),
}

# Column metadata key that stores the original source header.
HEADER_METADATA_KEY = "header"

# Bounded because every distinct header name becomes a column.
MAX_SOURCE_COLUMNS = 2000


def columns_to_ddl(columns: Iterable[str], data_type: str) -> str:
    """Build a DDL string that declares all `columns` as `data_type`."""
    return ", ".join(f"{column} {data_type}" for column in columns)


MATRIX_SCHEMA = (
    f"{columns_to_ddl(KEYS, 'string')}, {columns_to_ddl(FEATURES, 'bigint')}"
)

TABLE_SCHEMAS = {
    "crimes_wide": (
        "row_id bigint, sheet_id bigint, state string, district string, year int, "
        f"{columns_to_ddl(MEASURES, 'bigint')}, received_at timestamp"
    ),
    "crimes_long": (
        "entry_id bigint, state string, district string, year int, crime_type string, "
        "crime_count bigint, reported_at timestamp, received_at timestamp"
    ),
    "csv_lines": "file_id bigint, line_no bigint, line string",
    "published_risks": "entry_no bigint, risk_key string, risk_level string, cluster_id bigint",
    "profile_requests": "request_id bigint, requested_at timestamp, state string, district string",
    "model_scaler": "feature string, mean double, std double",
    "model_centres": f"cluster_id bigint, {columns_to_ddl(FEATURES, 'double')}",
    "state_registry": "state string, lat double, lon double",
    "map_regions": "region_id bigint, region_name string, outline string",
    "sql_requests": "statement_id bigint, sql_text string",
}


def column_name(header: str) -> str:
    """Return the column name for a CSV header, converting unknown headers to snake_case."""
    return _COLUMN_BY_HEADER.get(header) or re.sub(r"\W+", "_", header.strip().lower())


def with_column_names(df: DataFrame) -> DataFrame:
    """Rename CSV headers to column names, preserving unknown headers in column metadata."""
    renamed_df = df.toDF(*map(column_name, df.columns))
    unknown_headers = {
        column_name(header): header
        for header in df.columns
        if header not in _COLUMN_BY_HEADER
    }
    annotated_cols = {
        name: F.col(name).alias(name, metadata={HEADER_METADATA_KEY: header})
        for name, header in unknown_headers.items()
        if name != header
    }
    return (
        renamed_df.select(
            *[annotated_cols.get(name, name) for name in renamed_df.columns]
        )
        if annotated_cols
        else renamed_df
    )


def with_source_headers(df: DataFrame) -> DataFrame:
    """Rename columns to their CSV headers."""
    return df.toDF(
        *[
            SOURCE_HEADERS.get(
                field.name, field.metadata.get(HEADER_METADATA_KEY, field.name)
            )
            for field in df.schema
        ]
    )


def make_names_unique(
    names: Iterable[str], fold: Callable[[str], str] = str.lower
) -> list[str]:
    """Suffix duplicate names with `_2`, `_3` and so on. Names are compared case-insensitively by default."""
    names = list(names)
    reserved_names = set(map(fold, names))
    unique_names = {}
    for name in names:
        if fold(name) in unique_names:
            candidates = (f"{name}_{suffix}" for suffix in count(2))
            name = next(
                candidate
                for candidate in candidates
                if fold(candidate) not in reserved_names
                and fold(candidate) not in unique_names
            )
        unique_names[fold(name)] = name
    return list(unique_names.values())


def feature_columns(matrix_df: DataFrame) -> tuple[str, ...]:
    """Return the names of the matrix's feature columns, i.e. all non-key columns."""
    return tuple(column for column in matrix_df.columns if column not in KEYS)


def require_columns(df: DataFrame, columns: Iterable[str], description: str) -> None:
    """Raise `InvalidInputError` listing any of `columns` that are missing from `df`."""
    missing = [column for column in columns if column not in df.columns]
    if missing:
        raise InvalidInputError(
            f"{description} lacks the column(s) {', '.join(missing)}; it has {', '.join(df.columns)}"
        )
