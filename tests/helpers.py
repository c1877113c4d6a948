"""Test helpers for building small DataFrames and comparing results."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import count
from math import isclose
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regionrisk.schema import MATRIX_SCHEMA, TABLE_SCHEMAS
from regionrisk.sources import files
from regionrisk.sources.inputs import create_local_dataframe
from regionrisk.sources.versions import require_path

_id_counter = count(1)


def utc_datetime(year: int, month: int = 1, day: int = 1, hour: int = 0) -> datetime:
    return datetime(year, month, day, hour, tzinfo=UTC)


def table(spark: SparkSession, name: str, records: list[dict]) -> DataFrame:
    """Build a DataFrame with the named input table's schema. Columns missing from a record are null."""
    columns = [field.split()[0] for field in TABLE_SCHEMAS[name].split(",")]
    assert all(set(record) <= set(columns) for record in records)
    return create_local_dataframe(
        spark,
        [[record.get(column) for column in columns] for record in records],
        TABLE_SCHEMAS[name],
    )


def make_wide_row(state, district, year=2005, **overrides) -> dict:
    """Build a `crimes_wide` row with a unique ID."""
    defaults = {
        "row_id": next(_id_counter),
        "sheet_id": 1,
        "received_at": utc_datetime(2006),
    }
    return {**defaults, "state": state, "district": district, "year": year, **overrides}


def make_long_row(state, district, crime_type, crime_count, **overrides) -> dict:
    """Build a `crimes_long` row with a unique ID."""
    defaults = {
        "entry_id": next(_id_counter),
        "year": 2005,
        "reported_at": utc_datetime(2005),
        "received_at": utc_datetime(2005, 1, 2),
    }
    required_fields = {
        "state": state,
        "district": district,
        "crime_type": crime_type,
        "crime_count": crime_count,
    }
    return {**defaults, **required_fields, **overrides}


def make_training_matrix(spark: SparkSession, points, state: str = "Goa") -> DataFrame:
    """A training matrix with one numbered district per point."""
    rows = [(state, f"D{i:05}", *map(int, point)) for i, point in enumerate(points)]
    return create_local_dataframe(spark, rows, MATRIX_SCHEMA)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


def connect_duckdb(tables_dir: str | Path):
    """Open a DuckDB connection with a view for each input table in `tables_dir`."""
    # Import lazily: a failed streaming query keeps this module alive until exit, and DuckDB would then report a leak.
    import duckdb

    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in TABLE_SCHEMAS:
        connection.read_parquet(f"{tables_dir}/{name}.parquet").create_view(name)
    return connection


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order and small floating-point differences."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


@contextmanager
def stopped_before_publishing(where: str = "") -> Iterator[None]:
    """Simulate a crash just before the commit marker is written under `where`, and expect the block to fail."""
    original_create_text = files.create_text

    def fail_on_commit_marker(
        spark: SparkSession, location: str, text: str = ""
    ) -> None:
        if f"{where}/_done." in location:
            raise InterruptedError("stopped by the test")
        original_create_text(spark, location, text)

    with mock.patch.object(files, "create_text", fail_on_commit_marker), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def read_json_documents(
    spark: SparkSession, location: Path, part: str | None = None
) -> list[dict]:
    """Read the keyed JSON documents at `location` in file order, parsing each file as a single document."""
    paths = sorted(
        Path(require_path(spark, location, "JSON", part)).glob("part-*.json")
    )
    return [json.loads(path.read_text()) for path in paths]


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def with_read_counter(df: DataFrame, read_counter: Accumulator) -> DataFrame:
    """Return the same rows, incrementing `read_counter` each time Spark evaluates one."""
    return df.filter(
        F.udf(lambda: read_counter.add(1) is None, "boolean").asNondeterministic()()
    )


def _sorted_rows(arrow_table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (
                value is not None,
                float(f"{value:.9g}") if isinstance(value, float) else value,
            )
            for value in row
        ]

    return sorted(
        zip(*[column.to_pylist() for column in arrow_table.columns]), key=sort_key
    )


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted and type(got) is type(wanted)
