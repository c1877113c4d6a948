"""Readers for the raw Parquet input tables, and helpers to create and collect small DataFrames."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from regionrisk.errors import InvalidInputError, MissingInputError
from regionrisk.rules import REGISTERED_STATES
from regionrisk.schema import TABLE_SCHEMAS
from regionrisk.sources import files


def table_location(tables_folder: str, table_name: str) -> str:
    """Return the path of `table_name` under `tables_folder`."""
    return files.join(tables_folder, f"{table_name}.parquet")


def read_table(spark: SparkSession, tables_folder: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    location = _require_existing_path(
        spark, table_location(tables_folder, table_name), f"table {table_name}"
    )
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(location)


def read_registry(spark: SparkSession, location: str | None = None) -> DataFrame:
    """Read the states to report on from a Parquet table, or use the built-in list if `location` is None."""
    if location is None:
        return create_local_dataframe(
            spark, [(state,) for state in REGISTERED_STATES], "state string"
        )
    return (
        spark.read.parquet(_require_existing_path(spark, location, "state registry"))
        .select("state")
        .distinct()
    )


def _require_existing_path(spark: SparkSession, location: str, description: str) -> str:
    if not files.exists(spark, location):
        raise MissingInputError(f"{description} not found at {location}")
    return str(location)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python rows. Uses Arrow so that reading it starts no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect all rows to the driver, raising an error rather than truncating if there are more than `max_rows`."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise InvalidInputError(f"{description} has more than {max_rows} rows")
    return rows
