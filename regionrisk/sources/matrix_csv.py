"""The stored training matrix. It is written as CSV under the source headers, and every name reads back unchanged."""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from regionrisk.functions.measures import null_to_zero
from regionrisk.functions.text import null_to_empty
from regionrisk.schema import (
    KEYS,
    MEASURES,
    feature_columns,
    require_columns,
    with_column_names,
    with_source_headers,
)
from regionrisk.sources import files, versions
from regionrisk.sources.tables import KeyedTable, is_parquet, read_parquet

MATRIX_FOLDER = "matrix"

# Records how the latest batch changed each row of a refreshed matrix. Not a feature column.
CHANGE_COLUMN = "change"

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Names may contain line breaks, so the files are not splittable. Cap their size, as one task reads each file.
ROWS_PER_FILE = 1_000_000


def write_matrix(matrix_df: DataFrame, folder: str) -> int:
    """Write the matrix to a folder with no existing matrix and return the district count, computed in the same pass."""
    observation = Observation()
    observed_df = with_source_headers(matrix_df).observe(
        observation, F.count("*").alias("districts")
    )
    observed_df.write.options(
        **_CSV_OPTIONS, lineSep="\n", maxRecordsPerFile=ROWS_PER_FILE
    ).csv(folder, mode="append")
    return observation.get["districts"]


def read_matrix(spark: SparkSession, location: str) -> DataFrame:
    """Read a matrix from prepared or refreshed output, a table maintained by a stream, or a single CSV file.

    `location` may also be a job output folder that contains a matrix. Every non-key column
    is a feature.
    """
    if MATRIX_FOLDER in files.list_names(spark, location):
        return read_matrix(spark, files.join(location, MATRIX_FOLDER))
    if KeyedTable.is_at(spark, location):
        return KeyedTable(spark, location, KEYS).read()
    path = versions.require_path(spark, location, "training matrix", MATRIX_FOLDER)
    if is_parquet(spark, path):
        return read_parquet(spark, path).drop(CHANGE_COLUMN)
    # Line separator auto-detection would rewrite carriage returns inside names, so use it only for external files.
    line_sep_options = {} if files.is_file(spark, path) else {"lineSep": "\n"}
    raw_df = with_column_names(
        spark.read.options(**_CSV_OPTIONS, **line_sep_options, multiLine=True).csv(path)
    )
    require_columns(raw_df, KEYS, f"the training matrix at {location}")
    return raw_df.select(
        *[null_to_empty(key).alias(key) for key in KEYS],
        *map(_parse_feature, feature_columns(raw_df)),
    )


def _parse_feature(name: str) -> Column:
    if name not in MEASURES:
        return null_to_zero(F.col(name).cast("double")).alias(name)
    return null_to_zero(F.regexp_replace(name, r"\.0\z", "").cast("bigint")).alias(name)
