"""Build one feature row per district from raw counts in wide or long format.

There are two feature matrices. The *training matrix* has canonical state names and raw district names. The
*reporting matrix* aggregates its rows by *reporting keys*: the state canonicalized a second time, and the
canonical district.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regionrisk.functions.measures import feature_total, sum_columns
from regionrisk.functions.names import (
    canonical_crime_type,
    clean_district_name,
    clean_state_name,
    is_detail,
    resolve_district_alias,
    resolve_state_alias,
)
from regionrisk.schema import (
    FEATURES,
    KEYS,
    LONG_COLUMNS,
    SOURCE_HEADERS,
    feature_columns,
    require_columns,
)


def filter_detail_rows(counts: DataFrame) -> DataFrame:
    """Drop subtotal rows and rows without a district."""
    return counts.filter(is_detail())


def is_long_format(counts: DataFrame) -> bool:
    """Return whether the counts have one row per crime type rather than one column."""
    return set(LONG_COLUMNS) <= set(counts.columns)


def is_feature_entry(features: Sequence[str] = FEATURES) -> Column:
    """Return whether a long-format row's crime type maps to one of the features."""
    return canonical_crime_type().isin(*map(_feature_to_crime_type, features))


def filter_feature_entries(
    entries: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Keep the long-format detail rows that contribute to the feature matrix."""
    return entries.filter(is_feature_entry(features) & is_detail())


def to_feature_rows(
    counts: DataFrame, features: Sequence[str] = FEATURES, keep: Sequence[str] = ()
) -> DataFrame:
    """Project wide or long detail rows to the key, `keep` and feature columns, without aggregating."""
    if not is_long_format(counts):
        require_columns(counts, (*KEYS, *features), "the table of wide counts")
        return filter_detail_rows(counts).select(*KEYS, *keep, *features)
    require_columns(counts, KEYS, "the table of long counts")
    crime_type = canonical_crime_type()
    crime_count = F.col("crime_count")
    # Conditional columns let the downstream aggregation pivot in one shuffle; `pivot` would shuffle twice.
    columns = [
        F.when(crime_type == _feature_to_crime_type(feature), crime_count).alias(
            feature
        )
        for feature in features
    ]
    return filter_feature_entries(counts, features).select(*KEYS, *keep, *columns)


def with_canonical_state(df: DataFrame) -> DataFrame:
    """Give raw rows the keys of the training matrix."""
    # Use two projections so that each name is cleaned once rather than once per alias comparison.
    return df.withColumn("state", clean_state_name()).withColumn(
        "state", resolve_state_alias(F.col("state"))
    )


def with_canonical_district(df: DataFrame) -> DataFrame:
    """Replace each raw district name with its canonical name."""
    return df.withColumn("district", clean_district_name()).withColumn(
        "district", resolve_district_alias(F.col("district"))
    )


def with_canonical_names(df: DataFrame) -> DataFrame:
    """Make both names canonical, once. This turns the keys of the training matrix into reporting keys."""
    return with_canonical_district(with_canonical_state(df))


def with_reporting_state(df: DataFrame) -> DataFrame:
    """Canonicalize the raw state name twice to match the reporting matrix."""
    return with_canonical_state(with_canonical_state(df))


def with_reporting_keys(df: DataFrame) -> DataFrame:
    """Convert raw state and district names to reporting keys."""
    return with_canonical_district(with_reporting_state(df))


def training_matrix(counts: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Sum the features over all years by canonical state and raw district. Also supports streaming input."""
    return _sum_by_district(with_canonical_state(to_feature_rows(counts, features)))


def merge_districts(matrix: DataFrame) -> DataFrame:
    """Turn a training matrix into the reporting matrix; `merged_rows` counts the rows that went into each."""
    features = feature_columns(matrix)
    return (
        with_canonical_names(matrix)
        .groupBy(*KEYS)
        .agg(*sum_columns(features), F.count("*").alias("merged_rows"))
    )


def reporting_matrix(
    counts: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Build the reporting matrix from raw counts, pre-aggregating so that each spelling is cleaned only once."""
    return _sum_by_district(
        with_reporting_keys(_sum_by_district(to_feature_rows(counts, features)))
    )


def reporting_totals(
    counts: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute `district_totals` of the reporting matrix, shuffling one total per row instead of all features."""
    return _sum_by_district(
        with_reporting_keys(
            _sum_by_district(
                district_totals(to_feature_rows(counts, features), features)
            )
        )
    )


def state_sums(counts: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Return partial sums that add up to the reporting matrix's state totals, avoiding a district-level shuffle."""
    return with_reporting_state(
        to_feature_rows(counts, features).groupBy("state").agg(*sum_columns(features))
    )


def district_totals(matrix: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Return each row's keys and the `total` of its features."""
    return matrix.select(*KEYS, feature_total(features).alias("total"))


def spelling_counts(df: DataFrame, column: str, canonical_name: Column) -> DataFrame:
    """Return each distinct spelling in `column` with its canonical name and row count."""
    counts = df.groupBy(column).agg(F.count("*").alias("row_count"))
    return counts.select(
        F.col(column).alias(f"raw_{column}"), canonical_name.alias(column), "row_count"
    )


def _sum_by_district(df: DataFrame) -> DataFrame:
    return df.groupBy(*KEYS).agg(*sum_columns(feature_columns(df)))


def _feature_to_crime_type(feature: str) -> str:
    return SOURCE_HEADERS.get(feature, feature.replace("_", " ").upper())
