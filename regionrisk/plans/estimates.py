"""Approximate monitoring queries that accept a small, known error in exchange for less shuffling."""

from pyspark.sql import DataFrame, SparkSession

from regionrisk.operators import sketches
from regionrisk.sources.inputs import read_table


def approx_district_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the number of distinct districts reporting crime counts, per state and year and across all years."""
    return sketches.estimate_district_counts(read_table(spark, tables, "crimes_long"))


def approx_crime_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of each measure per year, to help choose band thresholds."""
    return sketches.estimate_measure_quantiles(read_table(spark, tables, "crimes_wide"))


def approx_frequent_lookups(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the most frequently requested districts, including ones that do not exist."""
    return sketches.estimate_frequent_districts(
        read_table(spark, tables, "profile_requests")
    )
