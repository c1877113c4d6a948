"""Standard reports on the annual crime records.

Reports take detail rows and group by names exactly as written. Canonicalize the names first to merge
spelling variants.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regionrisk.operators.features import filter_detail_rows
from regionrisk.operators.skew import top_n_rows
from regionrisk.schema import KEYS, LONG_COLUMNS, MEASURES


def crimes(records: DataFrame) -> DataFrame:
    """Select the detail rows for the reports and SQL view, with their keys and any available year and count columns."""
    available_columns = [
        column
        for column in ("year", *MEASURES, *LONG_COLUMNS)
        if column in records.columns
    ]
    return filter_detail_rows(records).select(*KEYS, *available_columns)


def yearly_top_states(df: DataFrame, max_rank: int = 3) -> DataFrame:
    """Return the states with the highest totals per year. Uses dense ranking, so ties can add rows."""
    totals = df.groupBy("year", "state").agg(F.sum("total_ipc").alias("total"))
    rank = F.dense_rank().over(Window.partitionBy("year").orderBy(F.desc("total")))
    return (
        totals.withColumn("place", rank)
        .filter(F.col("place") <= max_rank)
        .orderBy(F.desc("year"), "place", "state")
    )


def yearly_average(df: DataFrame) -> DataFrame:
    """Return the mean total per record for each year, rounded to two decimals (half away from zero)."""
    # Use decimal arithmetic: as a double, 41 / 40 is slightly below 1.025 and would round down.
    mean = F.try_divide(F.sum("total_ipc").cast("decimal(20, 0)"), F.count("total_ipc"))
    return df.groupBy("year").agg(
        F.round(mean, 2).cast("double").alias("average_total")
    )


def murder_vs_theft(df: DataFrame) -> DataFrame:
    """Sum murders and thefts per state, sorted by murders descending."""
    totals = df.groupBy("state").agg(
        F.sum("murder").alias("murders"), F.sum("theft").alias("thefts")
    )
    return totals.orderBy(F.desc("murders"), "state")


def danger_zones(df: DataFrame, limit: int = 15) -> DataFrame:
    """Return the districts with the highest total crime counts."""
    totals = df.groupBy(*KEYS).agg(F.sum("total_ipc").alias("total"))
    return top_n_rows(totals, [F.desc("total"), *KEYS], limit)


def women_safety(df: DataFrame) -> DataFrame:
    """Sum rapes plus dowry deaths per state, sorted descending. Rows where either value is null do not contribute."""
    totals = df.groupBy("state").agg(
        F.sum(F.col("rape") + F.col("dowry_deaths")).alias("total")
    )
    return totals.orderBy(F.desc("total"), "state")


def yearly_totals(df: DataFrame) -> DataFrame:
    """Return the national total for each year."""
    return df.groupBy("year").agg(F.sum("total_ipc").alias("total"))
