"""Queries for the latest returns, the district-year panel and the trends derived from it."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regionrisk.jobs.returns import ReturnsStore
from regionrisk.operators import trends
from regionrisk.operators.lineage import build_district_lineage
from regionrisk.operators.returns import get_latest_returns, build_year_panel
from regionrisk.sources.inputs import read_table
from regionrisk.sources.scratch import new_scratch_path

UPSERT_START = datetime(2012, 7, 1, tzinfo=UTC)


def upsert_latest_returns(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    upsert_start: datetime = UPSERT_START,
) -> DataFrame:
    """Load returns received before `upsert_start` into the current returns table, then upsert the rest."""
    store = ReturnsStore(spark, output or new_scratch_path(spark, "returns"))
    returns_df = read_table(spark, tables, "crimes_wide")
    is_new = F.col("received_at") >= upsert_start
    store.merge(returns_df.filter(~is_new))
    store.merge(returns_df.filter(is_new))
    return store.current.read()


def district_year_panel(spark: SparkSession, tables: str) -> DataFrame:
    """Return one row per canonical district and reported year, with amendments applied and duplicates removed."""
    return build_year_panel(_load_latest_returns(spark, tables))


def district_year_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Report each district's missing years. Gaps lower a district's totals and can understate its risk."""
    return trends.compute_year_coverage(read_table(spark, tables, "crimes_wide"))


def state_year_trends(spark: SparkSession, tables: str) -> DataFrame:
    """Compute year-over-year trends in each state's crime total."""
    return trends.compute_state_trends(_load_latest_returns(spark, tables))


def geography_year_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate at state-year, state, year and national grain. Unlike the source subtotals, these totals reconcile."""
    return trends.compute_geography_totals(_load_latest_returns(spark, tables))


def persistent_hotspots(spark: SparkSession, tables: str) -> DataFrame:
    """Summarise the districts in each year's top 20 to distinguish persistent hotspots from single-year outliers."""
    return trends.persistent_hotspots(district_year_panel(spark, tables))


def district_spikes(spark: SparkSession, tables: str) -> DataFrame:
    """Find the years in which a district's total was at least twice its median."""
    return trends.detect_spikes(district_year_panel(spark, tables))


def district_trend_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Forecast each district's total for the year after the data ends using a linear trend."""
    return trends.forecast_linear_trend(district_year_panel(spark, tables))


def district_lineage(spark: SparkSession, tables: str) -> DataFrame:
    """Map each renamed or split district to its predecessor and compute its risk level with the inherited history."""
    return build_district_lineage(
        read_table(spark, tables, "crimes_wide"), district_year_panel(spark, tables)
    )


def _load_latest_returns(spark: SparkSession, tables: str) -> DataFrame:
    return get_latest_returns(read_table(spark, tables, "crimes_wide"))
