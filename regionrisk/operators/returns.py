"""Deduplicate amended yearly returns and aggregate them into a clean district-by-year panel."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regionrisk.functions.measures import feature_total, sum_columns
from regionrisk.operators.features import (
    filter_detail_rows,
    with_canonical_names,
    with_canonical_state,
)
from regionrisk.operators.skew import latest_per_key
from regionrisk.rules import FIRST_YEAR, LAST_YEAR
from regionrisk.schema import FEATURES, KEYS, MEASURES

# The highest-cardinality column comes first, so the sort prefix resolves most key comparisons.
RETURN_KEY = ("district", "state", "year")
RETURN_PRECEDENCE = ("received_at", "row_id")


def is_covered_year() -> Column:
    """Check whether `year` is in the range the source covers. Out-of-range years are typos."""
    return F.col("year").between(FIRST_YEAR, LAST_YEAR)


def get_undated_returns(returns: DataFrame) -> DataFrame:
    """Return the detail rows that cannot be processed because their year is null."""
    return filter_detail_rows(returns).filter(F.isnull("year"))


def get_latest_returns(returns: DataFrame) -> DataFrame:
    """Keep the latest return per canonical state, raw district name and year. It fully replaces older versions."""
    dated = with_canonical_state(
        filter_detail_rows(returns).filter(F.isnotnull("year"))
    )
    return latest_per_key(dated, RETURN_KEY, RETURN_PRECEDENCE).select(
        *KEYS, "year", "row_id", *MEASURES, "received_at"
    )


def build_year_panel(latest_returns: DataFrame) -> DataFrame:
    """Sum the latest returns by reporting keys and year. Missing years are not filled in."""
    canonical = with_canonical_names(latest_returns.filter(is_covered_year()))
    panel = canonical.groupBy(*KEYS, "year").agg(*sum_columns((*FEATURES, "total_ipc")))
    return panel.select(
        *KEYS, "year", *FEATURES, feature_total().alias("total"), "total_ipc"
    )
