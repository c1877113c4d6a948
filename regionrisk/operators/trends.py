"""Time series analyses of the district-by-year panel.

A district has at most one panel row per covered year, so its series is always small enough for a window or an array.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regionrisk.functions.measures import percent, sum_columns
from regionrisk.operators.features import (
    filter_detail_rows,
    with_canonical_names,
    with_canonical_state,
    with_reporting_keys,
)
from regionrisk.operators.returns import is_covered_year
from regionrisk.operators.skew import top_n_per_key
from regionrisk.rules import FIRST_YEAR, LAST_YEAR, YEARS
from regionrisk.schema import FEATURES, KEYS


def compute_year_coverage(returns: DataFrame) -> DataFrame:
    """Compute the filed and missing years of each panel district directly from the raw returns.

    Amendments do not change which years are filed, so only a year bitmask has to be shuffled.
    """
    raw_masks = (
        filter_detail_rows(returns)
        .filter(is_covered_year())
        .groupBy(*KEYS)
        .agg(F.bit_or(_year_bitmask()).alias("bits"))
    )
    district_masks = (
        with_reporting_keys(raw_masks)
        .groupBy(*KEYS)
        .agg(F.bit_or("bits").alias("bits"))
    )
    return district_masks.withColumn("years", _decode_year_bitmask()).select(
        *KEYS,
        F.array_min("years").alias("first_year"),
        F.array_max("years").alias("last_year"),
        F.size("years").alias("years_filed"),
        F.array_except(F.lit(list(YEARS)), "years").alias("missing_years"),
    )


def _year_bitmask() -> Column:
    return F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.col("year") - FIRST_YEAR
    )


def _decode_year_bitmask() -> Column:
    return F.filter(
        F.lit(list(YEARS)), lambda year: F.getbit("bits", year - FIRST_YEAR) == 1
    )


def compute_state_trends(current_returns: DataFrame) -> DataFrame:
    """Compute each state's yearly total, year-over-year change, three-year moving average and national share.

    The windows use range frames over calendar years, so a row before a gap is never treated as the previous year.
    """
    raw_totals = (
        current_returns.filter(is_covered_year())
        .groupBy("state", "year")
        .agg(*sum_columns(["total_ipc"]))
    )
    totals = (
        with_canonical_state(raw_totals)
        .groupBy("state", "year")
        .agg(*sum_columns(["total_ipc"]))
    )
    total = F.col("total_ipc")
    state_window = Window.partitionBy("state").orderBy("year")
    previous = F.sum(total).over(state_window.rangeBetween(-1, -1))
    return totals.withColumns(
        {
            "previous": previous,
            "change_pct": percent(total - previous, previous),
            "moving_mean": F.avg(total).over(state_window.rangeBetween(-2, 0)),
            "share_pct": percent(total, F.sum(total).over(Window.partitionBy("year"))),
        }
    )


def compute_geography_totals(current_returns: DataFrame) -> DataFrame:
    """Aggregate the current returns at state-year, state, year and national grain, with exact district counts.

    Counting a district only in its first year makes the distinct counts additive, so the cube can
    run on the state-year totals instead of the panel.
    """
    measures = (*FEATURES, "total_ipc")
    state_years = _aggregate_by_state_year(current_returns, measures)
    grain = F.get(
        F.lit(["state_year", "state", "year", "nation"]), F.grouping_id().cast("int")
    )
    district_count = F.when(F.grouping("year") == 0, F.sum("filing")).otherwise(
        F.sum("debuts")
    )
    cube = state_years.cube("state", "year").agg(
        grain.alias("grain"), district_count.alias("districts"), *sum_columns(measures)
    )
    return cube.select("grain", "state", "year", "districts", *measures)


def _aggregate_by_state_year(
    current_returns: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Sum the measures per state and year, and count the districts that filed (`filing`) or first filed (`debuts`).

    One grouping sets aggregation produces both the state-year sums and, in rows with a null year, each district's years.
    """
    covered_returns = current_returns.filter(is_covered_year()).withColumn(
        "bits", _year_bitmask()
    )
    agg_exprs = [*sum_columns(measures), F.bit_or("bits").alias("bits")]
    raw_totals = covered_returns.groupingSets(
        [["state", "year"], KEYS], *KEYS, "year"
    ).agg(*agg_exprs)
    canonical_totals = (
        with_canonical_names(raw_totals).groupBy(*KEYS, "year").agg(*agg_exprs)
    )
    filings = canonical_totals.select(
        "*", F.posexplode(_decode_year_bitmask()).alias("earlier_years", "filed_year")
    )
    is_district = F.isnull("year")
    return filings.groupBy("state", F.col("filed_year").alias("year")).agg(
        F.count_if(is_district).alias("filing"),
        F.count_if(is_district & (F.col("earlier_years") == 0)).alias("debuts"),
        *[
            F.sum(F.when(~is_district, F.col(measure))).alias(measure)
            for measure in measures
        ],
    )


def persistent_hotspots(panel: DataFrame, count: int = 20) -> DataFrame:
    """Return the districts in any year's top `count`, with their number of appearances, best rank and longest streak."""
    top_districts = top_n_per_key(
        panel.select(*KEYS, "year", "total"), ["year"], [F.desc("total"), *KEYS], count
    )
    # Gaps and islands: the year minus its row number is constant across consecutive years.
    run_id = F.col("year") - F.row_number().over(
        Window.partitionBy(*KEYS).orderBy("year")
    )
    runs = (
        top_districts.withColumn("run", run_id)
        .groupBy(*KEYS, "run")
        .agg(
            F.count("*").alias("length"),
            F.min("year").alias("start"),
            F.min("position").alias("position"),
        )
    )
    return runs.groupBy(*KEYS).agg(
        F.sum("length").cast("int").alias("hot_years"),
        F.min("position").alias("best_position"),
        F.max("length").cast("int").alias("longest_run"),
        F.max_by("start", F.struct("length", F.negative("start"))).alias("run_start"),
    )


def detect_spikes(
    panel: DataFrame, factor: float = 2.0, min_years: int = 5
) -> DataFrame:
    """Return the years in which a district's total is at least `factor` times the median of its filed years."""
    district_window = Window.partitionBy(*KEYS)
    series = panel.select(
        *KEYS,
        "year",
        "total",
        F.median("total").over(district_window).alias("usual_total"),
        F.count("*").over(district_window).alias("years"),
    )
    total = F.col("total")
    median_total = F.col("usual_total")
    spikes = series.filter(
        (F.col("years") >= min_years)
        & (median_total > 0)
        & (total >= factor * median_total)
    )
    return spikes.drop("years").withColumn("ratio", F.try_divide(total, median_total))


def forecast_linear_trend(
    panel: DataFrame, target_year: int = LAST_YEAR + 1, min_years: int = 3
) -> DataFrame:
    """Fit a least-squares trend to each district's yearly totals and forecast its total for `target_year`."""
    # Offset the years from the target year so that the intercept is the forecast.
    year_offset = F.col("year") - target_year
    r_squared = F.try_divide(
        F.pow(F.covar_pop("total", year_offset), 2),
        F.var_pop("total") * F.var_pop(year_offset),
    )
    # Repartition first: a district's few rows are cheaper to shuffle than their partial regression aggregates.
    series = panel.repartition(*KEYS)
    trends = series.groupBy(*KEYS).agg(
        F.count("*").cast("int").alias("years"),
        F.regr_slope("total", year_offset).alias("slope"),
        F.greatest(F.regr_intercept("total", year_offset), F.lit(0.0)).alias(
            "forecast"
        ),
        F.when(F.min("total") < F.max("total"), r_squared).alias("r_squared"),
    )
    return trends.filter(F.col("years") >= min_years)
