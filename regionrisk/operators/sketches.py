"""Approximate aggregations using mergeable sketches: a single pass, with fixed-size shuffle output per task."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regionrisk.operators.features import (
    filter_detail_rows,
    with_canonical_district,
    with_canonical_names,
    with_reporting_state,
)
from regionrisk.schema import KEYS, MEASURES, columns_to_ddl

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# 2 ** 14 buckets give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# This size keeps the quantile rank error below 0.15% with 99% confidence.
_KLL_K = 2000
# Per-task sketches are pre-merged into this many groups before the final merge.
_NUM_MERGE_GROUPS = 256


def estimate_district_counts(entries: DataFrame) -> DataFrame:
    """Count entries and estimate distinct districts per reporting state and year; a null year is the all-years rollup."""
    dated = with_canonical_district(
        filter_detail_rows(entries).filter(F.isnotnull("year"))
    )
    # Hash first, because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("district"), _HLL_LG_CONFIG_K)
    raw_state_sketches = dated.groupBy("state", "year").agg(
        F.count("*").alias("entries"), sketch.alias("sketch")
    )
    state_sketches = with_reporting_state(raw_state_sketches)
    with_rollup = state_sketches.withColumn(
        "year", F.explode(F.array("year", F.lit(None)))
    )
    return with_rollup.groupBy("state", "year").agg(
        F.sum("entries").alias("entries"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("districts"),
    )


def estimate_measure_quantiles(returns: DataFrame) -> DataFrame:
    """Compute the non-null count and approximate `QUANTILES` per year and measure."""
    sketches = [
        F.struct(
            F.lit(measure), F.count(measure), F.kll_sketch_agg_bigint(measure, _KLL_K)
        )
        for measure in MEASURES
    ]
    grouped = (
        filter_detail_rows(returns)
        .withColumn("merge_group", _merge_group_id())
        .groupBy("year", "merge_group")
    )
    partial_sketches = grouped.agg(F.array(*sketches).alias("all")).select(
        "year", F.inline("all").alias("measure", "n", "kll")
    )
    merged = F.call_function("kll_merge_agg_bigint", F.col("kll"), F.lit(_KLL_K))
    quantiles = [
        F.kll_sketch_get_quantile_bigint(merged, F.lit(rank)).alias(name)
        for name, rank in QUANTILES.items()
    ]
    return (
        partial_sketches.filter(F.col("n") > 0)
        .groupBy("year", "measure")
        .agg(F.sum("n").alias("n"), *quantiles)
    )


def estimate_frequent_districts(
    requests: DataFrame, min_share: float = 0.0015, max_items_tracked: int = 16384
) -> DataFrame:
    """Return the canonical districts with an estimated request share of at least `min_share`, and their counts.

    The error of each count is at most 3.5 / `max_items_tracked` of all requests.
    """
    keyed = with_canonical_names(requests).select(
        F.to_json(F.struct(*KEYS)).alias("key"), _merge_group_id().alias("merge_group")
    )
    partial_sketches = keyed.groupBy("merge_group").agg(
        F.call_function(
            "approx_top_k_accumulate", F.col("key"), F.lit(max_items_tracked)
        ).alias("sketch"),
        F.count("*").alias("all_requests"),
    )
    # Group by a constant so that empty partitions emit no sketch; Spark fails when merging an empty one.
    merged = partial_sketches.groupBy(F.lit(True)).agg(
        F.call_function(
            "approx_top_k_combine", F.col("sketch"), F.lit(max_items_tracked)
        ).alias("sketch"),
        F.sum("all_requests").alias("all_requests"),
    )
    top_items = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(max_items_tracked)
    )
    estimates = merged.select("all_requests", F.inline(top_items))
    frequent = estimates.filter(F.col("count") >= min_share * F.col("all_requests"))
    return frequent.select(
        F.from_json("item", columns_to_ddl(KEYS, "string")).alias("key"), "count"
    ).select("key.*", F.col("count").alias("requests"))


def _merge_group_id() -> Column:
    return F.spark_partition_id() % _NUM_MERGE_GROUPS
