"""Merge the three sources of counts into one history, deduplicated by district and year."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regionrisk.functions.measures import sum_columns
from regionrisk.operators.features import to_feature_rows, with_reporting_keys
from regionrisk.operators.returns import is_covered_year
from regionrisk.operators.skew import top_n_per_key
from regionrisk.schema import FEATURES, KEYS

# Ordered from highest to lowest priority.
SOURCES = ("wide", "long", "csv")

_YEARLY_KEYS = (*KEYS, "year")


def build_combined_history(
    panel: DataFrame, entries: DataFrame, uploads: DataFrame
) -> DataFrame:
    """Return the features of each district and covered year from the highest-priority `source` that has a row for it.

    The priority order is the `panel` of yearly returns, then the long-format `entries` deduplicated by id, then
    `uploads`, where only the latest file is used for each district and year.
    """
    deduped_entries = to_feature_rows(
        entries.filter(is_covered_year()), keep=("year", "entry_id")
    ).distinct()
    upload_rows = to_feature_rows(
        uploads.filter(is_covered_year()), keep=("year", "file_id")
    )
    source_dfs = [
        panel.select(*_YEARLY_KEYS, *FEATURES),
        _yearly_sums(deduped_entries),
        _yearly_sums(upload_rows, "file_id"),
    ]
    wide, long, csv = (
        df.withColumn("rank", F.lit(rank)) for rank, df in enumerate(source_dfs)
    )
    fallback = top_n_per_key(
        long.unionByName(csv, allowMissingColumns=True),
        _YEARLY_KEYS,
        ["rank", F.desc("file_id")],
        1,
    )
    # Both sides have one row per join key and are already partitioned by it, so the join adds no shuffle.
    joined = wide.alias("wide").join(
        fallback.alias("fallback"), list(_YEARLY_KEYS), "full"
    )
    merged = joined.select(*_YEARLY_KEYS, *map(_wide_or_fallback, ("rank", *FEATURES)))
    return merged.select(
        *_YEARLY_KEYS, F.get(F.lit(list(SOURCES)), "rank").alias("source"), *FEATURES
    )


def _wide_or_fallback(column: str) -> Column:
    has_wide_row = F.isnotnull("wide.rank")
    return (
        F.when(has_wide_row, F.col(f"wide.{column}"))
        .otherwise(F.col(f"fallback.{column}"))
        .alias(column)
    )


def _yearly_sums(df: DataFrame, *extra_keys: str) -> DataFrame:
    return (
        with_reporting_keys(df)
        .groupBy(*_YEARLY_KEYS, *extra_keys)
        .agg(*sum_columns(FEATURES))
    )
