"""Top-N, deduplication and join helpers that stay parallel under key skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top `n` rows per key, numbered from 1 in `position`.

    Spark also applies a limit on `row_number` before the shuffle, so each map task emits at most `n`
    rows per key regardless of skew.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= n)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], precedence_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row that sorts highest on `precedence_cols`."""
    return top_n_per_key(
        df, keys, [F.desc(column) for column in precedence_cols], 1
    ).drop("position")


def top_n_rows(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top `n` rows, numbered from 1 in a leading `position` column. The window runs after the limit."""
    position = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(position.alias("position"), "*")


def lookup(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df`, which may have hot keys, to a `lookup_df` with one row per key, or at most a few.

    Adaptive query execution splits a skewed join partition only if both sides read directly from a
    shuffle, which a table just aggregated by the same keys does not. Adding the keys' hash to the join
    keys forces that shuffle on both sides. A small enough lookup table is broadcast instead.
    """
    key_hash = F.xxhash64(*join_keys)
    hashed_df = df.withColumn("key_hash", key_hash)
    hashed_lookup_df = lookup_df.withColumn("key_hash", key_hash)
    return hashed_df.join(hashed_lookup_df, ["key_hash", *join_keys], how).drop(
        "key_hash"
    )
