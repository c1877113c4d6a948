"""Running totals, ranks and medians over groups too large for one task.

A window function sorts an entire group in one task. Here the sort order is split into blocks; each block is
summed independently, then offset by the total of the preceding blocks. Only one row per block is ever
shuffled to a single task.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regionrisk.functions.measures import null_to_zero, sum_or_zero
from regionrisk.sources.scratch import checkpoint

SortOrder = Sequence[Column | str]

# A block has at most 2 ** 16 rows.
_BLOCK_BITS = 16


def add_row_numbers(df: DataFrame, order_by: SortOrder, output_col: str) -> DataFrame:
    """Add a global row number starting at 1. `order_by` must not produce ties."""
    sorted_df = _range_partition_and_sort(df, order_by)
    partition_stats = sorted_df.groupBy("range").agg(
        F.min("serial").alias("first"), F.count("*").alias("size")
    )
    preceding_count = F.sum("size").over(
        Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = partition_stats.select(
        "range", (null_to_zero(preceding_count) + 1 - F.col("first")).alias("shift")
    )
    # Safe to broadcast: one row per shuffle partition, regardless of data size.
    with_offsets = sorted_df.join(F.broadcast(offsets), "range")
    return with_offsets.select(
        *df.columns, (F.col("serial") + F.col("shift")).alias(output_col)
    )


def add_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add a column per entry of `amounts` with its cumulative sum within the group, including the current row.

    `order_by` must not produce ties and `group_cols` must not contain nulls.
    """
    block = F.shiftright("serial", _BLOCK_BITS).alias("block")
    with_blocks = _range_partition_and_sort(df, [*group_cols, *order_by]).select(
        *df.columns, block
    )
    return _add_running_totals_by_block(with_blocks, group_cols, order_by, amounts)


def build_descending_histogram(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return one row per group and distinct integer in `value_col`, with cumulative totals in descending order.

    `tied` counts the rows with that value. `at_least` counts the rows with that value or a greater one, and
    `sum_at_least` sums their values.
    """
    counts = df.groupBy(*group_cols, value_col).agg(F.count("*").alias("tied"))
    with_blocks = counts.withColumn("block", -F.shiftright(value_col, _BLOCK_BITS))
    amounts = {
        "at_least": F.col("tied"),
        "sum_at_least": F.col("tied") * F.col(value_col),
    }
    return _add_running_totals_by_block(
        with_blocks, group_cols, [F.desc(value_col)], amounts
    )


def compute_medians(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the exact `median` of an integer column per group, averaging the middle two for an even count."""
    histogram = build_descending_histogram(df, group_cols, value_col)
    group_sizes = df.groupBy(*group_cols).agg(F.count("*").alias("size"))
    at_least = F.col("at_least")
    tied = F.col("tied")
    size = F.col("size")
    middle_values = histogram.join(group_sizes, list(group_cols)).filter(
        (2 * at_least >= size) & (2 * (at_least - tied) <= size)
    )
    return middle_values.groupBy(*group_cols).agg(F.avg(value_col).alias("median"))


def _range_partition_and_sort(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Sort the rows, adding the partition id as `range` and an increasing `serial`, consecutive per partition.

    Spark resamples the range boundaries on every evaluation, so the result is checkpointed before downstream use.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return checkpoint(
        sorted_df.withColumns(
            {"range": F.spark_partition_id(), "serial": F.monotonically_increasing_id()}
        )
    )


def _add_running_totals_by_block(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    amounts: Mapping[str, Column],
) -> DataFrame:
    block_key = [*group_cols, "block"]
    block_sums = df.groupBy(*block_key).agg(
        *[sum_or_zero(amount).alias(name) for name, amount in amounts.items()]
    )
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = block_sums.withColumns(
        {name: null_to_zero(F.sum(name).over(preceding_window)) for name in amounts}
    )
    running_window = (
        Window.partitionBy(*block_key)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: F.col(name) + null_to_zero(F.sum(amount).over(running_window))
        for name, amount in amounts.items()
    }
    return df.join(offsets, block_key).withColumns(totals).drop("block")
