"""Tests for query plan properties that affect scalability on a cluster and that correctness tests would miss."""

import re
from itertools import accumulate
from statistics import median

import pytest
from pyspark.sql import functions as F

from regionrisk.operators.districts import lookup_profiles
from regionrisk.operators.features import training_matrix
from regionrisk.operators.history import build_combined_history
from regionrisk.operators.returns import get_latest_returns, build_year_panel
from regionrisk.operators.running import (
    compute_medians,
    add_row_numbers,
    add_running_totals,
)
from regionrisk.operators.uploads import validate_lines
from regionrisk.plans import all_queries
from regionrisk.sources.inputs import read_table
from regionrisk.sources.models import read_model
from tests.helpers import get_final_plan, collect_sorted_rows

# Simulate large inputs: disable automatic broadcast joins and lower the skewed partition threshold to a few kilobytes.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}
SKEWED_KEY_EXPR = "CASE WHEN id % 3 = 0 THEN 0 ELSE id END"


def count_downstream_shuffles(plan: str, leaf_node: str) -> int:
    """Count the shuffles between `leaf_node` and the root of the physical plan."""
    depth, num_shuffles = len(plan), 0
    for indent, node in reversed(
        re.findall(r"^([ :]*[+:]- )(.*)", plan[: plan.index(leaf_node)], re.MULTILINE)
    ):
        if len(indent) < depth:
            depth = len(indent)
            num_shuffles = num_shuffles + node.startswith("Exchange")
    return num_shuffles


def test_profile_lookup_uses_skew_join_for_hot_key(spark, set_conf):
    set_conf(LARGE_SCALE_CONF)
    requests_df = spark.range(60_000).selectExpr(
        "id AS request_id", "'Goa' AS state", f"string({SKEWED_KEY_EXPR}) AS district"
    )
    profiles_df = (
        requests_df.groupBy("state", "district")
        .count()
        .withColumn("risk_level", F.lit("Low Risk"))
    )
    assert "skew=true" in get_final_plan(lookup_profiles(requests_df, profiles_df))


def test_large_file_validation_is_spread_across_partitions(spark, set_conf):
    set_conf(LARGE_SCALE_CONF)
    lines_df = spark.range(900_000).selectExpr(
        f"{SKEWED_KEY_EXPR} AS file_id", "id + 1 AS line_no", "string(id) AS line"
    )
    tasks_pdf = (
        validate_lines(lines_df)
        .select("file_id", F.spark_partition_id().alias("task"), "status")
        .toArrow()
        .to_pandas()
    )
    assert (
        tasks_pdf[tasks_pdf["file_id"] == 0]["task"].value_counts(normalize=True).max()
        < 0.1
    )


def test_running_totals_continue_across_blocks(spark, set_conf):
    set_conf(
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    df = spark.range(3000).selectExpr(
        "id % 7 > 4 AS kind", "id", "nullif(id % 11 - 4, 3) AS amount"
    )
    result = collect_sorted_rows(
        add_running_totals(df, ["kind"], ["id"], {"total": F.col("amount")}),
        *df.columns,
        "total",
    )
    for kind in (False, True):
        group_rows = [row for row in result if row[0] == kind]
        assert [row[3] for row in group_rows] == list(
            accumulate(row[2] or 0 for row in group_rows)
        )


def test_row_numbers_continue_across_range_partitions(spark, set_conf):
    set_conf(
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    assert collect_sorted_rows(
        add_row_numbers(spark.range(3000), [F.desc("id")], "number")
    ) == [(n, 3000 - n) for n in range(3000)]


def test_medians_are_exact_across_blocks(spark):
    df = spark.range(1001).selectExpr(
        "id % 4 AS kind", "(xxhash64(id) % 30) * 50000 AS value"
    )
    rows = collect_sorted_rows(df)
    expected = [
        (kind, float(median(value for row_kind, value in rows if row_kind == kind)))
        for kind in range(4)
    ]
    assert collect_sorted_rows(compute_medians(df, ["kind"], "value")) == expected


@pytest.mark.parametrize("source", ["crimes_wide", "crimes_long"])
def test_preparation_and_scoring_use_one_shuffle_and_no_python_udfs(
    spark, tables, source
):
    plan = get_final_plan(
        read_model(spark, tables).score(
            training_matrix(read_table(spark, tables, source))
        )
    )
    assert plan.count("Exchange") == 1 and "partial_sum" in plan
    assert "Python" not in plan and "received_at" not in plan


@pytest.mark.parametrize(
    "name", ["district_year_panel", "persistent_hotspots", "top_districts_per_state"]
)
def test_window_group_limit_is_applied_before_shuffle(spark, tables, name):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_final_plan(all_queries()[name](spark, tables)),
    )


@pytest.mark.parametrize(
    "name",
    [
        "state_risk_map",
        "top_districts_per_state",
        "geography_year_totals",
        "tier_changes_since_release",
    ],
)
def test_returns_are_scanned_once_without_forced_broadcast(
    spark, tables, set_conf, name
):
    set_conf(LARGE_SCALE_CONF)
    plan = get_final_plan(all_queries()[name](spark, tables))
    assert len(re.findall(r"FileScan .*crimes_wide", plan)) == 1
    assert not re.search("Broadcast|Cartesian|Python", plan)


def test_combined_history_does_not_reshuffle_panel(spark, tables):
    panel_df = build_year_panel(
        get_latest_returns(read_table(spark, tables, "crimes_wide"))
    )
    long_df = read_table(spark, tables, "crimes_long")
    plan = get_final_plan(
        build_combined_history(
            panel_df, long_df, long_df.withColumnRenamed("entry_id", "file_id")
        )
    )
    assert count_downstream_shuffles(plan, "FileScan parquet [row_id") == 2
    assert "Broadcast" not in plan
