from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from regionrisk.operators import sketches
from regionrisk.plans import common_sql as sql
from regionrisk.plans.estimates import (
    approx_crime_quantiles,
    approx_district_counts,
    approx_frequent_lookups,
)
from regionrisk.schema import MEASURES
from tests.helpers import make_long_row, connect_duckdb, collect_sorted_rows, table


def assert_heavy_hitters(estimates: list[tuple], exact_counts: Counter) -> None:
    total = exact_counts.total()
    estimated_counts = {
        (state, district): count for state, district, count in estimates
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.002 * total
    } <= set(estimated_counts)
    assert all(
        exact_counts[key] >= 0.001 * total >= abs(exact_counts[key] - count)
        for key, count in estimated_counts.items()
    )


def test_district_counts_are_within_five_percent(spark, tables):
    exact_counts = connect_duckdb(tables).sql(
        f"""
        SELECT state, year, count(*), count(DISTINCT district) FROM ({sql.REPORTED_ENTRIES}) WHERE year IS NOT NULL
        GROUP BY GROUPING SETS ((state, year), (state)) ORDER BY state, year NULLS FIRST"""
    )
    for estimate, expected in zip(
        collect_sorted_rows(approx_district_counts(spark, tables)),
        exact_counts.fetchall(),
        strict=True,
    ):
        assert estimate[:3] == expected[:3]
        assert estimate[3] >= 1 and abs(estimate[3] - expected[3]) <= max(
            2, 0.05 * expected[3]
        )


def test_district_counts_handle_high_cardinality_and_empty_names(spark):
    high_cardinality_df = spark.range(300_000).selectExpr(
        "'Goa' AS state", "concat('D', id DIV 2) AS district", "2001 AS year"
    )
    assert all(
        abs(row.districts - 150_000) <= 7500
        for row in sketches.estimate_district_counts(high_cardinality_df).collect()
    )
    empty_name_df = table(spark, "crimes_long", [make_long_row("Goa", ".", None, None)])
    assert collect_sorted_rows(sketches.estimate_district_counts(empty_name_df)) == [
        ("Goa", None, 1, 1),
        ("Goa", 2005, 1, 1),
    ]


def test_quantiles_are_observed_values_within_rank_tolerance(spark, tables):
    values_by_group = {}
    for year, *values in (
        connect_duckdb(tables)
        .sql(f"SELECT year, {sql.MEASURES} FROM ({sql.DETAIL_RETURNS})")
        .fetchall()
    ):
        for measure, value in zip(MEASURES, values):
            if value is not None:
                values_by_group.setdefault((year, measure), []).append(value)
    rows = approx_crime_quantiles(spark, tables).collect()
    assert len(rows) == len(values_by_group)
    for row in rows:
        values = np.array(values_by_group[row.year, row.measure])
        assert row.n == len(values)
        for name, probability in sketches.QUANTILES.items():
            assert row[name] in values
            assert (values < row[name]).mean() <= probability + 0.005 and (
                values <= row[name]
            ).mean() >= probability - 0.005


def test_frequent_lookups_find_heavy_hitters_in_request_log(spark, tables):
    lookup_keys = (
        connect_duckdb(tables)
        .sql(sql.with_canonical_names("SELECT state, district FROM profile_requests"))
        .fetchall()
    )
    assert_heavy_hitters(
        collect_sorted_rows(approx_frequent_lookups(spark, tables)),
        Counter(lookup_keys),
    )


def test_frequent_lookups_are_accurate_when_cardinality_exceeds_sketch_capacity(spark):
    district_id = F.when(
        F.col("id") % 3 == 0, F.sqrt(F.col("id") / 3).cast("int")
    ).otherwise(F.col("id") + 1000)
    requests_df = spark.range(300_000).select(
        F.lit("Goa").alias("state"), district_id.cast("string").alias("district")
    )
    estimates = collect_sorted_rows(sketches.estimate_frequent_districts(requests_df))
    assert estimates
    assert_heavy_hitters(estimates, Counter(collect_sorted_rows(requests_df)))


def test_empty_inputs_return_no_estimates(spark):
    assert sketches.estimate_frequent_districts(
        table(spark, "profile_requests", [])
    ).isEmpty()
    assert sketches.estimate_district_counts(table(spark, "crimes_long", [])).isEmpty()
    assert sketches.estimate_measure_quantiles(
        table(spark, "crimes_wide", [])
    ).isEmpty()
