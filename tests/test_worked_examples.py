"""Data quality and trend tests on small inputs with hand-calculated expected results."""

from math import sqrt

import pytest

from regionrisk.operators import districts, quality, trends
from regionrisk.operators.correlations import feature_correlations
from regionrisk.operators.history import build_combined_history
from regionrisk.operators.returns import get_latest_returns, build_year_panel
from regionrisk.operators.scaling import Scaling, compute_scaling_drift
from regionrisk.operators.tier_analysis import (
    compute_gap_adjusted_levels,
    count_tier_transitions,
)
from regionrisk.operators.tiers import TierModel
from regionrisk.rules import HIGH, LOW, MEDIUM
from regionrisk.schema import MEASURES
from regionrisk.sources.inputs import create_local_dataframe
from tests.helpers import (
    make_wide_row,
    make_long_row,
    make_training_matrix,
    collect_sorted_rows,
    table,
)

# Thresholds on total thefts across all years: Low below 650, Medium below 1,950, otherwise High.
THEFT_ONLY_MODEL = TierModel(
    Scaling(("theft",), (0.0,), (1300.0,)), {0: (0.0,), 1: (1.0,), 2: (2.0,)}
)


def current(spark, thefts_by_district: dict[str, list], by_state: bool = False):
    """Build the latest returns from each district's yearly theft counts, starting in 2001. None marks a missing year."""
    records = [
        make_wide_row(
            name if by_state else "Goa", name, year, theft=theft, total_ipc=theft
        )
        for name, thefts in thefts_by_district.items()
        for year, theft in enumerate(thefts, 2001)
        if theft is not None
    ]
    return get_latest_returns(table(spark, "crimes_wide", records))


def panel(spark, **thefts_by_district: list):
    return build_year_panel(current(spark, thefts_by_district))


def test_pagination_sorts_by_code_point_and_restarts_per_state(spark):
    district_keys = [("Goa", name) for name in ("b", "A", "", "É", "C")] + [
        ("Kerala", "A")
    ]
    assert collect_sorted_rows(
        districts.paginate_districts(
            create_local_dataframe(
                spark, district_keys, "state string, district string"
            ),
            2,
        )
    ) == [
        ("Goa", 1, ["", "A"]),
        ("Goa", 2, ["C", "b"]),
        ("Goa", 3, ["É"]),
        ("Kerala", 1, ["A"]),
    ]


def test_only_name_rule_matches_inside_longer_words_are_false_positives(spark):
    names = [
        "CAWNPORE",
        "CAWNPORE",
        "Totalpur",
        "CAW CELL",
        "HOWRAH G.R.P.",
        "ZZ TOTAL",
        "PLAIN",
    ]
    returns_df = table(
        spark,
        "crimes_wide",
        [make_wide_row("GOA", name, theft=3, hurt=2) for name in names],
    )
    assert collect_sorted_rows(quality.find_name_rule_false_positives(returns_df)) == [
        ("Goa", "CAWNPORE", "C.A.W.", 2, 10),
        ("Goa", "Totalpur", None, 1, 5),
    ]


def test_unmatched_requests_are_classified_by_reason(spark):
    coverage_rows = [
        ("Goa", "FOUND", True, True),
        ("Goa", "UNRATED", True, False),
        ("Goa", "UNFILED", False, True),
    ]
    coverage_rows += [
        ("Assam", "ONCE", True, True),
        ("Assam", "TWICE", True, True),
        ("Bihar", "TWICE", True, True),
    ]
    coverage_rows += [("Assam", "HALF", True, False), ("Assam", "UNRATED", True, True)]
    coverage_df = create_local_dataframe(
        spark,
        coverage_rows,
        "state string, district string, has_features boolean, has_label boolean",
    )
    requested_names = [
        "found",
        "unrated",
        "unfiled",
        "once",
        "Once",
        "twice",
        "half",
        "nowhere",
    ]
    requests = [
        {"request_id": request_id, "state": "GOA", "district": name}
        for request_id, name in enumerate(requested_names)
    ]
    assert collect_sorted_rows(
        districts.find_unmatched_requests(
            table(spark, "profile_requests", requests * 2), coverage_df
        )
    ) == [
        ("Goa", "HALF", 1, "unknown_district", None),
        ("Goa", "NOWHERE", 1, "unknown_district", None),
        ("Goa", "ONCE", 2, "wrong_state", "Assam"),
        ("Goa", "TWICE", 1, "wrong_state", None),
        ("Goa", "UNFILED", 1, "no_features", None),
        ("Goa", "UNRATED", 1, "no_label", None),
    ]


def test_missing_years_are_imputed_with_mean_of_reported_years(spark):
    panel_df = panel(
        spark, FULL=[100] * 13, BRIEF=[200], PATCHY=[50, None, 150], QUIET=[10] * 12
    )
    assert collect_sorted_rows(
        compute_gap_adjusted_levels(panel_df, THEFT_ONLY_MODEL).drop("state")
    ) == [
        ("BRIEF", 1, LOW, HIGH),
        ("PATCHY", 2, LOW, MEDIUM),
        ("QUIET", 12, LOW, LOW),
    ]


def test_drift_is_measured_in_stored_standard_deviations(spark):
    matrix_df = make_training_matrix(
        spark, [(theft, 7, 0, 0, 0) for theft in (10, 20, 30)]
    )
    assert collect_sorted_rows(
        compute_scaling_drift(
            matrix_df, Scaling(("theft", "hurt"), (5.0, 7.0), (5.0, 0.0))
        )
    ) == [
        ("hurt", 7, 7, None, 0, 0, None),
        ("theft", 5, 20, 3, 5, 10, 2),
    ]


def test_spike_requires_twice_the_median_and_at_least_five_years(spark):
    panel_df = panel(
        spark,
        A=[10, 10, 20, 19, 10],
        BRIEF=[1, 1, 1, 90],
        ZERO=[0, 0, 0, 0, 9],
        EVEN=[1, 2, 3, 5, 6, 12],
    )
    assert collect_sorted_rows(trends.detect_spikes(panel_df).drop("state")) == [
        ("A", 2003, 20, 10, 2),
        ("EVEN", 2006, 12, 4, 3),
    ]


def test_forecast_extrapolates_linear_trend_and_clamps_at_zero(spark):
    panel_df = panel(
        spark,
        BENT=[1, 3, 2],
        DOWN=[30, 20, 10],
        FLAT=[5, 5, 5],
        UP=[10, None, 30, 40],
        TWO=[1, 2],
    )
    assert collect_sorted_rows(
        trends.forecast_linear_trend(panel_df).drop("state")
    ) == [
        pytest.approx(("BENT", 3, 0.5, 8, 0.25)),
        pytest.approx(("DOWN", 3, -10, 0, 1)),
        pytest.approx(("FLAT", 3, 0, 5, None)),
        pytest.approx(("UP", 3, 10, 140, 1)),
    ]


def test_persistent_hotspots_report_earliest_longest_streak(spark):
    panel_df = panel(
        spark, A=[9, 9, 1, 9, 9], B=[5, 5, 5, 1, 5], C=[1, 1, 9, 5, 1], D=[0] * 5
    )
    assert collect_sorted_rows(
        trends.persistent_hotspots(panel_df, count=2).drop("state")
    ) == [
        ("A", 4, 1, 2, 2001),
        ("B", 4, 2, 3, 2001),
        ("C", 2, 1, 2, 2003),
    ]


def test_tier_transitions_require_consecutive_years(spark):
    panel_df = panel(
        spark,
        A=[10, 100],
        B=[10, 10],
        C=[20, 20],
        D=[30, 30],
        E=[200, 100],
        GAP=[10, None, 200],
    )
    assert collect_sorted_rows(count_tier_transitions(panel_df, THEFT_ONLY_MODEL)) == [
        (2002, HIGH, MEDIUM, 1, 100),
        (2002, LOW, LOW, 3, 75),
        (2002, LOW, MEDIUM, 1, 25),
    ]


def test_spearman_correlation_uses_average_rank_for_ties(spark):
    matrix_df = make_training_matrix(
        spark, [(1, 0, 4, 0, 0), (2, 0, 4, 0, 0), (6, 3, 4, 0, 0)]
    )
    assert collect_sorted_rows(
        feature_correlations(matrix_df, ["theft", "hurt", "other_theft"])
    ) == [
        ("hurt", "other_theft", None, None),
        pytest.approx(("theft", "hurt", 9 / sqrt(14 * 6), 1.5 / sqrt(2 * 1.5))),
        ("theft", "other_theft", None, None),
    ]


def test_state_year_over_year_change_is_null_after_missing_year(spark):
    returns_df = current(
        spark, {"Goa": [100, 150, None, 50], "Kerala": [300]}, by_state=True
    )
    assert collect_sorted_rows(trends.compute_state_trends(returns_df)) == [
        ("Goa", 2001, 100, None, None, 100, 25),
        ("Goa", 2002, 150, 100, 50, 125, 100),
        ("Goa", 2004, 50, None, None, 100, 100),
        ("Kerala", 2001, 300, None, None, 300, 75),
    ]


def test_last_subtotal_per_sheet_is_reconciled_with_detail_rows(spark):
    def make_sheet_row(sheet_id: int, name: str, theft: int) -> dict:
        return make_wide_row(
            "Goa",
            name,
            sheet_id=sheet_id,
            **dict.fromkeys(MEASURES, 0) | {"theft": theft}
        )

    valid_rows = [
        make_sheet_row(1, "A", 1),
        make_sheet_row(1, "TOTAL", 99),
        make_sheet_row(1, "B", 2),
        make_sheet_row(1, "ZZ TOTAL", 3),
    ]
    returns_df = table(
        spark,
        "crimes_wide",
        [
            *valid_rows,
            valid_rows[0],
            make_sheet_row(2, "A", 4),
            make_sheet_row(2, "Total", 9),
            make_sheet_row(3, "A", 5),
        ],
    )
    assert collect_sorted_rows(quality.find_subtotal_mismatches(returns_df)) == [
        (2, "theft", 9, 4, 5)
    ]


def test_wide_and_long_layouts_are_compared_per_year(spark):
    crime_counts = [
        ("THEFT", 4, 2001),
        ("BURGLARY", 6, 2001),
        ("RIOTS", 9, 2001),
        ("THEFT", 7, 2002),
        ("THEFT", 1, 2004),
    ]
    entries_df = table(
        spark,
        "crimes_long",
        [
            make_long_row("GOA", "a", crime_type, n, year=year)
            for crime_type, n, year in crime_counts
        ]
        * 2,
    )
    assert collect_sorted_rows(
        quality.compare_layouts(panel(spark, A=[10, 10, 10]), entries_df).drop(
            "state", "district"
        )
    ) == [
        (2001, 10, 10, 0, "equal"),
        (2002, 10, 7, 3, "differs"),
        (2003, 10, None, None, "wide_only"),
        (2004, None, 1, None, "long_only"),
    ]


def test_combined_history_uses_one_source_per_year(spark):
    entries_df = table(
        spark,
        "crimes_long",
        [make_long_row("GOA", "a", "THEFT", 5, year=y) for y in (1999, 2001, 2002)] * 2,
    )
    uploads_df = create_local_dataframe(
        spark,
        [
            (file_id, "goa", "A.", year, "THEFT", 10 * file_id)
            for file_id, year in [(1, 2002), (1, 2003), (2, 2003), (2, 2003)]
        ],
        "file_id long, state string, district string, year int, crime_type string, crime_count long",
    )
    assert collect_sorted_rows(
        build_combined_history(panel(spark, A=[0]), entries_df, uploads_df),
        "year",
        "source",
        "theft",
    ) == [
        (2001, "wide", 0),
        (2002, "long", 5),
        (2003, "csv", 40),
    ]


def test_combined_history_handles_nulls_reused_ids_and_empty_sources(spark):
    returns_df = table(
        spark,
        "crimes_wide",
        [
            make_wide_row(None, "A"),
            make_wide_row("Goa", None),
            make_wide_row("Goa", "A", None),
        ],
    )
    entry = make_long_row(None, ".", "THEFT", -3)
    records = [
        entry,
        entry,
        entry | {"crime_count": 1},
        make_long_row("", "a", "THEFT", 7),
    ]
    entries_df = table(spark, "crimes_long", records)
    uploads_df = table(
        spark, "crimes_long", [entry, make_long_row(None, "B", "THEFT", None)]
    )
    source_dfs = [
        build_year_panel(get_latest_returns(returns_df)),
        entries_df,
        uploads_df.withColumnRenamed("entry_id", "file_id"),
    ]

    def collect_history(*empty_source_indices: int) -> list[tuple]:
        input_dfs = [
            df.limit(0) if i in empty_source_indices else df
            for i, df in enumerate(source_dfs)
        ]
        return collect_sorted_rows(
            build_combined_history(*input_dfs), "state", "district", "source", "theft"
        )

    assert collect_history() == [
        ("", "", "long", -2),
        ("", "A", "wide", 0),
        ("", "B", "csv", 0),
    ]
    assert collect_history(0) == [
        ("", "", "long", -2),
        ("", "A", "long", 7),
        ("", "B", "csv", 0),
    ]
    assert collect_history(1, 2) == [("", "A", "wide", 0)]
    assert collect_history(0, 1, 2) == []
