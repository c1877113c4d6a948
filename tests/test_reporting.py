import json
from pathlib import Path

import pytest

from regionrisk.jobs.exports import export_state_report
from regionrisk.jobs.reporting import load_store, write_store
from regionrisk.operators import crime_reports, districts
from regionrisk.operators.labels import merge_labelled
from regionrisk.operators.states import state_risk
from regionrisk.plans.districts import (
    district_intensity,
    district_profiles,
    state_district_hierarchy,
)
from regionrisk.plans.labels import load_district_risks
from regionrisk.plans.reports import murder_vs_theft, women_safety, yearly_top_states
from regionrisk.rules import HIGH, LOW, MEDIUM
from regionrisk.schema import FEATURES, SOURCE_HEADERS
from regionrisk.sources.inputs import create_local_dataframe, read_registry, read_table
from regionrisk.sources.tables import SnapshotTable
from tests.helpers import (
    make_wide_row,
    read_json_documents,
    make_training_matrix,
    collect_sorted_rows,
    table,
)

HEADERS = [SOURCE_HEADERS[feature] for feature in FEATURES]


def build_state_risk_report(spark, levels_by_state: dict[str, list]):
    rows = [
        (state, str(index), level)
        for state, levels in levels_by_state.items()
        for index, level in enumerate(levels)
    ]
    labels_df = create_local_dataframe(
        spark, rows, "state string, district string, risk_level string"
    )
    return state_risk(
        labels_df,
        make_training_matrix(spark, [(1, 2, 3, 4, 5)], "Andhra Pradesh"),
        read_registry(spark),
    )


def read_json_records(directory: Path) -> list[dict]:
    return [
        json.loads(line)
        for path in directory.rglob("part-*.json")
        for line in path.read_text().splitlines()
    ]


def test_state_risk_applies_thresholds_overrides_and_registry(spark):
    levels_by_state = {
        "Kerala": [MEDIUM] + [LOW] * 19,
        "Punjab": [MEDIUM] + [LOW] * 20,
        "Assam": [MEDIUM, LOW],
        "Goa": [MEDIUM, "unheard of"],
        "Bihar": [LOW] * 3,
        "Daman & Diu": [HIGH],
        "Andhra Pradesh": [HIGH] + [LOW] * 4,
    }
    assert collect_sorted_rows(
        build_state_risk_report(spark, levels_by_state),
        "state",
        "risk_level",
        "total_crimes",
        "inherited_from",
    ) == [
        ("Andhra Pradesh", MEDIUM, 15, None),
        ("Assam", HIGH, 0, None),
        ("Bihar", HIGH, 0, None),
        ("Goa", LOW, 0, None),
        ("Kerala", MEDIUM, 0, None),
        ("Punjab", LOW, 0, None),
        ("Telangana", MEDIUM, 15, "Andhra Pradesh"),
    ]


def test_new_state_with_own_labels_does_not_inherit(spark):
    report_df = build_state_risk_report(
        spark, {"Andhra Pradesh": [HIGH], "Telangana": [LOW]}
    )
    assert collect_sorted_rows(report_df, "risk_level", "inherited_from") == [
        (HIGH, None),
        (LOW, None),
    ]


def test_state_report_export_is_keyed_by_state_with_nested_features(spark, tmp_path):
    export_state_report(
        build_state_risk_report(spark, {"Andhra Pradesh": [HIGH], "Goa": [LOW]}),
        tmp_path,
    )
    (document,) = read_json_documents(spark, tmp_path)
    assert document["Telangana"]["features"] == dict(zip(HEADERS, range(1, 6)))
    assert document["Goa"] == {
        "mean_score": 1.0,
        "forced": False,
        "risk_level": LOW,
        "risk_score": 1,
        "total_crimes": 0,
        "inherited_from": None,
        "features": {},
    }


def test_report_is_empty_without_labels(spark, tmp_path):
    export_state_report(build_state_risk_report(spark, {}), tmp_path)
    assert read_json_documents(spark, tmp_path) == [{}]


def test_merging_spelling_variants_sums_counts_and_keeps_last_label(spark):
    rows = [
        ("Goa", "A RLY.", 100, HIGH),
        ("Goa", "B G.R.P.", 1, LOW),
        ("Goa", "North", 2, LOW),
    ]
    labelled_df = create_local_dataframe(
        spark, rows, "state string, district string, theft bigint, risk_level string"
    )
    assert collect_sorted_rows(merge_labelled(labelled_df, ("theft",))) == [
        ("Goa", "G.R.P. (RAILWAY)", LOW, 101),
        ("Goa", "NORTH", LOW, 2),
    ]


def test_band_lower_bounds_are_exclusive(spark):
    rows = [("Goa", str(total), total) for total in (8000, 8001, 15000, 15001)]
    hotspots_df = districts.hotspots(
        create_local_dataframe(
            spark, rows, "state string, district string, total bigint"
        )
    )
    assert collect_sorted_rows(hotspots_df, "total", "band") == [
        (8000, 1),
        (8001, 2),
        (15000, 2),
        (15001, 3),
    ]


def test_top_three_states_include_ties(spark):
    rows = [
        make_wide_row(state, "D", total_ipc=total)
        for state, total in zip("ABCDE", (100, 100, 90, 80, 70))
    ]
    top_states_df = crime_reports.yearly_top_states(table(spark, "crimes_wide", rows))
    assert collect_sorted_rows(top_states_df, "state", "place") == [
        ("A", 1),
        ("B", 1),
        ("C", 2),
        ("D", 3),
    ]


@pytest.mark.parametrize("sign", [1, -1])
def test_yearly_average_rounds_half_away_from_zero(spark, sign):
    rows = [
        make_wide_row("Goa", "D", total_ipc=sign * total) for total in [2] + [1] * 39
    ]
    assert collect_sorted_rows(
        crime_reports.yearly_average(table(spark, "crimes_wide", rows))
    ) == [(2005, sign * 1.03)]


@pytest.mark.parametrize(
    ("query", "column"),
    [
        (yearly_top_states, "year"),
        (murder_vs_theft, "murders"),
        (women_safety, "total"),
    ],
)
def test_reports_are_sorted_descending_with_nulls_last(spark, tables, query, column):
    values = [row[column] for row in query(spark, tables).collect()]
    assert values == sorted(values, key=lambda value: (value is None, -(value or 0)))


def test_exports_match_query_results(spark, tables, tmp_path):
    hierarchy_df = state_district_hierarchy(spark, tables, tmp_path / "hierarchy")
    exported_hierarchy = [
        entry
        for document in read_json_documents(spark, tmp_path / "hierarchy")
        for entry in document.items()
    ]
    assert sorted(exported_hierarchy) == collect_sorted_rows(
        hierarchy_df, "state", "districts"
    )

    intensity_df = district_intensity(spark, tables, tmp_path / "intensity")
    assert read_json_records(tmp_path / "intensity") == [
        row.asDict() for row in intensity_df.collect()
    ]

    profiles_df = district_profiles(spark, tables, tmp_path / "profiles")
    exported_features = {
        record["request_id"]: record["features"]
        for record in read_json_records(tmp_path / "profiles")
    }
    assert exported_features == {
        request_id: dict(zip(HEADERS, values))
        for request_id, *values in collect_sorted_rows(
            profiles_df, "request_id", *FEATURES
        )
    }


def test_risk_keys_without_separator_are_quarantined(spark, tables, tmp_path):
    load_district_risks(spark, tables, tmp_path)
    expected = [
        row
        for row in collect_sorted_rows(read_table(spark, tables, "published_risks"))
        if "|" not in row[1]
    ]
    assert (
        expected
        and collect_sorted_rows(SnapshotTable(spark, tmp_path).read()) == expected
    )


def test_profile_lookup_normalises_names(spark, tmp_path):
    risks_df = table(
        spark,
        "published_risks",
        [{"entry_no": 1, "risk_key": "GOA|d00000", "risk_level": HIGH}],
    )
    store = write_store(
        make_training_matrix(spark, [(1, 2, 3, 4, 5), (0,) * 5]), risks_df, tmp_path
    )
    features = dict(zip(HEADERS, (1.0, 2.0, 3.0, 4.0, 5.0)))
    expected = {
        "state": "Goa",
        "district": "D00000",
        "risk_level": HIGH,
        "features": features,
    }
    assert store.profile(" goa", "d.00000 ") == expected
    assert store.profile("Goa", "D00001") is None
    assert store.profile(None, None) is None


def test_missing_artifact_loads_as_empty_table(spark, tmp_path):
    (tmp_path / "matrix.csv").write_text(
        "STATE/UT,DISTRICT,THEFT,RIOT RATE\r\nGoa,a-b,1.0,0.5\r\nGoa,A B,2,\r\n"
    )
    missing_path = str(tmp_path / "absent")
    store = load_store(
        spark,
        tmp_path / "store",
        str(tmp_path / "matrix.csv"),
        missing_path,
        missing_path,
        missing_path,
    )
    assert collect_sorted_rows(store.matrix) == [("Goa", "A B", 3, 0.5)]
    assert store.features == ("theft", "riot_rate")
    assert (
        store.model is None
        and store.labels.isEmpty()
        and spark.table("crimes").isEmpty()
    )
    assert load_store(spark, tmp_path / "store", missing_path).matrix.isEmpty()
