import csv

import pytest

from regionrisk.errors import InvalidInputError, MissingInputError
from regionrisk.jobs.prepare import prepare, refresh_matrix
from regionrisk.jobs.reporting import load_store
from regionrisk.jobs.returns import ReturnsStore, publish_crimes, validate_returns
from regionrisk.jobs.train import train
from regionrisk.operators.features import (
    merge_districts,
    reporting_matrix,
    training_matrix,
)
from regionrisk.plans.uploads import consolidate_crime_sources
from regionrisk.schema import FEATURES, KEYS, MEASURES, SOURCE_HEADERS
from regionrisk.sources.inputs import read_table
from regionrisk.sources.matrix_csv import read_matrix
from tests.awkward_tables import DISTRICTS
from tests.helpers import (
    make_wide_row,
    make_long_row,
    utc_datetime,
    collect_sorted_rows,
    stopped_before_publishing,
    table,
)


def test_long_rows_are_cleaned_and_pivoted(spark):
    rows = [
        make_long_row("GOA", "North", " theft ", 10),
        make_long_row("goa", "North", "THEFT", 5),
        make_long_row("GOA", "North", "BURGLARY", None),
        make_long_row("GOA", "South", "MURDER", 9),
        make_long_row("GOA", "zz Total", "THEFT", 15),
        make_long_row("GOA", None, "THEFT", 7),
        make_long_row("DELHI UT", "East", "AUTO THEFT", 3),
    ]
    assert collect_sorted_rows(training_matrix(table(spark, "crimes_long", rows))) == [
        ("Delhi", "East", 0, 0, 0, 3, 0),
        ("Goa", "North", 15, 0, 0, 0, 0),
    ]


def test_wide_and_long_formats_give_same_matrix(spark, tables):
    wide_df = read_table(spark, tables, "crimes_wide")
    long_df = wide_df.unpivot(list(KEYS), list(FEATURES), "crime_type", "crime_count")
    assert collect_sorted_rows(
        training_matrix(long_df.replace(SOURCE_HEADERS, subset="crime_type"))
    ) == collect_sorted_rows(training_matrix(wide_df))


def test_reporting_matrix_matches_merged_training_matrix(spark, tables):
    wide_df = read_table(spark, tables, "crimes_wide")
    assert collect_sorted_rows(reporting_matrix(wide_df)) == collect_sorted_rows(
        merge_districts(training_matrix(wide_df)).drop("merged_rows")
    )


def test_prepare_reads_csv_by_header_and_overwrites_output(spark, tmp_path):
    wide_path = tmp_path / "wide.csv"
    long_path = tmp_path / "long.csv"
    output_path = tmp_path / "matrix"
    wide_path.write_text(
        "BURGLARY,DISTRICT,STATE/UT,THEFT,HURT/GREVIOUS HURT,OTHER THEFT,AUTO THEFT,NO. OF POSTS\r\n"
        '1,"North, old",GOA,12.0,NA,,4,x\r\n2,"North, old",goa,1,1,1,1,x\r\n9,TOTAL,GOA,9,9,9,9,x\r\n'
    )
    long_path.write_text(
        "STATE/UT,DISTRICT,crime_type,crime_count\nA,X,THEFT,100\nA,X,AUTO THEFT,200\nB,X,BURGLARY,400\n"
    )

    assert prepare(spark, wide_path, output_path) == 1
    assert collect_sorted_rows(read_matrix(spark, output_path)) == [
        ("Goa", "North, old", 13, 1, 1, 5, 3)
    ]
    assert prepare(spark, long_path, output_path) == 2
    assert collect_sorted_rows(read_matrix(spark, output_path)) == [
        ("A", "X", 100, 0, 0, 200, 0),
        ("B", "X", 0, 0, 0, 0, 400),
    ]


def test_matrix_is_standard_csv_and_preserves_district_names(spark, tmp_path):
    names = sorted(name for name in DISTRICTS if name and "TOTAL" not in name.upper())
    table(
        spark, "crimes_wide", [make_wide_row(None, name) for name in names]
    ).write.parquet(str(tmp_path / "wide"))
    prepare(spark, tmp_path / "wide", tmp_path / "matrix")

    assert collect_sorted_rows(read_matrix(spark, tmp_path / "matrix"), *KEYS) == [
        ("", name) for name in names
    ]
    (csv_path,) = (tmp_path / "matrix").rglob("*.csv")
    with csv_path.open(newline="") as csv_file:
        header, *records = csv.reader(csv_file)
    assert header == [SOURCE_HEADERS[column] for column in (*KEYS, *FEATURES)]
    assert sorted(record[1] for record in records) == names


@pytest.mark.parametrize(
    ("name", "column"),
    [("crimes_wide", "hurt"), ("crimes_wide", "state"), ("crimes_long", "district")],
)
def test_prepare_reports_missing_column(spark, tmp_path, name, column):
    table(spark, name, []).drop(column).write.parquet(str(tmp_path / "counts"))
    with pytest.raises(InvalidInputError, match=rf"lacks the column\(s\) {column};"):
        prepare(spark, tmp_path / "counts", tmp_path / "matrix")


def test_prepare_reports_missing_input(spark, tmp_path):
    with pytest.raises(MissingInputError, match="absent.csv"):
        prepare(spark, tmp_path / "absent.csv", tmp_path / "matrix")


def test_batch_is_applied_exactly_once_across_interruptions_and_reruns(spark, tmp_path):
    first_df = table(
        spark,
        "crimes_wide",
        [make_wide_row("Goa", "A", theft=1), make_wide_row("Goa", "B", theft=2)],
    )
    second_df = table(
        spark,
        "crimes_wide",
        [make_wide_row("Goa", "B", theft=10), make_wide_row("Goa", "C", theft=20)],
    )
    refresh_matrix(first_df, "2012/a", tmp_path)
    with stopped_before_publishing():
        refresh_matrix(second_df, "2013/a", tmp_path)
    expected = [("A", 1, "kept"), ("B", 12, "updated"), ("C", 20, "added")]
    for batch_df, batch_id in [
        (second_df, "2013/a"),
        (second_df, "2013/a"),
        (first_df, "2012/a"),
    ]:
        assert (
            collect_sorted_rows(
                refresh_matrix(batch_df, batch_id, tmp_path),
                "district",
                "theft",
                "change",
            )
            == expected
        )


def test_returns_merge_is_order_independent_idempotent_and_atomic(spark, tmp_path):
    original_df = table(
        spark,
        "crimes_wide",
        [make_wide_row("GOA", "A", theft=1, hurt=1), make_wide_row("GOA", "B", None)],
    )
    amendment_df = table(
        spark,
        "crimes_wide",
        [make_wide_row("goa", "A", theft=2, received_at=utc_datetime(2007))],
    )
    store = ReturnsStore(spark, tmp_path)
    store.merge(original_df)
    with stopped_before_publishing():
        store.merge(amendment_df)
    assert collect_sorted_rows(store.current.read(), "theft", "hurt") == [(1, 1)]
    for batch_df in (amendment_df, original_df, amendment_df):
        store.merge(batch_df)
        assert collect_sorted_rows(store.current.read(), "theft", "hurt") == [(2, None)]
    assert collect_sorted_rows(store.undated.read(), "district") == [("B",)]


def test_validation_splits_returns_into_valid_and_quarantined(spark, tmp_path):
    counts = dict.fromkeys(MEASURES, 1) | {"theft": 3, "other_theft": 2, "total_ipc": 8}
    rows = [
        make_wide_row("Goa", "Sound", **counts),
        make_wide_row(" ", "Faulty", 201, **counts | {"theft": 4}),
    ]
    valid_df, quarantined_df = validate_returns(
        table(spark, "crimes_wide", rows * 2), tmp_path
    )
    assert collect_sorted_rows(valid_df, "district") == [("Sound",)]
    assert collect_sorted_rows(quarantined_df, "district", "broken_rules") == [
        ("Faulty", ["missing_state", "bad_year", "theft_mismatch", "total_too_small"])
    ]


def test_republishing_replaces_view(spark, tmp_path):
    for year in (2005, None):
        publish_crimes(
            table(spark, "crimes_wide", [make_wide_row("goa ", "A", year)] * 2),
            tmp_path,
        )
        assert (
            collect_sorted_rows(spark.sql("SELECT state, year FROM crimes"))
            == [("goa ", year)] * 2
        )


def test_prepare_refresh_train_and_load_end_to_end(spark, tables, tmp_path):
    returns_df = read_table(spark, tables, "crimes_wide")
    matrix_path = tmp_path / "matrix"
    tiers_path = tmp_path / "tiers"
    returns_df.filter("received_at < '2010-01-01'").write.parquet(
        str(tmp_path / "early")
    )
    for _ in range(2):
        prepare(spark, tmp_path / "early", matrix_path)
        refresh_matrix(
            returns_df.filter("received_at >= '2010-01-01'"), "later", matrix_path
        )
        assert collect_sorted_rows(
            read_matrix(spark, matrix_path)
        ) == collect_sorted_rows(training_matrix(returns_df))
    assert train(spark, matrix_path, tiers_path).scaling.features == FEATURES
    store = load_store(spark, tmp_path / "store", matrix_path, tiers_path, tiers_path)
    assert collect_sorted_rows(store.matrix) == collect_sorted_rows(
        reporting_matrix(returns_df)
    )


def test_consolidating_sources_writes_training_matrix(spark, data_root, tmp_path):
    history_df = consolidate_crime_sources(spark, str(data_root / "sf0.001"), tmp_path)
    assert collect_sorted_rows(read_matrix(spark, tmp_path)) == collect_sorted_rows(
        history_df.groupBy(*KEYS).sum(*FEATURES)
    )
    with pytest.raises(InvalidInputError, match="another job"):
        refresh_matrix(history_df, "stray", tmp_path)
