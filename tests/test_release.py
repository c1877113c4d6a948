import shutil
from pathlib import Path

import pytest

from regionrisk.errors import InvalidInputError, MissingInputError, TooFewDistrictsError
from regionrisk.jobs.release import (
    FOLLOWER,
    LEAD,
    RETURNS_FOLDER,
    level_changes,
    republish,
    start,
)
from regionrisk.plans.common_sql import TOTAL
from regionrisk.plans.preparation_sql import PREPARE_FEATURES_WIDE
from regionrisk.plans.service import (
    refresh_retrain_republish,
    startup_build_and_publish,
)
from regionrisk.rules import HIGH, LOW, MEDIUM
from regionrisk.sources.models import MODEL_FILE
from regionrisk.sources.risk_file import RISK_FOLDER
from regionrisk.sources.versions import VersionStore
from tests.helpers import (
    make_wide_row,
    connect_duckdb,
    collect_sorted_rows,
    stopped_before_publishing,
    table,
)

SUMMARY = [("Goa", 3, 1110, 1, 1, 1)]


@pytest.fixture
def lead(spark, tmp_path):
    def start_lead(thefts=(10, 100, 1000)):
        source_path = str(tmp_path / f"returns-{len(thefts)}")
        returns_df = table(
            spark,
            "crimes_wide",
            [make_wide_row("GOA", f"d-{theft}", theft=theft) for theft in thefts],
        )
        returns_df.write.mode("ignore").parquet(source_path)
        return start(spark, LEAD, tmp_path / "shared", source_path, tmp_path / "builds")

    return start_lead


def start_follower(spark, tmp_path):
    return start(spark, FOLLOWER, tmp_path / "shared", wait_seconds=0)


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*")}


def test_restart_writes_no_files(spark, tmp_path, lead):
    first_release = lead()
    mtimes_before = get_file_mtimes(tmp_path)
    assert lead() == first_release == start_follower(spark, tmp_path)
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_follower_reads_only_from_shared_folder(spark, tmp_path, lead):
    lead()
    release = start_follower(spark, tmp_path)
    assert collect_sorted_rows(release.summary()) == SUMMARY
    assert (
        release.load(tmp_path / "store").profile("goa", "D 1000")["risk_level"] == HIGH
    )
    assert spark.table("crimes").count() == 3
    assert all(
        "/shared/" in path
        for path in release.summary().inputFiles() + spark.table("crimes").inputFiles()
    )


@pytest.mark.parametrize(("damaged", "builds"), [("builds", 2), ("shared", 1)])
def test_missing_model_is_replaced(spark, tmp_path, lead, damaged, builds):
    first_release = lead()
    (Path(VersionStore(spark, tmp_path / damaged).current().path) / MODEL_FILE).unlink()
    second_release = lead()
    assert (
        second_release != first_release
        and collect_sorted_rows(second_release.summary()) == SUMMARY
    )
    assert len(VersionStore(spark, tmp_path / "builds").finished()) == builds


@pytest.mark.parametrize("step", ["builds", "shared"])
def test_interrupted_run_publishes_nothing_and_restart_recovers(
    spark, tmp_path, lead, step
):
    with stopped_before_publishing(step):
        lead()
    with pytest.raises(MissingInputError, match="no release"):
        start_follower(spark, tmp_path)
    assert collect_sorted_rows(lead().summary()) == SUMMARY
    assert len(VersionStore(spark, tmp_path / "builds").finished()) == 1


def test_training_failure_aborts_before_publishing(tmp_path, lead):
    with pytest.raises(TooFewDistrictsError):
        lead(thefts=(1, 2))
    assert not (tmp_path / "shared").exists()


def test_unknown_role_raises(spark, tmp_path):
    with pytest.raises(InvalidInputError, match="role"):
        start(spark, "observer", tmp_path)


def test_release_covers_full_matrix(spark, tables):
    summary_df = startup_build_and_publish(spark, tables)
    expected = connect_duckdb(tables).sql(
        f"SELECT state, count(*), sum({TOTAL}) FROM ({PREPARE_FEATURES_WIDE}) GROUP BY state"
    )
    assert collect_sorted_rows(
        summary_df, "state", "districts", "feature_total"
    ) == sorted(expected.fetchall())
    assert summary_df.filter("high + medium + low <> districts").isEmpty()
    assert all(summary_df.groupBy().sum("high", "medium", "low").first())


@pytest.mark.parametrize("artifact", [RETURNS_FOLDER, RISK_FOLDER])
def test_incomplete_release_is_republished_without_retraining(
    spark, tmp_path, lead, artifact
):
    shutil.rmtree(Path(lead().folder) / artifact)
    with pytest.raises(MissingInputError, match="no release"):
        start_follower(spark, tmp_path)
    assert lead().returns().count() == 3
    assert len(VersionStore(spark, tmp_path / "builds").finished()) == 1


@pytest.mark.parametrize(
    ("header", "before_count", "count_header"),
    [
        (
            "HURT/GREVIOUS HURT,OTHER THEFT,AUTO THEFT,BURGLARY,THEFT",
            "0,0,0,0",
            "THEFT",
        ),
        ("crime_type,crime_count", "THEFT", "crime_count"),
    ],
    ids=["five features", "long"],
)
def test_follower_exposes_all_source_columns(
    spark, tmp_path, header, before_count, count_header
):
    lines = [f"Goa,D{theft},7,{before_count},{theft}" for theft in (10, 100, 1000)]
    (tmp_path / "counts.csv").write_text(
        "\n".join([f"STATE/UT,DISTRICT,NO. OF POSTS,{header}", *lines])
    )
    start(
        spark, LEAD, tmp_path / "shared", tmp_path / "counts.csv", tmp_path / "builds"
    )
    start_follower(spark, tmp_path).load(tmp_path / "store")
    assert spark.table("crimes").count() == 3
    start_follower(spark, tmp_path).load(tmp_path / "store", source_headers=True)
    totals_df = spark.sql(
        f"SELECT `STATE/UT`, `NO. OF POSTS`, sum({count_header}) FROM crimes GROUP BY ALL"
    )
    assert collect_sorted_rows(totals_df) == [("Goa", "7", 1110)]


def test_republish_is_atomic_and_idempotent(spark, tmp_path, lead):
    first_release = lead()
    shared_path = tmp_path / "shared"
    batch_df = table(
        spark,
        "crimes_wide",
        [
            make_wide_row("Goa", "d-10", theft=9000),
            make_wide_row("Goa", "new", theft=90),
        ],
    )
    tied_counts_df = table(
        spark, "crimes_wide", [make_wide_row("Goa", "d-10", theft=90)]
    )
    with pytest.raises(TooFewDistrictsError):
        republish(shared_path, tied_counts_df, "levelling")
    with stopped_before_publishing("shared"):
        republish(shared_path, batch_df, "2013")
    assert start_follower(spark, tmp_path) == first_release

    old_release, new_release = republish(shared_path, batch_df, "2013")
    assert collect_sorted_rows(
        level_changes(old_release, new_release),
        "district",
        "theft",
        "old_level",
        "risk_level",
    ) == [
        ("d-10", 9010, LOW, HIGH),
        ("d-100", 100, MEDIUM, LOW),
        ("d-1000", 1000, HIGH, MEDIUM),
        ("new", 90, None, LOW),
    ]
    assert (
        new_release.returns().count() == 5
        and collect_sorted_rows(first_release.summary()) == SUMMARY
    )
    mtimes_before = get_file_mtimes(tmp_path)
    assert republish(shared_path, batch_df, "2013") == (first_release, new_release)
    assert lead() == new_release == start_follower(spark, tmp_path)
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_second_release_matrix_includes_all_returns(spark, tables):
    changes_df = refresh_retrain_republish(spark, tables)
    expected = connect_duckdb(tables).sql(PREPARE_FEATURES_WIDE).fetchall()
    assert collect_sorted_rows(changes_df.drop("old_level", "risk_level")) == sorted(
        expected
    )
    assert set(collect_sorted_rows(changes_df, "old_level")) == {
        (None,),
        *collect_sorted_rows(changes_df, "risk_level"),
    }
