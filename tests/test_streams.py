import os
from datetime import date
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from regionrisk.jobs.train import read_labels, train
from regionrisk.operators.skew import lookup
from regionrisk.plans import streams_sql
from regionrisk.plans.districts_sql import PROFILES
from regionrisk.schema import FEATURES, KEYS
from regionrisk.sources.inputs import read_table
from regionrisk.sources.models import read_model
from regionrisk.sources.versions import VersionStore
from regionrisk.streaming.alerts import BandAlertStream
from regionrisk.streaming.backfill import MIN_BATCHES, backfill, estimate_batch_count
from regionrisk.streaming.matrix import HotspotStream, MatrixStream
from regionrisk.streaming.monthly import MonthlyCountStream
from regionrisk.streaming.requests import ProfileRequestStream
from regionrisk.streaming.state_risk import StateRiskStream
from tests.helpers import (
    make_long_row,
    assert_tables_equal,
    utc_datetime,
    with_read_counter,
    connect_duckdb,
    collect_sorted_rows,
    stopped_before_publishing,
    table,
)


def ingest_records(job, records: list[dict]):
    """Write records to the job's inbox, process all available input from its checkpoint, and return the result."""
    table(job.spark, "crimes_long", records).write.mode("append").parquet(
        job.path("inbox")
    )
    job.start(job.path("inbox"), available_now=True).awaitTermination()
    return job.result()


def state_risk_stream(spark, location, tables):
    return StateRiskStream(
        spark,
        location,
        read_model(spark, tables),
        read_table(spark, tables, "state_registry"),
    )


def request_stream(spark, location, tables):
    profiles_df = spark.createDataFrame(
        connect_duckdb(tables).sql(PROFILES).to_arrow_table()
    )
    return ProfileRequestStream(
        spark, location, profiles_df.select(*KEYS, "risk_level", *FEATURES)
    )


parametrize_streams = pytest.mark.parametrize(
    ("make_job", "last_table", "statement"),
    [
        (MatrixStream, "matrix", streams_sql.STREAM_FEATURE_MATRIX),
        (HotspotStream, "hotspots", streams_sql.STREAM_HOTSPOTS),
        (MonthlyCountStream, "untimed", streams_sql.STREAM_MONTHLY_STATE_COUNTS),
        (BandAlertStream, "standings", streams_sql.STREAM_BAND_ALERTS),
        (state_risk_stream, "state_levels", streams_sql.STREAM_STATE_RISK),
        (request_stream, "answers", streams_sql.STREAM_PROFILE_REQUESTS),
    ],
    ids=["matrix", "hotspots", "monthly", "alerts", "state risk", "requests"],
)


def make_job_and_feed(spark, tables, location, make_job) -> tuple:
    job_factory = partial(
        make_job, spark, location, *([] if isinstance(make_job, type) else [tables])
    )
    history_df = read_table(
        spark,
        tables,
        "profile_requests" if make_job is request_stream else "crimes_long",
    )
    return (
        job_factory,
        history_df,
        "requested_at" if make_job is request_stream else "received_at",
    )


@parametrize_streams
@pytest.mark.parametrize("batches", [2, 7])
def test_results_are_independent_of_batch_boundaries(
    spark, data_root, tmp_path, make_job, last_table, statement, batches
):
    tables = str(data_root / "sf0.001")
    job_factory, history_df, arrival_col = make_job_and_feed(
        spark, tables, tmp_path, make_job
    )
    expected = connect_duckdb(tables).sql(statement).to_arrow_table()
    assert_tables_equal(
        backfill(job_factory(), history_df, arrival_col, batches)
        .select(*expected.column_names)
        .toArrow(),
        expected,
    )
    assert len(VersionStore(spark, tmp_path / last_table).finished()) == batches


@parametrize_streams
def test_restarts_preserve_exactly_once_results(
    spark, data_root, tmp_path, make_job, last_table, statement
):
    tables = str(data_root / "sf0.001")
    job_factory, history_df, arrival_col = make_job_and_feed(
        spark, tables, tmp_path, make_job
    )

    with stopped_before_publishing(last_table):
        backfill(job_factory(), history_df, arrival_col)

    job = job_factory()
    original_write_batch = job.write_batch

    def fail_before_checkpoint_commit(batch_df, tag):
        was_read = original_write_batch(batch_df, tag)
        if tag == "batch-1":
            raise InterruptedError("stopped by the test")
        return was_read

    job.write_batch = fail_before_checkpoint_commit
    with pytest.raises(Exception, match="stopped by the test"):
        backfill(job, history_df, arrival_col)

    expected = connect_duckdb(tables).sql(statement).to_arrow_table()
    assert expected.num_rows > 0
    assert_tables_equal(
        backfill(job_factory(), history_df, arrival_col)
        .select(*expected.column_names)
        .toArrow(),
        expected,
    )


def test_batch_writes_only_changed_districts(spark, tmp_path):
    job = MatrixStream(spark, tmp_path)
    ingest_records(job, [make_long_row("Goa", name, "THEFT", 1) for name in "AB"])
    assert collect_sorted_rows(
        ingest_records(job, [make_long_row("GOA", "B", "theft", 5)]),
        "district",
        "theft",
    ) == [("A", 1), ("B", 6)]
    assert collect_sorted_rows(
        spark.read.parquet(job.matrix.versions.current().path), "district"
    ) == [("B",)]


def test_ingests_late_file_with_old_modification_time(spark, tmp_path):
    job = MatrixStream(spark, tmp_path)
    ingest_records(job, [make_long_row("Goa", "A", "THEFT", 1)])
    ingest_records(job, [make_long_row("Goa", "A", "THEFT", 10)])
    delayed_path = tmp_path / "inbox" / "delayed.parquet"
    query = job.start(tmp_path / "inbox")
    try:
        query.processAllAvailable()
        pq.write_table(
            table(
                spark, "crimes_long", [make_long_row("Goa", "A", "THEFT", 100)]
            ).toArrow(),
            tmp_path / "old",
        )
        os.utime(tmp_path / "old", (utc_datetime(2001).timestamp(),) * 2)
        (tmp_path / "old").rename(delayed_path)
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(job.result(), "theft") == [(111,)]


def test_correction_promotes_unchanged_district_to_hotspots(spark, tmp_path):
    job = HotspotStream(spark, tmp_path)
    initial_df = ingest_records(
        job,
        [make_long_row("Goa", f"D{total}", "THEFT", total) for total in range(1, 17)],
    )
    corrected_df = ingest_records(job, [make_long_row("Goa", "d16", "THEFT", -16)])
    assert collect_sorted_rows(initial_df, "total") == [
        (total,) for total in range(2, 17)
    ]
    assert collect_sorted_rows(corrected_df, "total") == [
        (total,) for total in range(1, 16)
    ]


def test_monthly_counts_include_late_entries_and_deduplicate_in_non_utc_session(
    spark, tmp_path, set_conf
):
    set_conf({"spark.sql.session.timeZone": "Asia/Kolkata"})
    job = MonthlyCountStream(spark, tmp_path)
    reported_at = utc_datetime(2005, 1, 31, 23)
    on_time_entry = make_long_row(
        "Goa",
        "A",
        None,
        1,
        reported_at=reported_at,
        received_at=utc_datetime(2005, 2, 7, 23),
    )
    late_entry = make_long_row(
        "GOA",
        "A",
        "RIOTS",
        10,
        reported_at=reported_at,
        received_at=utc_datetime(2005, 2, 8, 0),
    )
    null_time_entry = make_long_row("Goa", "B", "THEFT", 100, reported_at=None)
    ingest_records(job, [on_time_entry, on_time_entry, null_time_entry])
    ingest_records(
        job,
        [
            make_long_row(
                "Goa",
                "A",
                "THEFT",
                None,
                reported_at=utc_datetime(2013),
                received_at=utc_datetime(2013),
            )
        ],
    )
    assert collect_sorted_rows(
        ingest_records(job, [late_entry, on_time_entry, null_time_entry])
    ) == [
        ("Goa", date(2005, 1, 1), 2, 11, 1),
        ("Goa", date(2013, 1, 1), 1, 0, 0),
    ]
    assert collect_sorted_rows(job.untimed.read()) == collect_sorted_rows(
        table(spark, "crimes_long", [null_time_entry])
    )


def test_quarantine_scans_only_entries_with_null_event_time(spark, tmp_path):
    job = MonthlyCountStream(spark, tmp_path)
    scanned_row_counts = []
    original_append = job.untimed.append

    def count_and_append(df, tag):
        df.collect()
        scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
        scanned_row_counts.append(scan.metrics().apply("numOutputRows").value())
        return original_append(df, tag)

    job.untimed.append = count_and_append
    ingest_records(
        job,
        [
            make_long_row("Goa", "A", "THEFT", 1, reported_at=time)
            for time in [None, *[utc_datetime(2005)] * 20]
        ],
    )
    assert scanned_row_counts == [1]


def test_monthly_counts_handle_empty_batches_nulls_and_reused_ids(spark, tmp_path):
    job = MonthlyCountStream(spark, tmp_path)
    null_time_entry = make_long_row("Goa", "A", "THEFT", 5, reported_at=None)
    null_state_entry = make_long_row(None, "A", None, None)
    assert (
        collect_sorted_rows(
            ingest_records(job, [make_long_row("Goa", None, "THEFT", 1)])
        )
        == []
    )
    assert (
        collect_sorted_rows(ingest_records(job, [null_time_entry, null_time_entry]))
        == []
    )
    assert collect_sorted_rows(
        ingest_records(
            job,
            [null_time_entry | {"reported_at": utc_datetime(2005)}, null_state_entry],
        )
    ) == [("", date(2005, 1, 1), 1, 0, 0)]
    assert_tables_equal(
        job.untimed.read().toArrow(),
        table(spark, "crimes_long", [null_time_entry]).toArrow(),
    )


def test_alerts_are_not_duplicated_or_retracted(spark, tmp_path):
    job = BandAlertStream(spark, tmp_path)
    entries = [
        make_long_row("Goa", "A", "THEFT", count)
        for count in (8000, 1, -5000, None, 6000, 6000)
    ]
    multi_band_entry = make_long_row("Goa", "B", "THEFT", 20_000)
    ingest_records(job, entries[:3])
    assert collect_sorted_rows(
        ingest_records(job, [*entries, multi_band_entry]),
        "district",
        "band",
        "entry_id",
        "running_total",
    ) == [
        ("A", 2, entries[1]["entry_id"], 8001),
        ("A", 3, entries[5]["entry_id"], 15_001),
        ("B", 2, multi_band_entry["entry_id"], 20_000),
        ("B", 3, multi_band_entry["entry_id"], 20_000),
    ]


@pytest.mark.parametrize("table_name", ["tallies", "district_levels"])
def test_state_aggregates_handle_spelling_changes_across_restart(
    spark, tables, tmp_path, table_name
):
    job = state_risk_stream(spark, tmp_path, tables)
    first_batch = [
        make_long_row("Goa", "north", "THEFT", 1),
        make_long_row("Goa", "South", "THEFT", 100_000),
    ]
    second_batch = [
        make_long_row("Goa", "NORTH", "THEFT", 100_000),
        make_long_row("Goa", "South", "THEFT", -99_990),
    ]
    assert collect_sorted_rows(
        ingest_records(job, first_batch), "districts", "total_crimes", "mean_score"
    ) == [(2, 100_001, 2.0)]
    with stopped_before_publishing(table_name):
        ingest_records(job, second_batch)
    assert collect_sorted_rows(
        ingest_records(job, []), "districts", "total_crimes", "mean_score"
    ) == [(2, 100_011, 1.0)]


def test_backfill_preserves_session_conf_and_leaves_no_active_streams(spark, tmp_path):
    original_conf = spark.conf.getAll
    history_df = table(spark, "crimes_long", [make_long_row("Goa", "A", "THEFT", 1)])
    backfill(MatrixStream(spark, tmp_path), history_df, "received_at")
    assert spark.conf.getAll == original_conf and not spark.streams.active


def test_batch_count_scales_with_input_size(spark, tables):
    history_df = read_table(spark, tables, "crimes_long")
    size_bytes = Path(tables, "crimes_long.parquet").stat().st_size
    assert (
        estimate_batch_count(history_df),
        estimate_batch_count(history_df, size_bytes // 10 + 1),
    ) == (MIN_BATCHES, 10)


@pytest.mark.parametrize(
    ("make_job", "table_name", "total"),
    [
        (HotspotStream, "totals", 9001),
        (BandAlertStream, "standings", 9001),
        (state_risk_stream, "district_levels", 9100),
    ],
)
def test_single_district_batch_reads_only_one_bucket(
    spark, tables, tmp_path, make_job, table_name, total
):
    job = make_job_and_feed(spark, tables, tmp_path, make_job)[0]()
    ingest_records(job, [make_long_row("Goa", f"D{i}", "THEFT", 1) for i in range(100)])
    bucketed_table = getattr(job, table_name)
    bucket = (
        bucketed_table.read_buckets(range(bucketed_table.buckets))
        .filter("district = 'D7'")
        .first()
        .bucket
    )
    other_bucket_files = [
        path
        for path in (tmp_path / table_name).rglob("*.parquet")
        if path.parent.name != f"bucket={bucket}"
    ]
    # Corrupt the other buckets so that reading any of them fails the batch.
    for path in other_bucket_files:
        path.write_text("not Parquet")
    result_df = ingest_records(job, [make_long_row("Goa", "D7", "THEFT", 9000)])
    assert other_bucket_files and any(
        total in row for row in collect_sorted_rows(result_df)
    )


def test_dedup_state_stores_only_ids_and_retry_is_idempotent(spark, tmp_path):
    job = BandAlertStream(spark, tmp_path)
    entry = make_long_row("Goa", "A", "THEFT", 9000)
    with stopped_before_publishing("seen"):
        ingest_records(job, [entry, entry])
    assert collect_sorted_rows(
        ingest_records(job, [entry]), "band", "running_total"
    ) == [(2, 9000)]
    assert collect_sorted_rows(job.seen.read()) == [(entry["entry_id"],)]


def test_batch_is_computed_once_with_or_without_duplicates(spark, tmp_path):
    job = BandAlertStream(spark, tmp_path)
    entries = [make_long_row("Goa", "A", "THEFT", 10**power) for power in range(5)]
    for batch_id, indices in enumerate([(1,), (2,), (0, 3), (1, 4)]):
        batch_df = job.transform(
            table(spark, "crimes_long", [entries[i] for i in indices])
        )
        rows_read = spark.sparkContext.accumulator(0)
        job.write_batch(with_read_counter(batch_df, rows_read), f"batch-{batch_id}")
        assert rows_read.value == len(indices)
    assert collect_sorted_rows(job.standings.read(), "total", "band") == [(11_111, 2)]


def test_alerts_aggregate_and_join_entries_once(spark, tmp_path, monkeypatch):
    job = BandAlertStream(spark, tmp_path)
    ingest_records(job, [make_long_row("Goa", "A", "THEFT", 5000)])
    rows_read = spark.sparkContext.accumulator(0)
    rows_joined = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(
        "regionrisk.streaming.alerts.lookup",
        lambda *args: with_read_counter(lookup(*args), rows_joined),
    )
    entries_df = job.transform(
        table(spark, "crimes_long", [make_long_row("Goa", "A", "THEFT", 5000)])
    )
    job.write_new(with_read_counter(entries_df, rows_read), "later")
    assert (rows_read.value, rows_joined.value) == (2, 1)
    assert collect_sorted_rows(job.result(), "band", "running_total") == [(2, 10_000)]


def test_alerts_handle_empty_batches_nulls_and_reused_ids(spark, tmp_path):
    job = BandAlertStream(spark, tmp_path)
    null_state_entry = make_long_row(None, "A", "THEFT", 9000)
    null_id_entry = make_long_row("Goa", "B", "THEFT", 5000, entry_id=None)
    incomplete_entries = [
        make_long_row("Goa", "C", "THEFT", None),
        make_long_row("Goa", None, "THEFT", 9000),
    ]
    ingest_records(job, [])
    ingest_records(
        job, [null_state_entry, null_state_entry, null_id_entry, *incomplete_entries]
    )
    ingest_records(job, [make_long_row("Goa", "Total", "THEFT", 9000)])
    ingest_records(job, [null_id_entry])
    alerts_df = ingest_records(job, [null_state_entry | {"crime_count": 20_000}])
    assert collect_sorted_rows(alerts_df, *KEYS, "band", "running_total") == [
        ("", "A", 2, 9000),
        ("Goa", "B", 2, 10_000),
    ]
    assert collect_sorted_rows(job.standings.read()) == [
        ("", "A", 9000, 2),
        ("Goa", "B", 10_000, 2),
        ("Goa", "C", 0, 1),
    ]


def test_training_reads_streaming_feature_matrix(spark, tmp_path):
    job = MatrixStream(spark, tmp_path / "live")
    ingest_records(job, [make_long_row("Goa", name, "THEFT", 1) for name in "ABC"])
    ingest_records(
        job,
        [
            make_long_row("Goa", "B", "THEFT", 10),
            make_long_row("Goa", "C", "THEFT", 100),
        ],
    )
    train(spark, tmp_path / "live", tmp_path / "tiers")
    assert collect_sorted_rows(
        read_labels(spark, tmp_path / "tiers"), "theft", "cluster_id"
    ) == [(1, 2), (11, 1), (101, 0)]
