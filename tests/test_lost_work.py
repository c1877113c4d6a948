"""Fault tolerance tests: results stay correct when shuffle files and cached blocks are lost mid-run, as on executor loss."""

import threading
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from regionrisk.plans import (
    districts,
    districts_sql,
    streams,
    streams_sql,
    uploads,
    uploads_sql,
)
from tests.helpers import assert_tables_equal, connect_duckdb


@contextmanager
def losing_work(spark: SparkSession, every_seconds: float = 0.7) -> Iterator[None]:
    """Periodically drop all shuffle outputs and cached RDDs, staying below the stage retry limit so slow machines finish."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    stop_event = threading.Event()

    def inject_faults() -> None:
        for _ in range(int(spark.conf.get("spark.stage.maxConsecutiveAttempts")) // 3):
            if stop_event.wait(every_seconds):
                return
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in list(java_context.getPersistentRDDs().keySet()):
                spark_env.blockManager().master().removeRdd(rdd_id, False)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_faults)
        try:
            yield
        finally:
            stop_event.set()
    future.result()


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (districts.district_spelling_groups, districts_sql.DISTRICT_SPELLING_GROUPS),
        (districts.state_district_pages, districts_sql.STATE_DISTRICT_PAGES),
        (uploads.ingest_csv_counts, uploads_sql.INGEST_CSV_COUNTS),
        (streams.stream_band_alerts, streams_sql.STREAM_BAND_ALERTS),
    ],
    ids=["generated ids", "sampled ranges", "several writes", "stream state"],
)
def test_recomputation_after_executor_loss_gives_same_result(
    spark, tables, query, statement
):
    with losing_work(spark):
        result = query(spark, tables).toArrow()
    assert_tables_equal(result, connect_duckdb(tables).sql(statement).to_arrow_table())
