"""Service startup and release update workflows."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regionrisk.jobs.release import FOLLOWER, LEAD, level_changes, republish, start
from regionrisk.plans.preparation import INCREMENTAL_LOAD_START
from regionrisk.sources import files
from regionrisk.sources.inputs import read_table, table_location
from regionrisk.sources.scratch import new_scratch_path


def startup_build_and_publish(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Start a leader and then a follower, and return the follower's per-state release summary."""
    output = output or new_scratch_path(spark, "service")
    shared_dir = files.join(output, "shared")
    start(
        spark,
        LEAD,
        shared_dir,
        source=table_location(tables, "crimes_wide"),
        builds=files.join(output, "builds"),
    )
    return start(spark, FOLLOWER, shared_dir).summary()


def refresh_retrain_republish(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    incremental_start: datetime = INCREMENTAL_LOAD_START,
) -> DataFrame:
    """Publish returns received before `incremental_start`, republish with the rest added, and compare the releases."""
    output = output or new_scratch_path(spark, "releases")
    shared_dir = files.join(output, "shared")
    returns_df = read_table(spark, tables, "crimes_wide")
    is_new = F.col("received_at") >= incremental_start
    start(
        spark,
        LEAD,
        shared_dir,
        source=returns_df.filter(~is_new),
        builds=files.join(output, "builds"),
    )
    return level_changes(
        *republish(shared_dir, returns_df.filter(is_new), "latest-returns")
    )
