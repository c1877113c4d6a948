"""Building the stored training matrix, and keeping it up to date as returns arrive."""

import logging
from functools import partial
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regionrisk.errors import InvalidInputError
from regionrisk.functions.measures import sum_columns
from regionrisk.operators.features import training_matrix
from regionrisk.schema import FEATURES, KEYS
from regionrisk.sources import files
from regionrisk.sources.counts import QUARANTINE_FOLDER, counts_of_lines, read_counts
from regionrisk.sources.matrix_csv import (
    CHANGE_COLUMN,
    MATRIX_FOLDER,
    read_matrix,
    write_matrix,
)
from regionrisk.sources.tables import KeyedTable, read_parquet, write_parquet
from regionrisk.sources.versions import VersionStore, resolve_path

log = logging.getLogger(__name__)


def prepare(spark: SparkSession, source: str | DataFrame, output_path: str) -> int:
    """Turn raw counts into the training matrix at `output`, replacing any earlier one.

    The source is a location, or the numbered lines of CSV files. Its columns decide between the wide and the long
    layout. What CSV holds that cannot be used is logged and stored beside the matrix. Returns the number of
    districts written.
    """
    with VersionStore(spark, output_path).create() as version_dir:
        read_source = (
            counts_of_lines
            if isinstance(source, DataFrame)
            else partial(read_counts, spark)
        )
        district_count = write_matrix(
            training_matrix(
                read_source(source, files.join(version_dir, QUARANTINE_FOLDER))
            ),
            version_dir,
        )
    log.info("wrote %d districts to %s", district_count, version_dir)
    return district_count


def refresh_matrix(
    delivery_df: DataFrame, delivery_id: str, matrix_path: str
) -> DataFrame:
    """Add a delivery of raw counts to the matrix at `matrix_path`, which `prepare` may have written, and return it.

    Only the stored sums and the delivery are read. Replays cannot be detected from the sums, so `delivery_id` is an
    idempotency key: each id is applied only once until `prepare` replaces the matrix. The `change` column records
    the latest delivery's effect on each row: added, updated or kept.
    """
    spark = delivery_df.sparkSession
    require_delivery_id(delivery_id)
    existing_path = resolve_path(spark, matrix_path)
    if existing_path and (
        KeyedTable.is_at(spark, matrix_path)
        or MATRIX_FOLDER in files.list_names(spark, existing_path)
    ):
        raise InvalidInputError(
            f"the matrix at {matrix_path} is part of another job's output; deliver to that job"
        )
    version_store = VersionStore(spark, matrix_path)
    if delivery_id in takewhile(
        bool, (version.tag for version in reversed(version_store.finished()))
    ):
        log.info("delivery %s is already part of %s", delivery_id, matrix_path)
    else:
        refreshed_df = apply_delivery(
            read_matrix(spark, matrix_path) if existing_path else None, delivery_df
        )
        with version_store.create(delivery_id) as version_dir:
            write_parquet(refreshed_df, version_dir)
    return read_parquet(spark, version_store.current().path)


def apply_delivery(matrix_df: DataFrame | None, delivery_df: DataFrame) -> DataFrame:
    """Add a delivery's aggregated counts to the matrix and record each row's change type in `change`."""
    combined_df = training_matrix(delivery_df).withColumn("delivered", F.lit(True))
    if matrix_df is not None:
        combined_df = combined_df.unionByName(
            matrix_df.withColumn("delivered", F.lit(False))
        )
    change_type = (
        F.when(F.bool_and("delivered"), "added")
        .when(F.bool_or("delivered"), "updated")
        .otherwise("kept")
    )
    return combined_df.groupBy(*KEYS).agg(
        *sum_columns(FEATURES), change_type.alias(CHANGE_COLUMN)
    )


def require_delivery_id(delivery_id: str) -> None:
    """Raise `InvalidInputError` if the delivery id is empty, since replays cannot be detected without one."""
    if not delivery_id:
        raise InvalidInputError("a delivery needs an id, or a rerun would add it twice")
