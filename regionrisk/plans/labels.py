"""Queries on the published risk file and the reporting store loaded from it."""

from pyspark.sql import DataFrame, SparkSession

from regionrisk.jobs.prepare import prepare
from regionrisk.jobs.reporting import load_store
from regionrisk.operators.districts import store_coverage
from regionrisk.operators.labels import (
    district_labels,
    label_collisions,
    malformed_entries,
)
from regionrisk.sources import files
from regionrisk.sources.inputs import read_table, table_location
from regionrisk.sources.scratch import new_scratch_path
from regionrisk.sources.tables import SnapshotTable


def load_district_risks(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Return one published label per canonical district. Entries with a malformed key are quarantined at `output`."""
    entries = read_table(spark, tables, "published_risks")
    SnapshotTable(
        spark, output or new_scratch_path(spark, "malformed-entries")
    ).replace(malformed_entries(entries))
    return district_labels(entries)


def label_collision_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Report districts whose spelling variants were labelled separately, and whether deduplication lowered their risk."""
    return label_collisions(read_table(spark, tables, "published_risks"))


def load_reporting_store(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Prepare the feature matrix, load it into the store with the risk file and model, and return coverage per district."""
    output = output or new_scratch_path(spark, "reporting")
    returns_path = table_location(tables, "crimes_wide")
    matrix_path = files.join(output, "matrix")
    prepare(spark, returns_path, matrix_path)
    store = load_store(
        spark,
        files.join(output, "store"),
        matrix=matrix_path,
        risk_file=table_location(tables, "published_risks"),
        model=tables,
        returns=returns_path,
    )
    return store_coverage(store.matrix, store.labels, store.features)
