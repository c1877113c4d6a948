"""The reporting store: persisted artifacts, loaded once with canonical names and shared by all reports."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regionrisk.jobs.console import register_crimes_view
from regionrisk.operators.crime_reports import crimes
from regionrisk.operators.districts import profiles
from regionrisk.operators.features import (
    filter_detail_rows,
    merge_districts,
    with_canonical_names,
)
from regionrisk.operators.labels import district_labels, malformed_entries
from regionrisk.operators.tiers import TierModel
from regionrisk.schema import (
    KEYS,
    MATRIX_SCHEMA,
    SOURCE_HEADERS,
    TABLE_SCHEMAS,
    feature_columns,
    columns_to_ddl,
)
from regionrisk.session import run_concurrently
from regionrisk.sources import files, versions
from regionrisk.sources.counts import read_counts
from regionrisk.sources.inputs import create_local_dataframe
from regionrisk.sources.matrix_csv import read_matrix
from regionrisk.sources.models import find_model, write_model
from regionrisk.sources.risk_file import read_risk_file
from regionrisk.sources.tables import read_parquet, write_parquet

log = logging.getLogger(__name__)

MATRIX = "matrix"
LABELS = "labels"
MALFORMED_ENTRIES = "malformed_entries"


@dataclass(frozen=True)
class ReportingStore:
    """The reporting matrix, one label per canonical district, and an optional model."""

    matrix: DataFrame
    labels: DataFrame
    model: TierModel | None = None

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "ReportingStore":
        """Open the latest version of the store at `path`."""
        version_dir = versions.require_path(spark, path, "reporting store")
        tables = [
            read_parquet(spark, files.join(version_dir, name))
            for name in (MATRIX, LABELS)
        ]
        return cls(*tables, find_model(spark, version_dir))

    @property
    def features(self) -> tuple[str, ...]:
        """The model's features, or all feature columns of the matrix if there is no model."""
        return (
            self.model.scaling.features if self.model else feature_columns(self.matrix)
        )

    def profiles(self) -> DataFrame:
        """Return the districts that have both features and a label."""
        return profiles(self.matrix, self.labels, self.features)

    def profile(self, state: str | None, district: str | None) -> dict | None:
        """Look up a district's risk level and features after normalising the names; return None if not found."""
        request_df = create_local_dataframe(
            self.matrix.sparkSession,
            [(state, district)],
            columns_to_ddl(KEYS, "string"),
        )
        canonical_key = with_canonical_names(request_df).first()
        matches_key = (F.col("state") == canonical_key["state"]) & (
            F.col("district") == canonical_key["district"]
        )
        row = self.profiles().filter(matches_key).first()
        if row is None:
            return None
        features = {
            SOURCE_HEADERS.get(feature, feature): float(row[feature])
            for feature in self.features
        }
        return {
            **canonical_key.asDict(),
            "risk_level": row["risk_level"],
            "features": features,
        }


def load_store(
    spark: SparkSession,
    output: str,
    matrix: str | None = None,
    risk_file: str | None = None,
    model: str | None = None,
    returns: str | None = None,
    source_headers: bool = False,
) -> ReportingStore:
    """Load the artifacts at the given paths into the store at `output` and register the `crimes` view.

    A missing artifact produces an empty table, so reports that do not depend on it still work.
    With `source_headers`, the view exposes every column of the returns under its original source header.
    """

    def read_or_empty(
        path: str | None, reader: Callable[[SparkSession, str], DataFrame], schema: str
    ) -> DataFrame:
        if path and versions.resolve_path(spark, path):
            return reader(spark, path)
        if path:
            log.warning("nothing found at %s; its table stays empty", path)
        return create_local_dataframe(spark, [], schema)

    counts_df = read_or_empty(returns, read_counts, TABLE_SCHEMAS["crimes_wide"])
    register_crimes_view(
        filter_detail_rows(counts_df) if source_headers else crimes(counts_df),
        source_headers,
    )
    return write_store(
        merge_districts(read_or_empty(matrix, read_matrix, MATRIX_SCHEMA)).drop(
            "merged_rows"
        ),
        read_or_empty(risk_file, read_risk_file, TABLE_SCHEMAS["published_risks"]),
        output,
        find_model(spark, model) if model else None,
    )


def write_store(
    matrix: DataFrame,
    entries_df: DataFrame,
    output: str,
    model: TierModel | None = None,
) -> ReportingStore:
    """Overwrite the store at `output` with a reporting matrix and the entries of a risk file."""
    spark = matrix.sparkSession
    with versions.VersionStore(spark, output).create() as version_dir:
        # Sort by key so that single-district lookups can skip most of each file.
        run_concurrently(
            spark,
            [
                lambda: write_parquet(
                    matrix.sortWithinPartitions(*KEYS), files.join(version_dir, MATRIX)
                ),
                lambda: write_parquet(
                    district_labels(entries_df).sortWithinPartitions(*KEYS),
                    files.join(version_dir, LABELS),
                ),
                lambda: write_parquet(
                    malformed_entries(entries_df),
                    files.join(version_dir, MALFORMED_ENTRIES),
                ),
            ],
        )
        if model:
            write_model(spark, model, version_dir)
    return ReportingStore.open(spark, version_dir)
