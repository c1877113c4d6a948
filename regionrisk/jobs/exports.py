"""JSON report exports for dashboards. Each export replaces the previous one at its output path."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regionrisk.functions.measures import feature_map
from regionrisk.jobs.reporting import ReportingStore
from regionrisk.operators import districts
from regionrisk.operators.features import district_totals
from regionrisk.operators.states import state_risk
from regionrisk.schema import FEATURES
from regionrisk.session import run_concurrently
from regionrisk.sources import files
from regionrisk.sources.json_files import write_keyed_json, write_records
from regionrisk.sources.versions import VersionStore


def export_records(df: DataFrame, output_path: str) -> None:
    """Write one JSON record per row."""
    with VersionStore(df.sparkSession, output_path).create() as version_dir:
        write_records(df, version_dir)


def export_profiles(
    profiles_df: DataFrame, output_path: str, features: Sequence[str] = FEATURES
) -> None:
    """Write one JSON record per profile lookup result, with the features nested in a map."""
    export_records(_nest_features(profiles_df, features), output_path)


def export_state_report(
    report_df: DataFrame, output_path: str, features: Sequence[str] = FEATURES
) -> None:
    """Write the report as JSON keyed by state, with any `features` nested in a map."""
    nested_df = _nest_features(report_df, features) if features else report_df
    _export_by_state(nested_df, F.struct(*nested_df.drop("state").columns), output_path)


def export_hierarchy(hierarchy_df: DataFrame, output_path: str) -> None:
    """Write JSON that maps each state to its list of districts."""
    _export_by_state(hierarchy_df, F.col("districts"), output_path)


def export_dashboard(
    store: ReportingStore, registry_df: DataFrame, output_path: str
) -> None:
    """Export `state_risk`, `district_intensity`, `hotspots` and `hierarchy` under `output_path`."""
    report_df = state_risk(store.labels, store.matrix, registry_df, store.features)
    totals_df = district_totals(store.matrix, store.features)
    run_concurrently(
        registry_df.sparkSession,
        [
            lambda: export_state_report(
                report_df, files.join(output_path, "state_risk"), store.features
            ),
            lambda: export_records(
                districts.top_districts_by_total(totals_df),
                files.join(output_path, "district_intensity"),
            ),
            lambda: export_records(
                districts.hotspots(totals_df), files.join(output_path, "hotspots")
            ),
            lambda: export_hierarchy(
                districts.hierarchy(store.matrix), files.join(output_path, "hierarchy")
            ),
        ],
    )


def _nest_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return df.withColumn("features", feature_map(features)).drop(*features)


def _export_by_state(df: DataFrame, value: Column, output_path: str) -> None:
    with VersionStore(df.sparkSession, output_path).create() as version_dir:
        write_keyed_json(df, "state", value, version_dir)
