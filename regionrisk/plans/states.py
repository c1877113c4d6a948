"""State-level totals and risk ratings computed from the yearly returns and published labels."""

from pyspark.sql import DataFrame, SparkSession

from regionrisk.jobs.exports import export_state_report
from regionrisk.operators import states
from regionrisk.operators.features import reporting_matrix, state_sums
from regionrisk.operators.labels import district_labels
from regionrisk.sources.inputs import read_table
from regionrisk.sources.scratch import checkpoint, new_scratch_path


def state_feature_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Return the district count and feature totals for each registered state."""
    totals_df = states.compute_state_totals(
        reporting_matrix(read_table(spark, tables, "crimes_wide"))
    )
    return states.filter_registered_states(
        totals_df, read_table(spark, tables, "state_registry")
    )


def state_risk_report(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Rate each registered state from its district labels and export the report as JSON keyed by state."""
    report_df = checkpoint(_compute_state_risk(spark, tables))
    export_state_report(report_df, output or new_scratch_path(spark, "state-risk"))
    return report_df


def state_risk_map(spark: SparkSession, tables: str) -> DataFrame:
    """Return the risk score used to colour each map region, defaulting to 0 for regions not in the report."""
    return states.build_risk_map(
        read_table(spark, tables, "map_regions"), _compute_state_risk(spark, tables)
    )


def state_risk_sensitivity(spark: SparkSession, tables: str) -> DataFrame:
    """Recompute state risk levels with alternative thresholds and without overrides to find policy-driven ratings."""
    labels_df = district_labels(read_table(spark, tables, "published_risks"))
    return states.compute_policy_sensitivity(
        labels_df, read_table(spark, tables, "state_registry")
    )


def _compute_state_risk(spark: SparkSession, tables: str) -> DataFrame:
    labels_df = district_labels(read_table(spark, tables, "published_risks"))
    totals_df = state_sums(read_table(spark, tables, "crimes_wide"))
    return states.state_risk(
        labels_df, totals_df, read_table(spark, tables, "state_registry")
    )
