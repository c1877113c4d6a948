"""Data quality checks on the raw crime counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regionrisk.jobs.returns import validate_returns
from regionrisk.operators import quality
from regionrisk.plans.trends import district_year_panel
from regionrisk.sources.inputs import read_table
from regionrisk.sources.scratch import new_scratch_path


def preparation_row_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Count raw rows by preparation outcome to reconcile the source tables with the state report."""
    registry_df = read_table(spark, tables, "state_registry")
    wide_df, long_df = (
        read_table(spark, tables, name) for name in ("crimes_wide", "crimes_long")
    )
    return quality.audit_row_outcomes(wide_df, registry_df).union(
        quality.audit_row_outcomes(long_df, registry_df)
    )


def name_rule_misfires(spark: SparkSession, tables: str) -> DataFrame:
    """Find likely valid districts that the name rules wrongly drop or merge, with the affected case counts."""
    return quality.find_name_rule_false_positives(
        read_table(spark, tables, "crimes_wide")
    )


def subtotal_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Find sheets whose subtotal differs from the sum of their detail rows, suggesting a missing or mistyped row."""
    return quality.find_subtotal_mismatches(read_table(spark, tables, "crimes_wide"))


def validate_yearly_returns(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Split the yearly returns into valid and quarantine tables, and return one row per rule violation."""
    returns_df = read_table(spark, tables, "crimes_wide")
    _, quarantine_df = validate_returns(
        returns_df, output or new_scratch_path(spark, "checked-returns")
    )
    return quarantine_df.select(
        "row_id", "sheet_id", F.explode("broken_rules").alias("rule")
    )


def layout_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Reconcile totals between the wide and long tables by district and year."""
    return quality.compare_layouts(
        district_year_panel(spark, tables), read_table(spark, tables, "crimes_long")
    )


def top_crime_types(spark: SparkSession, tables: str) -> DataFrame:
    """Rank crime types by national case count and flag the top five for modelling."""
    return quality.rank_crime_types(read_table(spark, tables, "crimes_long"))
