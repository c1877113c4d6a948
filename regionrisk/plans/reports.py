"""The `crimes` view, its standard reports and the SQL console. State and district names are not canonicalised."""

from pyspark.sql import DataFrame, SparkSession

from regionrisk.jobs.console import register_crimes_view, run_statements
from regionrisk.jobs.returns import publish_crimes
from regionrisk.operators import crime_reports
from regionrisk.sources.inputs import read_table
from regionrisk.sources.scratch import new_scratch_path


def publish_crimes_table(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write the yearly returns without subtotal rows and read them back through the `crimes` view."""
    return publish_crimes(
        read_table(spark, tables, "crimes_wide"),
        output or new_scratch_path(spark, "crimes"),
    )


def yearly_top_states(spark: SparkSession, tables: str) -> DataFrame:
    """Return the three highest state totals for each year, ordered by year descending."""
    return crime_reports.yearly_top_states(_load_crimes(spark, tables))


def yearly_average_crime(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the average crime count per return for each year."""
    return crime_reports.yearly_average(_load_crimes(spark, tables))


def murder_vs_theft(spark: SparkSession, tables: str) -> DataFrame:
    """Return murder and theft totals by state."""
    return crime_reports.murder_vs_theft(_load_crimes(spark, tables))


def danger_zones(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top 15 districts by total Indian Penal Code (IPC) crimes, including non-feature crime types."""
    return crime_reports.danger_zones(_load_crimes(spark, tables))


def women_safety(spark: SparkSession, tables: str) -> DataFrame:
    """Return the combined total of rapes and dowry deaths by state."""
    return crime_reports.women_safety(_load_crimes(spark, tables))


def yearly_crime_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Return the national total of IPC crimes by year."""
    return crime_reports.yearly_totals(_load_crimes(spark, tables))


def sql_console(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Run each SQL console statement and return its first 50 rows, or the reason it produced none."""
    register_crimes_view(_load_crimes(spark, tables))
    return run_statements(
        read_table(spark, tables, "sql_requests"),
        output or new_scratch_path(spark, "answers"),
    )


def _load_crimes(spark: SparkSession, tables: str) -> DataFrame:
    return crime_reports.crimes(read_table(spark, tables, "crimes_wide"))
