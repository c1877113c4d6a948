"""Rankings, listings and profiles of canonical districts."""

from pyspark.sql import DataFrame, SparkSession

from regionrisk.jobs.exports import export_hierarchy, export_profiles, export_records
from regionrisk.operators import districts
from regionrisk.operators.features import reporting_matrix, reporting_totals
from regionrisk.operators.labels import district_labels
from regionrisk.operators.spelling import group_spelling_variants
from regionrisk.sources.inputs import read_table
from regionrisk.sources.scratch import checkpoint, new_scratch_path


def district_intensity(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Return the top 20 districts by feature total and export them as JSON records."""
    top_districts = checkpoint(
        districts.top_districts_by_total(_load_reporting_totals(spark, tables))
    )
    export_records(top_districts, output or new_scratch_path(spark, "intensity"))
    return top_districts


def district_hotspots(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top 15 districts by feature total, with the bar length and colour band for the dashboard."""
    return districts.hotspots(_load_reporting_totals(spark, tables))


def top_districts_per_state(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top three districts by feature total in each state."""
    return districts.worst_per_state(
        _load_reporting_totals(spark, tables), _load_district_labels(spark, tables)
    )


def district_national_ranks(spark: SparkSession, tables: str) -> DataFrame:
    """Return each district's national rank, state rank and cumulative share of all cases."""
    return districts.national_ranks(_load_reporting_totals(spark, tables))


def state_district_hierarchy(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """List the districts in each state and export them as JSON keyed by state."""
    hierarchy = checkpoint(districts.hierarchy(_load_reporting_matrix(spark, tables)))
    export_hierarchy(hierarchy, output or new_scratch_path(spark, "hierarchy"))
    return hierarchy


def state_district_pages(spark: SparkSession, tables: str) -> DataFrame:
    """List each state's districts in pages of 100, for states with too many districts for a single row or menu."""
    return districts.paginate_districts(_load_reporting_matrix(spark, tables))


def district_profiles(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Look up the stored risk level and features for each logged request, and export the matches as JSON records."""
    requests = (
        read_table(spark, tables, "profile_requests").drop("requested_at").distinct()
    )
    matched_profiles = checkpoint(
        districts.lookup_profiles(requests, _load_profiles(spark, tables))
        .filter("found")
        .drop("found")
    )
    export_profiles(matched_profiles, output or new_scratch_path(spark, "profiles"))
    return matched_profiles


def unanswered_lookups(spark: SparkSession, tables: str) -> DataFrame:
    """Classify unmatched requests by reason, to distinguish missing data from caller errors."""
    coverage = checkpoint(
        districts.store_coverage(
            _load_reporting_matrix(spark, tables),
            _load_district_labels(spark, tables),
            features=(),
        )
    )
    return districts.find_unmatched_requests(
        read_table(spark, tables, "profile_requests"), coverage
    )


def profile_feature_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Unpivot each profile into one row per crime type for display."""
    return districts.unpivot_profiles(_load_profiles(spark, tables))


def district_spelling_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Group likely spelling variants of the same district and suggest a name to merge them under."""
    return group_spelling_variants(_load_reporting_totals(spark, tables))


def _load_reporting_matrix(spark: SparkSession, tables: str) -> DataFrame:
    return reporting_matrix(read_table(spark, tables, "crimes_wide"))


def _load_reporting_totals(spark: SparkSession, tables: str) -> DataFrame:
    return reporting_totals(read_table(spark, tables, "crimes_wide"))


def _load_district_labels(spark: SparkSession, tables: str) -> DataFrame:
    return district_labels(read_table(spark, tables, "published_risks"))


def _load_profiles(spark: SparkSession, tables: str) -> DataFrame:
    return districts.profiles(
        _load_reporting_matrix(spark, tables), _load_district_labels(spark, tables)
    )
