"""Queries that apply the stored model (the `model_scaler` and `model_centres` tables) without refitting it."""

from pyspark.sql import DataFrame, SparkSession

from regionrisk.jobs.train import export_risks
from regionrisk.operators import tier_analysis
from regionrisk.operators.features import training_matrix
from regionrisk.operators.labels import district_labels, level_changes, merge_labelled
from regionrisk.operators.scaling import compute_scaling_drift
from regionrisk.operators.tiers import describe_centres
from regionrisk.plans.trends import district_year_panel
from regionrisk.schema import KEYS
from regionrisk.sources.inputs import read_table
from regionrisk.sources.models import read_model
from regionrisk.sources.risk_file import read_risk_file
from regionrisk.sources.scratch import checkpoint, new_scratch_path


def rank_model_tiers(spark: SparkSession, tables: str) -> DataFrame:
    """Return each cluster's risk level and its centroid, converted back to case counts."""
    return describe_centres(
        read_table(spark, tables, "model_centres"), read_model(spark, tables).scaling
    )


def score_districts(spark: SparkSession, tables: str) -> DataFrame:
    """The tier of every row of the training matrix, and its distance from that tier's centre."""
    return (
        read_model(spark, tables)
        .score(_load_training_matrix(spark, tables))
        .select(*KEYS, "cluster_id", "risk_level", "distance")
    )


def export_district_risks(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write the district tiers to a keyed risk file and read it back."""
    output = output or new_scratch_path(spark, "risk-file")
    export_risks(
        _load_training_matrix(spark, tables), read_model(spark, tables), output
    )
    return read_risk_file(spark, output).drop("entry_no")


def tier_profiles(spark: SparkSession, tables: str) -> DataFrame:
    """Return the district count and summary crime statistics for each tier."""
    return tier_analysis.compute_tier_profiles(
        read_model(spark, tables).score(_load_training_matrix(spark, tables))
    )


def tier_silhouette(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each district's silhouette score. Values near 0 indicate a borderline tier assignment."""
    model = read_model(spark, tables)
    scored_df = model.score(checkpoint(_load_training_matrix(spark, tables)))
    silhouette_df = tier_analysis.add_silhouette_scores(
        scored_df,
        model.scaling,
        tier_analysis.summarise_clusters(scored_df, model.scaling),
    )
    return silhouette_df.select(*KEYS, "cluster_id", "next_cluster_id", "silhouette")


def tier_changes_since_release(spark: SparkSession, tables: str) -> DataFrame:
    """Compare the published risk labels with the currently predicted risk levels."""
    new_labels_df = merge_labelled(
        read_model(spark, tables).score(_load_training_matrix(spark, tables))
    )
    return level_changes(
        district_labels(read_table(spark, tables, "published_risks")), new_labels_df
    )


def yearly_tier_transitions(spark: SparkSession, tables: str) -> DataFrame:
    """Count districts by year-over-year tier transition, including those whose tier is unchanged."""
    return tier_analysis.count_tier_transitions(
        district_year_panel(spark, tables), read_model(spark, tables)
    )


def gap_adjusted_tiers(spark: SparkSession, tables: str) -> DataFrame:
    """For districts with missing years, compare tiers before and after adjusting for the gaps."""
    return tier_analysis.compute_gap_adjusted_levels(
        district_year_panel(spark, tables), read_model(spark, tables)
    )


def model_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Measure feature drift from the model's training data to indicate when retraining is needed."""
    return compute_scaling_drift(
        _load_training_matrix(spark, tables), read_model(spark, tables).scaling
    )


def _load_training_matrix(spark: SparkSession, tables: str) -> DataFrame:
    return training_matrix(read_table(spark, tables, "crimes_wide"))
