"""Queries that measure the training matrix or fit models to it."""

from pyspark.sql import DataFrame, SparkSession

from regionrisk.jobs.prepare import prepare
from regionrisk.jobs.train import read_labels, refit_model, train, train_yearly_models
from regionrisk.operators import correlations, scaling, tier_analysis
from regionrisk.operators.features import training_matrix
from regionrisk.operators.neighbours import find_nearest_districts
from regionrisk.operators.training import fit_bootstrap_models
from regionrisk.plans.trends import district_year_panel
from regionrisk.schema import KEYS
from regionrisk.sources import files
from regionrisk.sources.inputs import read_table, table_location
from regionrisk.sources.models import read_model
from regionrisk.sources.scratch import checkpoint, new_scratch_path
from regionrisk.sources.tables import SnapshotTable


def feature_statistics(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Store each feature's mean and standard deviation, so that new data can be scaled consistently."""
    table = SnapshotTable(spark, output or new_scratch_path(spark, "statistics"))
    table.replace(
        scaling.compute_feature_statistics(_load_training_matrix(spark, tables))
    )
    return table.read()


def standardise_features(spark: SparkSession, tables: str) -> DataFrame:
    """The training matrix in z-scores, which is the space that the models work in."""
    scaled, scaler = _load_scaled_matrix(spark, tables)
    return scaled.select(*KEYS, *scaler.coordinates)


def feature_correlations(spark: SparkSession, tables: str) -> DataFrame:
    """Compute pairwise feature correlations. Correlated features double-count the same signal in a distance metric."""
    return correlations.feature_correlations(_load_training_matrix(spark, tables))


def similar_districts(spark: SparkSession, tables: str) -> DataFrame:
    """Find each district's five nearest neighbours nationwide, as a peer group for comparison."""
    scaled, scaler = _load_scaled_matrix(spark, tables)
    return find_nearest_districts(scaled, scaler.coordinates)


def train_district_tiers(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Prepare the returns, fit and store the three-tier model, and return the stored labels."""
    output = output or new_scratch_path(spark, "training")
    matrix_path = files.join(output, "matrix")
    tiers_path = files.join(output, "tiers")
    prepare(spark, table_location(tables, "crimes_wide"), matrix_path)
    train(spark, matrix_path, tiers_path)
    return read_labels(spark, tiers_path)


def refit_tiers_from_stored_model(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Refit on the current districts, warm-starting from the stored model's centres, and save the result as a new model."""
    return refit_model(
        _load_training_matrix(spark, tables),
        read_model(spark, tables),
        output or new_scratch_path(spark, "refitted"),
    )


def choose_cluster_count(spark: SparkSession, tables: str) -> DataFrame:
    """Compare models with two to six clusters to check whether the data supports three tiers."""
    return tier_analysis.compare_cluster_counts(*_load_scaled_matrix(spark, tables))


def tier_stability(spark: SparkSession, tables: str) -> DataFrame:
    """Measure how often ten bootstrap models agree on each district's risk level."""
    scaled, scaler = _load_scaled_matrix(spark, tables)
    return tier_analysis.compute_tier_votes(
        scaled, fit_bootstrap_models(scaled, scaler)
    )


def train_tiers_per_year(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Label districts with a separate model per year, so that nationwide growth does not raise their tiers."""
    labelled = train_yearly_models(
        district_year_panel(spark, tables),
        output or new_scratch_path(spark, "yearly-models"),
    )
    return labelled.select(*KEYS, "year", "total", "risk_level")


def _load_training_matrix(spark: SparkSession, tables: str) -> DataFrame:
    return training_matrix(read_table(spark, tables, "crimes_wide"))


def _load_scaled_matrix(
    spark: SparkSession, tables: str
) -> tuple[DataFrame, scaling.Scaling]:
    matrix = checkpoint(_load_training_matrix(spark, tables))
    scaler = scaling.Scaling.fit(matrix)
    return scaler.apply(matrix), scaler
