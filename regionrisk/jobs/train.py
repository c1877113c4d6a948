"""Jobs that train on the stored matrix and score with a saved model."""

import logging

from pyspark.sql import DataFrame, SparkSession

from regionrisk.operators.tier_analysis import describe_fit
from regionrisk.operators.tiers import TierModel
from regionrisk.operators.training import (
    fit_tiers,
    fit_yearly_models,
    refit,
    score_with_yearly_models,
)
from regionrisk.session import run_concurrently
from regionrisk.sources import files, versions
from regionrisk.sources.matrix_csv import read_matrix
from regionrisk.sources.models import write_model
from regionrisk.sources.risk_file import RISK_FOLDER, write_risk_file
from regionrisk.sources.scratch import checkpoint, new_scratch_path
from regionrisk.sources.tables import read_parquet, write_parquet

log = logging.getLogger(__name__)

LABELS_FOLDER = "labels"


def train(spark: SparkSession, matrix_path: str, output_path: str) -> TierModel:
    """Fit a tier model to a stored matrix and atomically replace the model, labels and risk file at `output_path`."""
    with versions.VersionStore(spark, output_path).create() as version_dir:
        return train_into(spark, matrix_path, version_dir)


def train_into(spark: SparkSession, matrix_path: str, version_dir: str) -> TierModel:
    """Like `train`, but write to a version directory that the caller is responsible for publishing."""
    matrix_df = checkpoint(read_matrix(spark, matrix_path))
    model = fit_tiers(matrix_df)
    write_training_artifacts(model, label(matrix_df, model), version_dir)
    log.info(
        "fitted tiers on %s and wrote them to %s",
        ", ".join(model.scaling.features),
        version_dir,
    )
    return model


def label(matrix_df: DataFrame, model: TierModel) -> DataFrame:
    """Add `cluster_id` and `risk_level` columns to the matrix."""
    return model.score(matrix_df).select(*matrix_df.columns, "cluster_id", "risk_level")


def write_training_artifacts(
    model: TierModel, labelled_df: DataFrame, version_dir: str
) -> None:
    """Write the model, the labelled matrix as Parquet, and the labels as a keyed risk file."""
    spark = labelled_df.sparkSession
    run_concurrently(
        spark,
        [
            lambda: write_risk_file(labelled_df, files.join(version_dir, RISK_FOLDER)),
            lambda: write_parquet(labelled_df, files.join(version_dir, LABELS_FOLDER)),
            lambda: write_model(spark, model, version_dir),
        ],
    )


def read_labels(spark: SparkSession, path: str) -> DataFrame:
    """Read the labelled matrix written by a training run."""
    return read_parquet(
        spark,
        files.join(versions.require_path(spark, path, "trained tiers"), LABELS_FOLDER),
    )


def export_risks(matrix_df: DataFrame, model: TierModel, output_path: str) -> None:
    """Label a matrix with a trained model and overwrite the risk file at `output_path`."""
    with versions.VersionStore(
        matrix_df.sparkSession, output_path
    ).create() as version_dir:
        write_risk_file(label(matrix_df, model), version_dir)


def refit_model(matrix_df: DataFrame, model: TierModel, output_path: str) -> DataFrame:
    """Refit a model's centroids to the matrix, save the new model to `output_path`, and return a cluster summary."""
    scaled_df = checkpoint(
        model.scaling.apply(matrix_df).select(*model.scaling.coordinates)
    ).persist()
    try:
        refitted_model = refit(scaled_df, model)
        with versions.VersionStore(
            matrix_df.sparkSession, output_path
        ).create() as version_dir:
            write_model(matrix_df.sparkSession, refitted_model, version_dir)
        return describe_fit(scaled_df, refitted_model)
    finally:
        scaled_df.unpersist()


def train_yearly_models(panel_df: DataFrame, output_path: str) -> DataFrame:
    """Fit one model per year, save each in a directory named after its year, and return the labelled panel."""
    spark = panel_df.sparkSession
    # Partition by year so that each fit reads only its own partition.
    staging_path = new_scratch_path(spark, "panel")
    write_parquet(
        panel_df.hint("rebalance", "year"), staging_path, partition_by=["year"]
    )
    partitioned_df = read_parquet(spark, staging_path)
    models = fit_yearly_models(partitioned_df)
    with versions.VersionStore(spark, output_path).create() as version_dir:
        for year, model in models.items():
            write_model(spark, model, files.join(version_dir, str(year)))
    return score_with_yearly_models(partitioned_df, models)
