"""The whole chain in one job: uploaded CSV files, training matrix, tiers, state risk report."""

from pyspark.sql import DataFrame, SparkSession

from regionrisk.functions.measures import feature_total
from regionrisk.jobs.exports import export_state_report
from regionrisk.jobs.train import read_labels, train
from regionrisk.jobs.uploads import Uploads, prepare_from_uploads
from regionrisk.operators.labels import merge_labelled
from regionrisk.operators.states import (
    rate_state_aggregates,
    aggregate_districts_by_state,
)
from regionrisk.sources import files
from regionrisk.sources.scratch import checkpoint


def build_report_from_uploads(
    spark: SparkSession, uploads: Uploads, registry_df: DataFrame, output_path: str
) -> DataFrame:
    """Build and return the risk report for the registered states from raw files.

    Each step reads the previous step's output under `output_path`: `prepared` contains the matrix and the
    quarantined lines, `tiers` the model and labels, and `report` the JSON keyed by state.
    """
    matrix_path = prepare_from_uploads(
        spark, uploads, files.join(output_path, "prepared")
    )
    tiers_path = files.join(output_path, "tiers")
    model = train(spark, matrix_path, tiers_path)
    labelled_df = read_labels(spark, tiers_path).withColumn(
        "total", feature_total(model.scaling.features)
    )
    report_df = checkpoint(
        rate_state_aggregates(
            aggregate_districts_by_state(merge_labelled(labelled_df, ("total",))),
            registry_df,
        )
    )
    export_state_report(report_df, files.join(output_path, "report"), features=())
    return report_df
