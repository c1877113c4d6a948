"""Consolidating yearly returns, the long feed and provisional uploads into one history and one training matrix."""

from pyspark.sql import DataFrame

from regionrisk.functions.measures import sum_columns
from regionrisk.jobs.uploads import Uploads, process_uploads
from regionrisk.operators.history import build_combined_history
from regionrisk.operators.returns import get_latest_returns, build_year_panel
from regionrisk.operators.uploads import parse_wide_features
from regionrisk.schema import FEATURES, KEYS
from regionrisk.sources import files
from regionrisk.sources.matrix_csv import MATRIX_FOLDER, write_matrix
from regionrisk.sources.tables import read_parquet, write_parquet

HISTORY_FOLDER = "history"


def consolidate(
    returns_df: DataFrame, long_counts_df: DataFrame, uploads: Uploads, output_path: str
) -> DataFrame:
    """Overwrite the combined history at `output_path` and return it.

    Also publishes the per-district sums as a matrix that `train` can read from `output_path`, along with the upload
    validation report and quarantined lines.
    """
    spark = returns_df.sparkSession

    def write_outputs(validated_df: DataFrame, version_dir: str) -> None:
        history_df = build_combined_history(
            build_year_panel(get_latest_returns(returns_df)),
            long_counts_df,
            parse_wide_features(validated_df),
        )
        write_parquet(history_df, files.join(version_dir, HISTORY_FOLDER))
        matrix_df = (
            read_parquet(spark, files.join(version_dir, HISTORY_FOLDER))
            .groupBy(*KEYS)
            .agg(*sum_columns(FEATURES))
        )
        write_matrix(matrix_df, files.join(version_dir, MATRIX_FOLDER))

    return read_parquet(
        spark,
        files.join(
            process_uploads(spark, uploads, output_path, write_outputs), HISTORY_FOLDER
        ),
    )
