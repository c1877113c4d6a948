"""Tier model persistence: one JSON document per model, or a pair of tables for an externally fitted model."""

import json

from pyspark.sql import DataFrame, SparkSession

from regionrisk.errors import InvalidInputError, MissingInputError
from regionrisk.operators.scaling import Scaling
from regionrisk.operators.tiers import TierModel
from regionrisk.schema import require_columns
from regionrisk.session import run_concurrently
from regionrisk.sources import files, versions
from regionrisk.sources.inputs import collect_bounded, read_table, table_location

MODEL_FILE = "model.json"

# Bounded because every feature and cluster centre is inlined into the scoring expression.
MAX_MODEL_ROWS = 1000


def write_model(spark: SparkSession, model: TierModel, folder: str) -> None:
    """Write the model's features, scaling parameters, cluster centres and risk levels to a folder as JSON."""
    scaling = model.scaling
    document = {
        "scaling": [
            {"feature": feature, "mean": mean, "std": std}
            for feature, mean, std in zip(scaling.features, scaling.means, scaling.stds)
        ],
        "clusters": [
            {
                "cluster_id": cluster_id,
                "risk_level": level,
                "centre": model.centres[cluster_id],
            }
            for cluster_id, level in model.levels.items()
        ],
    }
    files.create_text(
        spark, files.join(folder, MODEL_FILE), json.dumps(document, indent=2)
    )


def find_model(spark: SparkSession, location: str) -> TierModel | None:
    """Load a model from a folder's `model_scaler` and `model_centres` tables or its model file; return None if absent."""
    if files.exists(spark, table_location(location, "model_centres")):
        return model_from_tables(
            *[
                read_table(spark, location, name)
                for name in ("model_scaler", "model_centres")
            ]
        )
    folder = versions.resolve_path(spark, location)
    if folder is None or not files.exists(spark, files.join(folder, MODEL_FILE)):
        return None
    document = json.loads(files.read_text(spark, files.join(folder, MODEL_FILE)))
    centres = {
        cluster["cluster_id"]: tuple(cluster["centre"])
        for cluster in document["clusters"]
    }
    return TierModel(Scaling.of(document["scaling"]), centres)


def read_model(spark: SparkSession, location: str) -> TierModel:
    """Load a model like `find_model`, but raise `MissingInputError` if there is none."""
    model = find_model(spark, location)
    if model is None:
        raise MissingInputError(f"tier model not found at {location}")
    return model


def model_from_tables(scaler_df: DataFrame, centres_df: DataFrame) -> TierModel:
    """Build a model from a scaler table (`feature`, `mean`, `std`) and a centres table (`cluster_id`, feature columns)."""
    scaler_rows, centre_rows = run_concurrently(
        scaler_df.sparkSession,
        [
            lambda: collect_bounded(scaler_df, MAX_MODEL_ROWS, "the model's scaling"),
            lambda: collect_bounded(centres_df, MAX_MODEL_ROWS, "the model's centres"),
        ],
    )
    if not scaler_rows or not centre_rows:
        raise InvalidInputError("a model needs at least one feature and one centre")
    require_columns(
        centres_df,
        ["cluster_id", *(row["feature"] for row in scaler_rows)],
        "the table of centres",
    )
    scaling = Scaling.of(
        sorted(scaler_rows, key=lambda row: centres_df.columns.index(row["feature"]))
    )
    return TierModel(
        scaling,
        {
            row["cluster_id"]: tuple(row[name] for name in scaling.features)
            for row in centre_rows
        },
    )
