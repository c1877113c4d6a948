"""Z-score standardisation, which gives every feature equal weight in distance calculations."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from regionrisk.schema import FEATURES, require_columns


def compute_feature_statistics(
    matrix: DataFrame, features: Sequence[str] = FEATURES, by: Sequence[str] = ()
) -> DataFrame:
    """Compute each feature's mean, sample standard deviation and sample variance, per group if `by` is given."""

    def build_stats_struct(position: int, feature: str):
        # Merging partial moments can leave a constant column with a variance just above 0.
        variance = F.when(F.min(feature) == F.max(feature), 0.0).otherwise(
            F.var_samp(feature)
        )
        return F.struct(
            F.lit(feature),
            F.lit(position),
            F.count("*"),
            F.avg(feature),
            F.sqrt(variance),
            variance,
        )

    feature_stats = F.array(
        *[
            build_stats_struct(position, feature)
            for position, feature in enumerate(features, 1)
        ]
    )
    output_cols = ("feature", "position", "districts", "mean", "std", "variance")
    return (
        matrix.groupBy(*by)
        .agg(feature_stats.alias("rows"))
        .select(*by, F.inline("rows").alias(*output_cols))
    )


@dataclass(frozen=True)
class Scaling:
    """The mean and standard deviation used to standardise each feature."""

    features: tuple[str, ...]
    means: tuple[float, ...]
    stds: tuple[float, ...]

    @classmethod
    def of(cls, statistics: Iterable[Row]) -> "Scaling":
        """Build a scaling from rows with `feature`, `mean` and `std` fields."""
        return cls(
            *zip(
                *[
                    (row["feature"], row["mean"] or 0.0, row["std"] or 0.0)
                    for row in statistics
                ]
            )
        )

    @classmethod
    def fit(cls, matrix: DataFrame, features: Sequence[str] = FEATURES) -> "Scaling":
        """Fit the scaling to the feature matrix in a single pass."""
        return cls.of(compute_feature_statistics(matrix, features).collect())

    @property
    def coordinates(self) -> list[str]:
        """The names of the scaled columns."""
        return [f"z_{feature}" for feature in self.features]

    def apply(self, matrix: DataFrame) -> DataFrame:
        """Add the scaled columns, matching features by name. A zero-variance feature scales to 0."""
        require_columns(matrix, self.features, "the matrix")
        z_scores = [
            (F.col(feature) - mean) / std if std else F.lit(0.0)
            for feature, mean, std in zip(self.features, self.means, self.stds)
        ]
        return matrix.withColumns(dict(zip(self.coordinates, z_scores)))


def compute_scaling_drift(matrix: DataFrame, stored_scaling: Scaling) -> DataFrame:
    """Compare each feature's current mean and standard deviation with the stored values.

    `mean_shift` is measured in stored standard deviations. Without drift, it is 0 and `std_ratio` is 1.
    """
    stats = compute_feature_statistics(matrix, stored_scaling.features).withColumns(
        {
            "stored_mean": F.element_at(
                F.lit(list(stored_scaling.means)), F.col("position")
            ),
            "stored_std": F.element_at(
                F.lit(list(stored_scaling.stds)), F.col("position")
            ),
        }
    )
    mean_shift = F.try_divide(F.col("mean") - F.col("stored_mean"), "stored_std").alias(
        "mean_shift"
    )
    std_ratio = F.try_divide("std", "stored_std").alias("std_ratio")
    return stats.select(
        "feature", "stored_mean", "mean", mean_shift, "stored_std", "std", std_ratio
    )
