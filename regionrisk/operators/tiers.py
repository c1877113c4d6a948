"""The tier model, which assigns risk levels to districts by nearest cluster centre.

A model has only a few dozen parameters. They are inlined into the query plan as literals, so scoring needs no
join or shuffle.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regionrisk.functions.geometry import Point, value_at_argmin, squared_distances
from regionrisk.functions.measures import added
from regionrisk.operators.scaling import Scaling
from regionrisk.rules import LEVELS


@dataclass(frozen=True)
class TierModel:
    """Cluster centres in scaled units, keyed by cluster id, and the scaling they were fitted with."""

    scaling: Scaling
    centres: Mapping[int, Point]

    @property
    def cluster_ids(self) -> list[int]:
        """The cluster ids in ascending order, which is also the tie-breaking order."""
        return sorted(self.centres)

    @property
    def levels(self) -> dict[int, str]:
        """The risk level of each cluster. A greater signed sum of centre coordinates means higher risk."""
        ranked_ids = sorted(
            self.cluster_ids, key=lambda cluster_id: -sum(self.centres[cluster_id])
        )
        return {
            cluster_id: LEVELS[min(ranked_ids.index(cluster_id), len(LEVELS) - 1)]
            for cluster_id in self.cluster_ids
        }

    def distances(self) -> Column:
        """Return the squared distances from a scaled row to each centre, ordered by cluster id."""
        return squared_distances(
            self.scaling.coordinates,
            [self.centres[cluster_id] for cluster_id in self.cluster_ids],
        )

    def nearest_level(self) -> Column:
        """Return the risk level of the centre nearest to a scaled row."""
        return value_at_argmin(self.distances(), self.levels.values())

    def with_level(
        self, matrix: DataFrame, output_col: str = "risk_level"
    ) -> DataFrame:
        """Add only the risk level column to unscaled case counts."""
        return self.scaling.apply(matrix).select(
            *matrix.columns, self.nearest_level().alias(output_col)
        )

    def assign(self, scaled: DataFrame) -> DataFrame:
        """Add the `cluster_id` and `risk_level` of the nearest centre, and the `squared_distance` to it."""
        distances = F.col("distances")
        assignment_cols = {
            "cluster_id": value_at_argmin(distances, self.cluster_ids).cast("bigint"),
            "risk_level": value_at_argmin(distances, self.levels.values()),
            "squared_distance": F.array_min(distances),
        }
        return (
            scaled.withColumn("distances", self.distances())
            .withColumns(assignment_cols)
            .drop("distances")
        )

    def score(self, matrix: DataFrame) -> DataFrame:
        """Scale case counts and assign clusters; `distance` is each row's Euclidean distance to its centre."""
        return self.assign(self.scaling.apply(matrix)).withColumn(
            "distance", F.sqrt("squared_distance")
        )


def describe_centres(centres: DataFrame, scaling: Scaling) -> DataFrame:
    """Rank the centres (one row per cluster), assign risk levels and convert coordinates back to case counts."""
    position = F.row_number().over(
        Window.orderBy(F.desc("coordinate_sum"), "cluster_id")
    )
    level = F.element_at(F.lit(list(LEVELS)), F.least(position, F.lit(len(LEVELS))))
    unscaled_features = [
        (F.col(feature) * std + mean).alias(feature)
        for feature, mean, std in zip(scaling.features, scaling.means, scaling.stds)
    ]
    with_sums = centres.withColumn(
        "coordinate_sum", added(map(F.col, scaling.features))
    )
    return with_sums.select(
        "cluster_id",
        "coordinate_sum",
        position.alias("position"),
        level.alias("risk_level"),
        *unscaled_features
    )
