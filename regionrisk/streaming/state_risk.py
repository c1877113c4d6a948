"""State risk levels, updated incrementally from the long-format feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regionrisk.functions.measures import feature_total, sum_columns
from regionrisk.functions.names import canonical_district, canonical_state
from regionrisk.operators.features import training_matrix
from regionrisk.operators.labels import merge_labelled
from regionrisk.operators.states import (
    rate_state_aggregates,
    aggregate_districts_by_state,
)
from regionrisk.operators.tiers import TierModel
from regionrisk.schema import KEYS
from regionrisk.session import run_concurrently
from regionrisk.sources.scratch import staged
from regionrisk.sources.tables import KeyedTable, SnapshotTable
from regionrisk.streaming.feed import StreamJob


class StateRiskStream(StreamJob):
    """Rescores the districts changed by each batch, then publishes the risk level of every state.

    Per-state aggregates are updated incrementally: the previous contributions of the changed districts are
    retracted and their new contributions are added.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        model: TierModel,
        registry_df: DataFrame,
    ):
        super().__init__(spark, location)
        self.model = model
        self.registry = registry_df
        self.district_levels = KeyedTable(
            spark, self.path("district_levels"), KEYS, bucket_by=["merged_as"]
        )
        self.tallies = SnapshotTable(spark, self.path("tallies"))
        self.state_levels = SnapshotTable(spark, self.path("state_levels"))

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return training_matrix(stream_df)

    def write_batch(self, batch_df: DataFrame, tag: str) -> bool:
        # All spellings of a district share this hash, since any of them may determine its risk level.
        canonical_key_hash = F.xxhash64(canonical_state(), canonical_district())
        with staged(
            self.spark,
            self.model.with_level(batch_df).withColumn("merged_as", canonical_key_hash),
        ) as changed_df:
            # Write the aggregates first, while `district_levels` still holds the values from before this batch.
            self.tallies.replace(self._tallies_after(changed_df), tag)
            run_concurrently(
                self.spark,
                [
                    lambda: self.district_levels.upsert(changed_df, tag),
                    lambda: self.state_levels.replace(
                        rate_state_aggregates(self.tallies.read(), self.registry), tag
                    ),
                ],
            )
        return True

    def result(self) -> DataFrame:
        return self.state_levels.read()

    def _tallies_after(self, changed_df: DataFrame) -> DataFrame:
        if not self.district_levels.exists():
            return _compute_state_counts(changed_df)
        before_df = self.district_levels.read(only=changed_df)
        after_df = before_df.join(changed_df, list(KEYS), "anti").unionByName(
            changed_df
        )
        stored_df = self.tallies.read()
        metric_columns = stored_df.drop("state").columns
        retractions_df = _compute_state_counts(before_df).withColumns(
            {column: F.negative(column) for column in metric_columns}
        )
        return (
            stored_df.union(retractions_df)
            .union(_compute_state_counts(after_df))
            .groupBy("state")
            .agg(*sum_columns(metric_columns))
        )


def _compute_state_counts(levels_df: DataFrame) -> DataFrame:
    return aggregate_districts_by_state(
        merge_labelled(levels_df.withColumn("total", feature_total()), ("total",))
    )
