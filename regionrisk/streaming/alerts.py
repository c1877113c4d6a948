"""Alerts for districts whose running total first enters a higher intensity band.

A stateful function keyed by district would process all entries of a hot key in one task. Instead, each micro-batch
is aggregated first, and only the entries of districts that can reach a new band are sorted, in blocks.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regionrisk.functions.measures import null_to_zero, sum_or_zero
from regionrisk.functions.risk import intensity_band
from regionrisk.operators.features import filter_feature_entries, with_reporting_keys
from regionrisk.operators.running import add_running_totals
from regionrisk.operators.skew import lookup, top_n_per_key
from regionrisk.rules import BAND_THRESHOLDS
from regionrisk.schema import KEYS, columns_to_ddl
from regionrisk.sources.inputs import create_local_dataframe
from regionrisk.sources.scratch import checkpoint
from regionrisk.sources.tables import KeyedTable, LogTable
from regionrisk.streaming.feed import DeduplicatingStreamJob

_ARRIVAL_ORDER = ("received_at", "entry_id")
_DISTRICT_STATE_SCHEMA = f"{columns_to_ddl(KEYS, 'string')}, total bigint, band int"
_ALERT_SCHEMA = f"{columns_to_ddl(KEYS, 'string')}, band int, entry_id bigint, received_at timestamp, running_total bigint"


def aggregate_batch_changes(entries_df: DataFrame) -> DataFrame:
    """Aggregate a batch by district into `net` (sum of all counts) and `gain` (sum of positive counts)."""
    return entries_df.groupBy(*KEYS).agg(
        sum_or_zero("crime_count").alias("net"),
        F.sum(F.greatest("crime_count", F.lit(0))).alias("gain"),
    )


def join_previous_state(
    changes_df: DataFrame, previous_state_df: DataFrame
) -> DataFrame:
    """Add each district's previous total and highest alerted band to the batch changes."""
    return changes_df.join(previous_state_df, list(KEYS), "left").select(
        *changes_df.columns,
        null_to_zero("total").alias("opening_total"),
        F.coalesce("band", F.lit(1)).alias("alerted_band"),
    )


def detect_band_crossings(
    entries_df: DataFrame, changes_with_state_df: DataFrame
) -> DataFrame:
    """Return, per district and band not yet alerted, the first entry that takes the total above the band's threshold."""
    candidates_df = changes_with_state_df.filter(
        intensity_band(F.col("opening_total") + F.col("gain")) > F.col("alerted_band")
    )
    if candidates_df.isEmpty():
        return create_local_dataframe(entries_df.sparkSession, [], _ALERT_SCHEMA)
    # Sorting reads its input twice (to sample, then to sort), so checkpoint to avoid joining the whole batch twice.
    candidate_entries_df = checkpoint(
        lookup(entries_df, candidates_df.drop("net", "gain"), KEYS)
    )
    running_df = add_running_totals(
        candidate_entries_df, KEYS, _ARRIVAL_ORDER, {"added": F.col("crime_count")}
    ).withColumns(
        {
            "running_total": F.col("opening_total") + F.col("added"),
            "band": F.explode(F.lit(list(BAND_THRESHOLDS))),
        }
    )
    crossings_df = running_df.filter(
        F.col("band").between(
            F.col("alerted_band") + 1, intensity_band(F.col("running_total"))
        )
    )
    return top_n_per_key(crossings_df, [*KEYS, "band"], _ARRIVAL_ORDER, 1).select(
        *KEYS, "band", "entry_id", "received_at", "running_total"
    )


def compute_updated_state(
    changes_with_state_df: DataFrame, alerts_df: DataFrame
) -> DataFrame:
    """Return each district's total and highest alerted band after the batch."""
    total = F.col("opening_total") + F.col("net")
    totals_df = changes_with_state_df.select(
        *KEYS, total.alias("total"), F.col("alerted_band").alias("band")
    )
    combined_df = totals_df.unionByName(
        alerts_df.select(*KEYS, "band"), allowMissingColumns=True
    )
    return combined_df.groupBy(*KEYS).agg(
        F.max("total").alias("total"), F.max("band").alias("band")
    )


class BandAlertStream(DeduplicatingStreamJob):
    """Logs each alert exactly once and never retracts it. Within a batch, entries are applied in arrival order."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.alerts = LogTable(spark, self.path("alerts"))
        self.standings = KeyedTable(spark, self.path("standings"), KEYS, bucket_by=KEYS)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return with_reporting_keys(
            filter_feature_entries(stream_df).select(
                *_ARRIVAL_ORDER, *KEYS, "crime_count"
            )
        )

    def write_new(self, new_df: DataFrame, tag: str) -> None:
        changes_df = aggregate_batch_changes(new_df)
        if self.standings.exists():
            # The aggregates also select the buckets and districts to read, so this saves two more scans of the entries.
            changes_df = checkpoint(changes_df)
        changes_with_state_df = checkpoint(
            join_previous_state(changes_df, self._standings_of(changes_df))
        )
        alerts_df = checkpoint(detect_band_crossings(new_df, changes_with_state_df))
        # Commit the district state last, so a batch retried before that commit computes the same alerts.
        self.alerts.append(alerts_df, tag)
        self.standings.upsert(
            compute_updated_state(changes_with_state_df, alerts_df), tag
        )

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _standings_of(self, districts_df: DataFrame) -> DataFrame:
        if not self.standings.exists():
            return create_local_dataframe(self.spark, [], _DISTRICT_STATE_SCHEMA)
        return self.standings.read(only=districts_df.select(*KEYS))
