"""Streaming lookups of district profiles."""

from pyspark.sql import DataFrame, SparkSession

from regionrisk.operators.districts import lookup_profiles
from regionrisk.schema import TABLE_SCHEMAS
from regionrisk.sources.scratch import checkpoint
from regionrisk.sources.tables import LogTable
from regionrisk.streaming.feed import DeduplicatingStreamJob


class ProfileRequestStream(DeduplicatingStreamJob):
    """Logs one response per request, including unmatched ones. Profiles are snapshotted when the job is created."""

    feed_schema = TABLE_SCHEMAS["profile_requests"]
    id_column = "request_id"

    def __init__(self, spark: SparkSession, location: str, profiles_df: DataFrame):
        super().__init__(spark, location)
        self.profiles = checkpoint(profiles_df)
        self.answers = LogTable(spark, self.path("answers"))

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df

    def write_new(self, new_df: DataFrame, tag: str) -> None:
        self.answers.append(lookup_profiles(new_df, self.profiles), tag)

    def result(self) -> DataFrame:
        return self.answers.read()
