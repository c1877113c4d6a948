"""Jobs that validate yearly returns, upsert their amendments, and publish them for SQL queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regionrisk.jobs.console import register_crimes_view
from regionrisk.operators.crime_reports import crimes
from regionrisk.operators.quality import checked_returns
from regionrisk.operators.returns import (
    RETURN_KEY,
    RETURN_PRECEDENCE,
    get_latest_returns,
    get_undated_returns,
)
from regionrisk.session import run_concurrently
from regionrisk.sources import files
from regionrisk.sources.tables import KeyedTable, SnapshotTable


def validate_returns(
    returns_df: DataFrame, output_path: str
) -> tuple[DataFrame, DataFrame]:
    """Write the returns to `outcome=passed` and `outcome=quarantined` partitions in one pass, and return both."""
    outcome = F.when(F.size("broken_rules") == 0, "passed").otherwise("quarantined")
    table = SnapshotTable(returns_df.sparkSession, output_path)
    table.replace(
        checked_returns(returns_df).withColumn("outcome", outcome),
        partition_by=["outcome"],
    )
    stored_df = table.read()
    has_passed = F.col("outcome") == "passed"
    return stored_df.filter(has_passed).drop(
        "outcome", "broken_rules"
    ), stored_df.filter(~has_passed).drop("outcome")


class ReturnsStore:
    """Stores the latest return per district and year in `current`, and undated rows separately in `undated`."""

    def __init__(self, spark: SparkSession, path: str):
        self.current = KeyedTable(
            spark, files.join(path, "current"), RETURN_KEY, RETURN_PRECEDENCE
        )
        self.undated = KeyedTable(spark, files.join(path, "undated"), ["row_id"])

    def merge(self, delivery_df: DataFrame) -> None:
        """Upsert a delivery, at a cost that depends only on the size of the delivery.

        Conflicts are resolved by receipt time rather than merge order, so replaying a delivery has no effect
        and a late-arriving one never overwrites newer returns.
        """
        run_concurrently(
            delivery_df.sparkSession,
            [
                lambda: self.current.upsert(get_latest_returns(delivery_df)),
                lambda: self.undated.upsert(
                    get_undated_returns(delivery_df).distinct()
                ),
            ],
        )


def publish_crimes(returns_df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table with the detail rows, partitioned by year, and register it as the `crimes` view."""
    table = SnapshotTable(returns_df.sparkSession, path)
    table.replace(crimes(returns_df).hint("rebalance", "year"), partition_by=["year"])
    return register_crimes_view(table.read())
