"""Read and write the risk file: JSON objects like `{"Goa|North": {"risk_level": "Low Risk", "cluster_id": 2}}`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regionrisk.operators.labels import LABEL_COLUMNS, risk_entries
from regionrisk.schema import KEYS, TABLE_SCHEMAS
from regionrisk.sources import versions
from regionrisk.sources.json_files import read_keyed_json, write_keyed_json

RISK_FOLDER = "district_risks"


def write_risk_file(labelled_df: DataFrame, folder: str) -> None:
    """Write labelled districts to a new folder, sorted by state and district.

    Readers deduplicate by keeping the last entry for each district, so the order must be deterministic.
    """
    write_keyed_json(
        risk_entries(labelled_df).orderBy(*KEYS),
        "risk_key",
        F.struct(*LABEL_COLUMNS),
        folder,
    )


def read_risk_file(spark: SparkSession, location: str) -> DataFrame:
    """Read a risk file as `entry_no`, `risk_key`, `risk_level` and `cluster_id`.

    A location ending in `.parquet` is read directly as a table with these columns.
    """
    path = versions.require_path(spark, location, "risk file", RISK_FOLDER)
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema(TABLE_SCHEMAS["published_risks"]).parquet(path)
    entries_df = read_keyed_json(
        spark, path, "struct<risk_level string, cluster_id bigint>"
    )
    return entries_df.select("entry_no", F.col("key").alias("risk_key"), "value.*")
