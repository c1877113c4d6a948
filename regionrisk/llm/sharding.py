"""Assign records to weighted shards using rendezvous hashing. Runs entirely in the JVM.

Each shard computes a score from the record's key, and the highest-scoring shard is selected (Schindelhauer and
Schomaker, "Weighted Distributed Hash Tables", SPAA 2005). Scores are independent across shards, so adding a shard
or increasing its weight only moves records into that shard, and removing a shard only moves its own records.
"""

import json
import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from regionrisk.errors import InvalidInputError
from regionrisk.llm.frames import constant_array, let, unique_column_name
from regionrisk.sources import files
from regionrisk.sources.versions import VersionStore, require_path

Shards = int | Mapping[int, float]

_SCHEMA_FILE = "_schema.json"


def assign_shard(key: Column, shards: Shards) -> Column:
    """Return the shard ID for `key`.

    `shards` is either a count of equally weighted shards, numbered from 0, or a mapping from shard ID to weight.
    A shard's expected share of the keys is proportional to its weight. Keys are hashed as strings, so widening a
    column's type does not change assignments. Null is treated as a regular key.
    """
    weights = (
        dict.fromkeys(range(shards), 1.0) if isinstance(shards, int) else dict(shards)
    )
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise InvalidInputError(
            "there must be at least one shard, and every weight must be positive and finite"
        )
    shard_arrays = constant_array(weights, "int"), constant_array(
        weights.values(), "double"
    )

    def score_shard(key_hash: Column, shard: Column, weight: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key_hash, shard), 12) + 0.5) / float(
            2**52
        )
        return F.struct((weight / -F.log(uniform)).alias("score"), shard.alias("shard"))

    def select_shard(key_hash: Column) -> Column:
        return F.array_max(
            F.zip_with(
                *shard_arrays,
                lambda shard, weight: score_shard(key_hash, shard, weight),
            )
        )["shard"]

    return let(F.xxhash64(key.cast("string")), select_shard)


def write_shards(
    df: DataFrame, location: str, shards: Shards, key: str = "doc_id"
) -> None:
    """Write all rows as Parquet, partitioned by shard and pseudo-randomly ordered by key hash.

    The number of tasks writing a shard scales with its size, even if a single hot key fills it. Rows sharing a key,
    including null, are all kept and stored contiguously in unspecified order. Existing `shard` and `slot` columns
    are replaced.
    """
    spark = df.sparkSession
    sharded_df = df.withColumn("shard", assign_shard(F.col(key), shards))
    hash_col = unique_column_name(df, "place")
    row_id_col = unique_column_name(df, "serial")
    sort_keys = {
        hash_col: F.xxhash64(F.col(key).cast("string")),
        row_id_col: F.monotonically_increasing_id(),
    }
    # A retried task may receive rows in a different order. Sort to keep row IDs stable, or rows could be duplicated or lost.
    tiebreakers = [
        F.col(f"`{name.replace('`', '``')}`").cast("string")
        for name in sharded_df.columns
    ]
    sorted_df = sharded_df.sortWithinPartitions(sort_keys[hash_col], *tiebreakers)
    partitioned_df = (
        sorted_df.withColumns(sort_keys)
        .repartitionByRange("shard", *sort_keys)
        .sortWithinPartitions("shard", *sort_keys)
    )
    output_df = partitioned_df.drop("slot", *sort_keys)

    with VersionStore(spark, location).create() as version_dir:
        output_df.write.partitionBy("shard").parquet(files.join(version_dir, "rows"))
        files.create_text(
            spark, files.join(version_dir, _SCHEMA_FILE), output_df.schema.json()
        )
        written_df = _read_stored_rows(spark, version_dir)
        file_name = written_df.metadataColumn("_metadata")["file_name"].alias("file")
        row_counts = (
            written_df.select("shard", file_name)
            .groupBy("shard", "file")
            .agg(F.count("*").alias("rows"))
        )
        file_window = Window.partitionBy("shard").orderBy(F.length("file"), "file")
        manifest = row_counts.withColumn(
            "first_slot", F.sum("rows").over(file_window) - F.col("rows")
        )
        manifest.write.parquet(files.join(version_dir, "manifest"))


def read_manifest(spark: SparkSession, location: str) -> DataFrame:
    """Read the manifest, with one row per data file: `shard`, `file` name, `rows` count and `first_slot`."""
    manifest_dir = files.join(require_path(spark, location, "shards"), "manifest")
    return spark.read.schema(
        "shard int, file string, rows long, first_slot long"
    ).parquet(manifest_dir)


def read_shards(spark: SparkSession, location: str) -> DataFrame:
    """Read the stored rows with their `shard` and `slot`, a contiguous zero-based index within the shard."""
    version_dir = require_path(spark, location, "shards")
    df = _read_stored_rows(spark, version_dir)
    file_key_col = unique_column_name(df, "file")
    offset_col = unique_column_name(df, "first")
    metadata = df.metadataColumn("_metadata")
    indexed_df = df.withColumns(
        {
            file_key_col: F.struct("shard", metadata["file_name"].alias("file")),
            "slot": metadata["row_index"],
        }
    )
    file_offsets = (
        read_manifest(spark, version_dir)
        .select(F.struct("shard", "file"), "first_slot")
        .toDF(file_key_col, offset_col)
    )
    # Safe to broadcast: one row per file, and the file count is at most shards plus shuffle partitions.
    joined_df = indexed_df.join(F.broadcast(file_offsets), file_key_col)
    return joined_df.withColumn("slot", F.col("slot") + F.col(offset_col)).drop(
        file_key_col, offset_col
    )


def _read_stored_rows(spark: SparkSession, version_dir: str) -> DataFrame:
    schema = StructType.fromJson(
        json.loads(files.read_text(spark, files.join(version_dir, _SCHEMA_FILE)))
    )
    return spark.read.schema(schema).parquet(files.join(version_dir, "rows"))
