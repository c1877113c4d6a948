"""Versioned Parquet tables that persist between job runs, with overwrite, append or upsert semantics."""

import json
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from regionrisk.errors import MissingInputError
from regionrisk.operators.skew import latest_per_key
from regionrisk.sources import files
from regionrisk.sources.versions import VERSION_COLUMN, Version, VersionStore

BUCKET = "bucket"

_SCHEMA_FILE = "_schema.json"
_KEYED_MARKER = "_keyed"
_COMPACTED_TAG = "_compacted"
_MERGED_TAG_PATTERN = re.compile(r"_merged-(?P<level>\d+)-from-(?P<first>\d+)")


def write_parquet(
    rows: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> None:
    """Write a new Parquet directory with a schema file, so the schema is preserved even when there are no rows."""
    rows.write.partitionBy(*partition_by).parquet(folder)
    files.create_text(
        rows.sparkSession, files.join(folder, _SCHEMA_FILE), rows.schema.json()
    )


def is_parquet(spark: SparkSession, folder: str) -> bool:
    """Return whether the directory was written by `write_parquet`."""
    return not files.is_file(spark, folder) and files.exists(
        spark, files.join(folder, _SCHEMA_FILE)
    )


def read_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Read a directory written by `write_parquet`."""
    schema = _read_stored_schema(spark, folder)
    return (
        spark.read.schema(schema)
        .parquet(folder)
        .select(*map(_quote_identifier, schema.names))
    )


def read_versions(
    spark: SparkSession, versions: Sequence[Version], *subpath: str
) -> DataFrame:
    """Read several Parquet versions, or the same `subpath` of each, in one scan with a `version` column."""
    paths = [files.join(version.path, *subpath) for version in versions]
    schema = _read_stored_schema(spark, paths[-1]).add(VERSION_COLUMN, "long")
    base_path = versions[-1].path.rpartition("/")[0]
    return (
        spark.read.schema(schema)
        .option("basePath", base_path)
        .parquet(*paths)
        .select(*schema.names)
    )


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def _read_stored_schema(spark: SparkSession, folder: str) -> StructType:
    return StructType.fromJson(
        json.loads(files.read_text(spark, files.join(folder, _SCHEMA_FILE)))
    )


class _Table:
    """Base class for versioned tables. Writes with a `tag` are idempotent, so loads and micro-batches can be replayed."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.versions = VersionStore(spark, location)

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self.versions.current() is not None

    def _write(
        self, rows: DataFrame, tag: str, partition_by: Sequence[str] = ()
    ) -> bool:
        if tag and self.versions.has(tag):
            return False
        with self.versions.create(tag) as folder:
            write_parquet(rows, folder, partition_by)
        return True

    def _finished(self) -> list[Version]:
        committed = self.versions.finished()
        if not committed:
            raise MissingInputError(
                f"no table has been written to {self.versions.location}"
            )
        return committed


class SnapshotTable(_Table):
    """A table that is fully overwritten on every write."""

    def replace(
        self, rows: DataFrame, tag: str = "", partition_by: Sequence[str] = ()
    ) -> bool:
        """Overwrite the table with `rows`. Return False if `tag` was already committed."""
        return self._write(rows, tag, partition_by)

    def read(self) -> DataFrame:
        """Read the latest snapshot."""
        return read_parquet(self.spark, self._finished()[-1].path)


class LogTable(_Table):
    """An append-only table with tiered compaction.

    Every `compact_after` writes are merged into one segment, that many segments into a larger one, and so on. This
    limits both the number of directories a read opens and the number of times a row is rewritten.
    """

    def __init__(self, spark: SparkSession, location: str, compact_after: int = 16):
        super().__init__(spark, location)
        self.compact_after = max(compact_after, 2)

    def append(self, rows: DataFrame, tag: str = "") -> bool:
        """Append `rows` and compact if needed. Return False if `tag` was already committed."""
        written = self._write(rows, tag)
        while True:
            recent = self._live()[-self.compact_after :]
            if len(recent) < self.compact_after or _get_compaction_level(
                recent[0]
            ) > _get_compaction_level(recent[-1]):
                return written
            first_version = (
                match["first"]
                if (match := _MERGED_TAG_PATTERN.fullmatch(recent[0].tag))
                else recent[0].number
            )
            rows = read_versions(self.spark, recent).drop(VERSION_COLUMN)
            self._write(
                rows,
                f"_merged-{_get_compaction_level(recent[0]) + 1}-from-{first_version}",
            )

    def read(self) -> DataFrame:
        """Read all appended rows."""
        return read_versions(self.spark, self._live()).drop(VERSION_COLUMN)

    def superseded(self) -> list[Version]:
        """Return the versions replaced by compaction, which a retention job may delete."""
        return sorted(set(self._finished()) - set(self._live()))

    def _live(self) -> list[Version]:
        live_versions = []
        for version in self._finished():
            if match := _MERGED_TAG_PATTERN.fullmatch(version.tag):
                live_versions = [
                    previous
                    for previous in live_versions
                    if previous.number < int(match["first"])
                ]
            live_versions.append(version)
        return live_versions


def _get_compaction_level(version: Version) -> int:
    match = _MERGED_TAG_PATTERN.fullmatch(version.tag)
    return int(match["level"]) if match else 0


class KeyedTable(_Table):
    """A merge-on-read table with one row per key, where an upsert writes only the changed rows.

    Reads deduplicate by key, keeping the row with the highest `precedence` (by default, the most recently
    written). The table is compacted after `compact_after` upserts, which bounds the number of versions a
    read has to merge.

    If `bucket_by` is set, rows are hash-partitioned on those columns into `buckets` directories, so key lookups can
    prune partitions. The columns must be determined by the key. Neither setting may change once the table exists.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        keys: Sequence[str],
        precedence: Sequence[str] = (VERSION_COLUMN,),
        compact_after: int = 16,
        bucket_by: Sequence[str] = (),
        buckets: int = 16,
    ):
        super().__init__(spark, location)
        self.keys = keys
        self.precedence = precedence
        self.compact_after = compact_after
        self.bucket_by = list(bucket_by)
        self.buckets = buckets

    @staticmethod
    def is_at(spark: SparkSession, location: str) -> bool:
        """Return whether `location` holds a keyed table, whose versions are deltas rather than full snapshots."""
        return _KEYED_MARKER in files.list_names(spark, location)

    def upsert(self, rows: DataFrame, tag: str = "") -> bool:
        """Upsert `rows`, which must have unique keys. Return False if `tag` was already committed."""
        files.make_folder(self.spark, files.join(self.versions.location, _KEYED_MARKER))
        partition_by = [BUCKET] if self.bucket_by else []
        written = self._write(self._bucketed(rows), tag, partition_by)
        if len(self._live()) > self.compact_after:
            with self.versions.create(_COMPACTED_TAG) as folder:
                write_parquet(self._bucketed(self.read()), folder, partition_by)
        return written

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Read the current row for each key, optionally limited to rows matching `only` on the `bucket_by` columns."""
        return self._winners(
            None if only is None else self._buckets_of(only), only
        ).drop(BUCKET)

    def read_buckets(self, buckets: Sequence[int]) -> DataFrame:
        """Read the current row for each key in the given buckets, including the `bucket` column."""
        return self._winners(buckets, None)

    def buckets_written(self, tag: str) -> list[int]:
        """Return the buckets updated by the committed write with this tag."""
        folder = next(
            version.path for version in reversed(self._finished()) if version.tag == tag
        )
        name_parts = [
            name.partition("=") for name in files.list_names(self.spark, folder)
        ]
        return [int(value) for column, _, value in name_parts if column == BUCKET]

    def superseded(self) -> list[Version]:
        """Return the versions older than the last compaction, which a retention job may delete."""
        return self._finished()[: -len(self._live())]

    def _live(self) -> list[Version]:
        committed = self._finished()
        start = max(
            (
                index
                for index, version in enumerate(committed)
                if version.tag == _COMPACTED_TAG
            ),
            default=0,
        )
        return committed[start:]

    def _winners(
        self, buckets: Sequence[int] | None, only: DataFrame | None
    ) -> DataFrame:
        live_versions = self._live()
        rows = read_versions(self.spark, live_versions)
        if buckets is not None:
            rows = rows.filter(F.col(BUCKET).isin(list(buckets)))
        if only is not None:
            rows = rows.join(
                only.select(*self.bucket_by).distinct(), self.bucket_by, "semi"
            ).select(*rows.columns)
        if len(live_versions) > 1:
            rows = latest_per_key(rows, self.keys, self.precedence)
        return rows.drop(VERSION_COLUMN)

    def _buckets_of(self, rows: DataFrame) -> list[int]:
        return [
            bucket for (bucket,) in rows.select(self._bucket()).distinct().collect()
        ]

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.bucket_by), F.lit(self.buckets)).cast("int")

    def _bucketed(self, rows: DataFrame) -> DataFrame:
        return (
            rows.withColumn(BUCKET, self._bucket()).hint("rebalance", BUCKET)
            if self.bucket_by
            else rows
        )
