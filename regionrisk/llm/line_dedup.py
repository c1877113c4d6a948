"""Remove boilerplate lines shared by many documents, such as menus, footers and notices. Runs entirely in the JVM.

The index is an LSM-style set of leveled, sorted runs of 128-bit line hashes and their document counts.
Each batch is aggregated, sort-merge anti-joined against the hashes already frequent in existing runs, and written
as a new run. When a level fills up, its runs are compacted into a single run at the next level.
"""

import json
import string
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regionrisk.errors import InvalidInputError
from regionrisk.llm.frames import (
    DOC_KEY_COLUMNS,
    select_with_doc_key,
    doc_key_columns,
    let,
    sanitized_text,
    join_results,
)
from regionrisk.operators.skew import lookup
from regionrisk.sources import files
from regionrisk.sources.scratch import new_scratch_path
from regionrisk.sources.versions import VersionStore

_HASH_COLUMNS = ("high", "low")
_RUN_SCHEMA = "high long, low long, documents long"
_WHITE_SPACE = " \t\n\x0b\x0c\r"
_MANIFEST = "_runs.json"


class SortedRun(NamedTuple):
    """A sorted run's compaction level and its directory within the index."""

    level: int
    folder: str


class LineIndex:
    """Incremental index of each line's document frequency, counted up to `min_documents`.

    All runs use the same number of `buckets`, so joins and compactions need no shuffle. The bucket count is
    fixed by the first batch and defaults to the session's shuffle partitions. Every step is committed
    atomically. A document must not appear in more than one batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        min_documents: int = 10,
        fanout: int = 2,
        buckets: int | None = None,
    ):
        if min_documents < 1 or fanout < 2:
            raise InvalidInputError(
                "min_documents must be at least 1 and fanout at least 2"
            )
        self.spark = spark
        self.min_documents = min_documents
        self.fanout = fanout
        self._versions = VersionStore(spark, location)
        current_version = self._versions.current()
        manifest = (
            json.loads(
                files.read_text(spark, files.join(current_version.path, _MANIFEST))
            )
            if current_version
            else {}
        )
        if manifest.get("min_documents", min_documents) != min_documents:
            raise InvalidInputError(
                f"the index at {location} counts up to {manifest['min_documents']} documents"
            )
        self.buckets = int(
            manifest.get("buckets")
            or buckets
            or spark.conf.get("spark.sql.shuffle.partitions")
        )
        self.runs = [SortedRun(*run) for run in manifest.get("runs", [])]

    def add(self, lines: DataFrame, batch_id: str) -> None:
        """Index a batch of `hash_lines` output unless `batch_id` is already indexed, then compact any full levels."""
        if not self._versions.has(f"batch-{batch_id}"):
            new_counts = (
                lines.groupBy(*_HASH_COLUMNS)
                .agg(F.count("*").alias("documents"))
                .repartition(self.buckets, *_HASH_COLUMNS)
            )
            for run in self.runs:
                new_counts = new_counts.join(
                    self._frequent_in(self._read(run)).hint("merge"),
                    list(_HASH_COLUMNS),
                    "left_anti",
                )
            self._publish(new_counts, 0, self.runs, f"batch-{batch_id}")
        while full_levels := [
            level
            for level, num_runs in Counter(run.level for run in self.runs).items()
            if num_runs >= self.fanout
        ]:
            merged = self._merge(
                [run for run in self.runs if run.level == full_levels[0]]
            )
            self._publish(
                merged,
                full_levels[0] + 1,
                [run for run in self.runs if run.level != full_levels[0]],
                "compaction",
            )

    def frequent(self) -> DataFrame:
        """Return the hashes of lines that occur in at least `min_documents` documents."""
        return self._frequent_in(self._merge(self.runs))

    def _frequent_in(self, counts: DataFrame) -> DataFrame:
        return counts.filter(F.col("documents") >= self.min_documents).select(
            *_HASH_COLUMNS
        )

    def _merge(self, runs: list[SortedRun]) -> DataFrame:
        """Sum the document counts of `runs`, merging from the newest run to the oldest and largest."""

        def merge_pair(newer: DataFrame, older: DataFrame) -> DataFrame:
            joined = newer.join(
                older.withColumnRenamed("documents", "earlier").hint("merge"),
                list(_HASH_COLUMNS),
                "full",
            )
            return joined.select(
                *_HASH_COLUMNS,
                (F.zeroifnull("documents") + F.zeroifnull("earlier")).alias(
                    "documents"
                ),
            )

        run_dfs = [self._read(run) for run in reversed(runs)]
        return (
            reduce(merge_pair, run_dfs)
            if run_dfs
            else self.spark.read.schema(_RUN_SCHEMA).parquet()
        )

    def _publish(
        self, counts: DataFrame, level: int, retained_runs: list[SortedRun], tag: str
    ) -> None:
        with self._versions.create(tag) as run_dir, self._table_name() as table:
            writer = counts.write.bucketBy(self.buckets, *_HASH_COLUMNS).sortBy(
                *_HASH_COLUMNS
            )
            writer.saveAsTable(table, "parquet", path=self._qualified(run_dir))
            runs = [*retained_runs, SortedRun(level, run_dir.rpartition("/")[2])]
            manifest = {
                "min_documents": self.min_documents,
                "buckets": self.buckets,
                "runs": runs,
            }
            files.create_text(
                self.spark, files.join(run_dir, _MANIFEST), json.dumps(manifest)
            )
        self.runs = runs

    def _read(self, run: SortedRun) -> DataFrame:
        with self._table_name() as table:
            self.spark.sql(
                f"CREATE TABLE {table} ({_RUN_SCHEMA}) USING parquet CLUSTERED BY (high, low) SORTED BY (high, low) "
                f"INTO {self.buckets} BUCKETS LOCATION {{folder}}",
                folder=self._qualified(files.join(self._versions.location, run.folder)),
            )
            return self.spark.table(table)

    def _qualified(self, directory: str) -> str:
        """Return the fully qualified URI, since a table resolves relative paths against the warehouse directory."""
        filesystem, path = files.resolve_path(self.spark, directory)
        return filesystem.makeQualified(path).toString()

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark only gets bucketing metadata from the catalog, so a run is registered as an external table while it
        is being opened or written.
        """
        name = f"line_run_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z and leave all other characters unchanged."""
    slow_path = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        slow_path
    )


def hash_lines(docs: DataFrame) -> DataFrame:
    """Return one row per document and distinct normalized line, with its hash (`high`, `low`) and `positions`.

    Lines are normalized by trimming ASCII whitespace and lowercasing A-Z. Blank lines are skipped.
    """

    def hash_line(line: Column) -> Column:
        return F.when(
            line != "",
            F.struct(
                F.xxhash64(line).alias("high"), F.xxhash64(F.lit(1), line).alias("low")
            ),
        )

    stripped = F.transform(
        F.split(sanitized_text(), "\n"), lambda line: F.btrim(line, F.lit(_WHITE_SPACE))
    )
    hashes = F.transform(F.transform(stripped, ascii_lower), hash_line)
    unique_docs = select_with_doc_key(docs, hashes.alias("hashes")).dropDuplicates(
        DOC_KEY_COLUMNS
    )
    lines = unique_docs.select(
        *DOC_KEY_COLUMNS, F.posexplode("hashes").alias("position", "hash")
    ).filter("hash IS NOT NULL")
    return lines.groupBy(*DOC_KEY_COLUMNS, "hash.high", "hash.low").agg(
        F.collect_list("position").alias("positions")
    )


def drop_lines(
    docs: DataFrame, lines: DataFrame, hashes_to_drop: DataFrame
) -> DataFrame:
    """Remove from `text` the `lines` whose hash is in `hashes_to_drop`, and add `n_lines` and `n_dropped`."""
    matched_lines = lookup(lines, hashes_to_drop, _HASH_COLUMNS, "left_semi")
    positions_by_doc = matched_lines.groupBy(*DOC_KEY_COLUMNS).agg(
        F.flatten(F.collect_list("positions")).alias("positions")
    )

    def remove_positions(doc_lines: Column, positions: Column) -> Column:
        kept_lines = F.transform(
            F.array_except(F.sequence(F.lit(0), F.size(doc_lines) - 1), positions),
            lambda i: F.get(doc_lines, i),
        )
        return F.struct(
            F.array_join(F.coalesce(kept_lines, doc_lines), "\n").alias("text"),
            F.size(doc_lines).cast("long").alias("n_lines"),
            F.coalesce(F.array_size(positions), F.lit(0))
            .cast("long")
            .alias("n_dropped"),
        )

    def build_result(match: Column) -> Column:
        return let(
            F.split(sanitized_text(), "\n"),
            lambda doc_lines: remove_positions(doc_lines, match["positions"]),
        )

    return join_results(docs, doc_key_columns(), positions_by_doc, build_result)


def remove_common_lines(
    docs: DataFrame, min_documents: int = 10, batches: int = 3
) -> DataFrame:
    """Remove from `text` every line whose normalized form occurs in at least `min_documents` documents.

    Adds `n_lines` (the count before removal) and `n_dropped`. The corpus is loaded into a new `LineIndex` in
    `batches` batches, which affects shuffle size but not the result. A null or empty text counts as one blank line
    and is returned as an empty string. A line counts once per document, and duplicate rows count as one document.
    """
    spark = docs.sparkSession
    scratch_dir = new_scratch_path(spark, "lines")
    lines = hash_lines(docs).withColumn(
        "batch", F.pmod(F.xxhash64(*DOC_KEY_COLUMNS), F.lit(batches))
    )
    lines.write.partitionBy("batch").parquet(files.join(scratch_dir, "hashes"))
    lines = spark.read.schema(lines.schema).parquet(files.join(scratch_dir, "hashes"))

    index = LineIndex(spark, files.join(scratch_dir, "index"), min_documents)
    for batch_id in range(batches):
        index.add(lines.filter(F.col("batch") == batch_id), str(batch_id))
    return drop_lines(docs, lines, index.frequent())
