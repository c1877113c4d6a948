"""JSON formats for consumers outside Spark: JSON Lines and keyed JSON documents."""

import json

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from regionrisk.errors import InvalidInputError
from regionrisk.sources import files
from regionrisk.sources.scratch import checkpoint

KEEP_NULLS_OPTIONS = {"ignoreNullFields": "false"}

TARGET_DOCUMENT_BYTES = 16 * 1024 * 1024

# monotonically_increasing_id() stores the row's index within its partition in these low bits, and the partition ID above.
_POSITION_BITS = 33


def write_records(df: DataFrame, folder: str) -> None:
    """Write `df` as JSON Lines to a new folder."""
    df.write.options(**KEEP_NULLS_OPTIONS).json(folder)


def write_keyed_json(
    df: DataFrame,
    key: str,
    value: Column,
    folder: str,
    document_bytes: int = TARGET_DOCUMENT_BYTES,
) -> None:
    """Write `{key: value, ...}` documents to a new folder, preserving row order.

    A JSON document has to be parsed in full, so the entries are split across files of about
    `document_bytes`, each a complete object. Each entry is written as one line of text, with the braces added
    to the first and last line of each file, so no document is ever held in memory.
    """
    spark = df.sparkSession
    entry_json = F.to_json(F.create_map(key, value), KEEP_NULLS_OPTIONS).alias("entry")
    entries_df = checkpoint(
        df.select(entry_json, F.monotonically_increasing_id().alias("serial"))
    )
    partition_id = F.shiftright("serial", _POSITION_BITS)
    row_index = F.col("serial") % (1 << _POSITION_BITS)
    partition_stats = (
        entries_df.groupBy(partition_id)
        .agg(F.max("serial"), F.avg(F.octet_length("entry")))
        .collect()
    )
    rows_per_file = max(
        int(
            document_bytes
            / max((avg_bytes for *_, avg_bytes in partition_stats), default=1)
        ),
        1,
    )

    is_first_in_file = row_index % rows_per_file == 0
    is_last_in_file = (row_index % rows_per_file == rows_per_file - 1) | F.col(
        "serial"
    ).isin([max_id for _, max_id, _ in partition_stats])
    entry_body = F.substring("entry", F.lit(2), F.length("entry") - 2)
    line = F.concat(
        F.when(is_first_in_file, "{").otherwise(""),
        entry_body,
        F.when(is_last_in_file, "}").otherwise(","),
    )
    staging_folder = files.join(folder, "_text")
    entries_df.select(line).write.option("maxRecordsPerFile", rows_per_file).text(
        staging_folder, compression="none"
    )
    for name in _list_document_names(spark, staging_folder):
        if files.size(spark, files.join(staging_folder, name)):
            files.move(
                spark,
                files.join(staging_folder, name),
                files.join(folder, f"{name.removesuffix('.txt')}.json"),
            )
    if not partition_stats:
        files.create_text(spark, files.join(folder, "part-empty.json"), "{}")


def read_keyed_json(spark: SparkSession, folder: str, value_type: str) -> DataFrame:
    """Read keyed JSON documents as `entry_no`, `key` and `value`. A malformed or empty file fails the read.

    `entry_no` sorts in write order: by file, then by position in the file. Executors parse the documents in
    Python because `from_json` rejects the whole document if any key exceeds 50,000 characters.
    """
    # Spark silently skips zero-byte files, so check for them explicitly.
    for path in [
        files.join(folder, name) for name in _list_document_names(spark, folder)
    ] or [folder]:
        if not files.size(spark, path):
            raise InvalidInputError(f"{path} is empty and so not a JSON document")
    schema = StructType.fromDDL(
        f"file string, place bigint, key string, value {value_type}"
    )
    arrow_schema = to_arrow_schema(schema)

    def parse_batches(batches):
        for batch in batches:
            for file_name, text in zip(*batch.columns):
                document = json.loads(text.as_py())
                columns = [
                    [file_name.as_py()] * len(document),
                    range(len(document)),
                    document,
                    document.values(),
                ]
                yield pa.record_batch(
                    [list(column) for column in columns], schema=arrow_schema
                )

    entries_df = (
        spark.read.text(folder, wholetext=True)
        .select("_metadata.file_name", "value")
        .mapInArrow(parse_batches, schema)
    )
    # Part numbers are zero-padded to only five digits, so sort by name length first.
    sort_key = F.struct(F.length("file").alias("name_length"), "file", "place")
    return entries_df.select(sort_key.alias("entry_no"), "key", "value")


def _list_document_names(spark: SparkSession, folder: str) -> list[str]:
    return [
        name
        for name in files.list_names(spark, folder)
        if not name.startswith(("_", "."))
    ]
