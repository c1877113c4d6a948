"""Readers for the Parquet tables of a corpus, which are stored in one directory.

- `documents`: doc_id, text, lang, source, n_chars
- `benchmark`: item_id, text
- `pages`: page_id, url
- `embeddings`: vec_id, embedding, label
"""

from pyspark.sql import DataFrame, SparkSession

from regionrisk.errors import MissingInputError
from regionrisk.sources import files
from regionrisk.sources.inputs import table_location

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 << 20

# Default Parquet row group size. A file up to this size may be a single row group, which only one task can read.
_ROW_GROUP_BYTES = 128 << 20


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a corpus table, raising `MissingInputError` if it does not exist."""
    location = table_location(tables_dir, name)
    if not files.exists(spark, location):
        raise MissingInputError(f"table {name} not found at {location}")
    return spark.read.parquet(location)


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the documents table, repartitioning a single small file so that heavy text processing uses all cores."""
    limit_arrow_batch_size(spark)
    docs = read_table(spark, tables_dir, "documents")
    location = table_location(tables_dir, "documents")
    if (
        files.is_file(spark, location)
        and files.size(spark, location) <= _ROW_GROUP_BYTES
    ):
        return docs.repartition(spark.sparkContext.defaultParallelism)
    return docs


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, since texts can be long, unless the session already sets a limit."""
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, ARROW_BATCH_BYTES)
