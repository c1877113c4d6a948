"""Checkpoint and stage intermediate results on shared storage so that they survive executor loss."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from regionrisk.errors import ConfigurationError
from regionrisk.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scratch_folder_lock = threading.Lock()


def get_scratch_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting it on the SparkContext if needed.

    The folder may only be left unset in local mode, which falls back to a temporary folder that
    is deleted on process exit.
    """
    sc = spark.sparkContext
    with _scratch_folder_lock:
        current_folder = sc.getCheckpointDir() or ""
        folder = (
            spark.conf.get(CHECKPOINT_DIR_KEY, None)
            or current_folder
            or _get_temp_folder(sc.master)
        )
        filesystem, path = files.resolve_path(spark, folder)
        if not f"{current_folder}/".startswith(
            f"{filesystem.makeQualified(path).toString()}/"
        ):
            sc.setCheckpointDir(folder)
    return folder


def _get_temp_folder(master: str) -> str:
    if not master.startswith("local"):
        raise ConfigurationError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    temp_folder = tempfile.mkdtemp(prefix="regionrisk-")
    atexit.register(shutil.rmtree, temp_folder, ignore_errors=True)
    return temp_folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch folder."""
    return files.join(get_scratch_folder(spark), f"{prefix}-{uuid.uuid4().hex}")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows`, so that it is computed once and its lineage is truncated."""
    get_scratch_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def staged(
    spark: SparkSession, rows: DataFrame, partition_by: Sequence[str] = ()
) -> Iterator[DataFrame]:
    """Stage `rows` as Parquet, yield it read back through `spark`, and delete the files on exit."""
    staging_folder = new_scratch_path(spark, "staged")
    rows.write.partitionBy(*partition_by).parquet(staging_folder)
    try:
        yield spark.read.schema(rows.schema).parquet(staging_folder)
    finally:
        filesystem, path = files.resolve_path(spark, staging_folder)
        filesystem.delete(path, True)


def checkpoint_with_size_stats(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` with file-based size statistics, for DataFrames carried between loop iterations.

    A plain `checkpoint` inherits its plan's size estimate, in which joins multiply their input sizes. The estimate's
    digit count then grows exponentially with each iteration, until query planning alone runs out of memory.
    """
    with staged(rows.sparkSession, rows) as staged_df:
        return checkpoint(staged_df)
