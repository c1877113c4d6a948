"""Shared Spark helpers for the operators: document keys, and wrappers that run Arrow kernels as UDFs."""

from collections import deque
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from itertools import islice
from threading import Event

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regionrisk.llm.arrays import lengths_to_bounds, chunk_ranges

DOC_KEY_COLUMNS = ("doc", "content")

# Replaces a null ID so that the document can be joined and sorts last.
_NULL_ID_SENTINEL = 2**63 - 1

DEFAULT_CHUNK_SIZE = 1 << 20

Batch = pa.Array | pa.RecordBatch
Kernel = Callable[[Batch], Batch]


def sanitized_text(column: str = "text") -> Column:
    """Return the column as a string, replacing null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def doc_key_columns() -> dict[str, Column]:
    """Return the composite key expressions used to identify and order documents."""
    return {
        "doc": F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID_SENTINEL)),
        "content": F.xxhash64(sanitized_text()),
    }


def select_with_doc_key(docs: DataFrame, *columns: Column) -> DataFrame:
    """Select the document key columns, followed by `columns`."""
    return docs.select(
        *[expr.alias(name) for name, expr in doc_key_columns().items()], *columns
    )


def doc_id_from_key(doc_key: Column) -> Column:
    """Recover `doc_id` from the key's `doc` column, mapping the sentinel back to null."""
    return F.nullif(doc_key, F.lit(_NULL_ID_SENTINEL))


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Prefix `name` with an underscore, then append underscores until it collides with no column of `rows`."""
    existing_names = {column.lower() for column in rows.columns}
    name = f"_{name}"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a top-level column, replacing any existing column of the same name."""
    temp_col = unique_column_name(rows, "record")
    rows = rows.withColumn(temp_col, struct_col)
    return rows.withColumns(
        {
            field: F.col(temp_col)[field]
            for field in rows.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def join_results(
    rows: DataFrame,
    keys: Mapping[str, Column],
    results_df: DataFrame,
    build_output: Callable[[Column], Column],
) -> DataFrame:
    """Left join `results_df` on `keys` and add the fields of `build_output(match)`, where `match` is null if unmatched.

    `results_df` must be unique on the keys. The join key is a single struct, so both sides come directly from a
    shuffle and adaptive query execution can split partitions skewed by heavily duplicated rows.
    """
    key_col = unique_column_name(rows, "key")
    match_col = unique_column_name(rows, "finding")
    keyed_df = rows.withColumn(
        key_col, F.struct(*[expr.alias(name) for name, expr in keys.items()])
    )
    packed_df = results_df.select(
        F.struct(*keys).alias(key_col),
        F.struct(*results_df.drop(*keys).columns).alias(match_col),
    )
    return with_struct_fields(
        keyed_df.join(packed_df, key_col, "left"), build_output(F.col(match_col))
    ).drop(key_col, match_col)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` references it inside a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def constant_array(numbers: Iterable[float], element_type: str) -> Column:
    """Build an array literal from one or more numbers, sent to the JVM as one string to avoid a call per element."""
    return F.split(F.lit(",".join(map(str, numbers))), ",").cast(
        f"array<{element_type}>"
    )


def kernel_column(
    values: Column,
    start: Callable[[], Kernel],
    result_type: str,
    portion: int = DEFAULT_CHUNK_SIZE,
) -> Column:
    """Apply an Arrow kernel to a column of strings, lists, or structs with a `text` field.

    Each task calls `start` once to create the kernel, then passes it Arrow arrays of about `portion`
    bytes or elements, so that its working memory is independent of the session's batch size.
    """

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return run_kernel(start(), batches, portion)

    return F.arrow_udf(apply_kernel, result_type)(values)


def kernel_rows(
    rows: DataFrame,
    start: Callable[[], Kernel],
    schema: str,
    portion: int = DEFAULT_CHUNK_SIZE,
) -> DataFrame:
    """Like `kernel_column`, for a kernel that maps rows with a `text` or `embedding` column to any number of rows."""
    return rows.mapInArrow(
        lambda batches: run_kernel(start(), batches, portion), schema
    )


def split_batch(batch: Batch, chunk_size: int = DEFAULT_CHUNK_SIZE) -> Iterator[Batch]:
    """Split a batch into slices of about `chunk_size` text bytes or list elements each."""
    if isinstance(batch, pa.ListArray | pa.LargeListArray):
        lengths = batch.value_lengths()
    elif isinstance(batch, pa.StructArray):
        lengths = pc.binary_length(batch.field("text"))
    elif isinstance(batch, pa.RecordBatch) and "text" not in batch.column_names:
        lengths = batch["embedding"].value_lengths()
    else:
        lengths = pc.binary_length(
            batch["text"] if isinstance(batch, pa.RecordBatch) else batch
        )
    return (
        batch[start:end]
        for start, end in chunk_ranges(
            lengths_to_bounds(lengths.fill_null(0).to_numpy() + 1), chunk_size
        )
    )


def run_kernel(
    kernel: Kernel, batches: Iterator[Batch], portion: int, patience: float = 1.0
) -> Iterator[Batch]:
    """Yield the kernel's result for each chunk, prefetching one batch every `patience` seconds while a send is blocked.

    A Python worker and its JVM share one TCP connection. If large results are sent while the input buffer is full,
    their ACKs can be dropped along with the excess input, and both sides deadlock unless the worker keeps reading.
    """
    prefetched = deque()

    def prefetch(sent: Event) -> None:
        while not sent.wait(patience):
            prefetched.extend(islice(batches, 1))

    with ThreadPoolExecutor(1) as pool:
        while (
            batch := prefetched.popleft() if prefetched else next(batches, None)
        ) is not None:
            for result in map(kernel, split_batch(batch, portion)):
                prefetch_future = pool.submit(prefetch, sent := Event())
                try:
                    yield result
                finally:
                    sent.set()
                prefetch_future.result()
