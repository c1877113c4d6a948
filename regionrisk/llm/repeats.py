"""Deduplicate passages by hashing lines or paragraphs, keeping only the first occurrence.

Each unit (line or paragraph) is normalized to its lowercase words and hashed. Digests are grouped across the
whole corpus, and the earliest occurrence in each group is kept.

A passage pasted into the middle of a line shares no complete line with its source, so long units can be hashed
as overlapping shingles. Shingle boundaries are content-defined (Schleimer, Wilkerson and Aiken, "Winnowing",
SIGMOD 2003), so identical passages produce identical shingles regardless of their position.
"""

import re
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regionrisk.errors import InvalidInputError
from regionrisk.llm.arrays import (
    lengths_to_row_indices,
    concat_ranges,
    run_bounds,
    run_start_mask,
    span_hashes,
)
from regionrisk.llm.frames import (
    DOC_KEY_COLUMNS,
    DEFAULT_CHUNK_SIZE,
    select_with_doc_key,
    doc_key_columns,
    kernel_column,
    kernel_rows,
    sanitized_text,
    join_results,
)
from regionrisk.llm.words import CaseFolder, Words, split_words

# Delimiter regex for each unit type.
UNIT_BREAKS = {"line": r"\n", "paragraph": r"\n\s*\n"}

_ORDER = ("rank", *DOC_KEY_COLUMNS)
_UNIT_SCHEMA = "rank double, doc long, content long, digest long, salt int, first int, words int, whole boolean"
_RESULT_SCHEMA = (
    "text string, removed_spans array<struct<start int, end int>>, removed_chars long"
)


def remove_repeats(
    docs: DataFrame,
    unit: str = "line",
    piece_words: int | None = 12,
    min_words: int = 28,
    rank: Column | None = None,
    every_unit: bool = False,
) -> DataFrame:
    """Remove duplicate passages from `text`, and add `removed_spans` and `removed_chars`.

    Each span holds zero-based `start` and exclusive `end` character offsets into the original text.
    Occurrences are ordered by ascending numeric `rank` (nulls last), then document order, then position in the
    text, so duplicates within a document are removed too. Adjacent duplicate units are merged into one span,
    including the delimiters between them. A span is removed only if it has at least `min_words` words, which
    preserves common phrases. With `every_unit`, a fully duplicated unit is removed regardless of its length.

    A `unit` longer than `piece_words` is hashed as shingles of that length; None hashes whole units. If a passage
    starts or ends inside a unit, fewer than `piece_words` words remain at that end. The defaults therefore
    detect every duplicate passage of 50 words or more.

    Null text is returned as an empty string, and text without words is unchanged. Duplicate input rows are not
    deduplicated against each other.
    """
    if unit not in UNIT_BREAKS:
        raise InvalidInputError(f"unit must be one of {', '.join(UNIT_BREAKS)}")
    breaks = UNIT_BREAKS[unit]
    null_rank = F.lit(float("inf"))
    rank_col = (
        F.lit(0.0)
        if rank is None
        else F.coalesce(F.nanvl(rank.cast("double"), null_rank), null_rank)
    )

    whole_below = min_words if every_unit else 0
    hash_units = partial(
        _unit_digests,
        fold=CaseFolder(),
        breaks=breaks,
        piece_words=piece_words,
        whole_below=whole_below,
    )
    # Salts depend on the batch, so sort to ensure a retried task builds the same batches for any input order.
    texts = select_with_doc_key(
        docs, rank_col.alias("rank"), sanitized_text().alias("text")
    ).sortWithinPartitions(*_ORDER)
    units = kernel_rows(texts, lambda: hash_units, _UNIT_SCHEMA, 2 * DEFAULT_CHUNK_SIZE)
    occurrence_rank = F.rank().over(
        Window.partitionBy("digest", "salt").orderBy(*_ORDER, "first")
    )
    duplicates = units.withColumn("place", occurrence_rank).filter(
        (F.col("salt") > 0) | (F.col("place") > 1)
    )
    duplicates_by_doc = duplicates.groupBy(*DOC_KEY_COLUMNS).agg(
        F.collect_set(F.struct("first", "words", "whole")).alias("units"),
        ((F.sum("words") >= min_words) | F.bool_or("whole")).alias("enough"),
    )

    strip_spans = partial(
        _strip_repeated_spans, fold=CaseFolder(), breaks=breaks, min_words=min_words
    )

    def build_result(doc_duplicates: Column) -> Column:
        marked = F.struct(
            sanitized_text().alias("text"), doc_duplicates["units"].alias("units")
        )
        return kernel_column(marked, lambda: strip_spans, _RESULT_SCHEMA)

    return join_results(
        docs, doc_key_columns(), duplicates_by_doc.filter("enough"), build_result
    )


def _unit_digests(
    batch: pa.RecordBatch,
    fold: CaseFolder,
    breaks: str,
    piece_words: int | None,
    whole_below: int,
) -> pa.RecordBatch:
    """Hash a sorted batch into one row per unit: document key, digest, `first` word index and `words` count.

    `salt` is the occurrence index of a digest within the batch. Only salt 0 can be the first occurrence globally.
    Each batch contributes at most one row per (digest, salt) group, which limits skew from frequent units.

    A unit with fewer than `whole_below` words gets a row flagged `whole`, whose digest matches only identical units.
    """
    batch = batch.filter(run_start_mask(*[batch[name].to_numpy() for name in _ORDER]))
    texts = batch["text"].to_pylist()
    words = split_words(texts, fold)
    unit_bounds = np.unique(
        np.searchsorted(words.starts, _unit_boundaries(texts, words, breaks)[0])
    )
    starts, ends = _select_hash_spans(words.hashes, unit_bounds, piece_words)
    starts, ends, is_whole = _add_short_units(
        starts, ends, unit_bounds, piece_words, whole_below
    )

    digests = span_hashes(words.hashes, starts, ends).view(np.int64) ^ is_whole
    order = np.argsort(digests, kind="stable")
    salts = np.empty(len(digests), dtype=np.int32)
    salts[order] = concat_ranges(0, np.diff(run_bounds(digests[order])))
    doc_indices = lengths_to_row_indices(np.diff(np.searchsorted(starts, words.bounds)))
    doc_columns = {name: batch[name].take(doc_indices) for name in _ORDER}
    span_columns = {
        "first": (starts - words.bounds[doc_indices]).astype(np.int32),
        "words": (ends - starts).astype(np.int32),
    }
    return pa.record_batch(
        {
            **doc_columns,
            "digest": digests,
            "salt": salts,
            **span_columns,
            "whole": is_whole,
        }
    )


def _unit_boundaries(
    texts: Sequence[str], words: Words, breaks: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end character offsets of each unit. The starts include a final end-of-input sentinel."""
    starts, ends = [0], []
    for text, offset in zip(texts, words.text_starts.tolist()):
        for end, start in [
            *(delimiter.span() for delimiter in re.finditer(breaks, text)),
            (len(text), len(text) + 1),
        ]:
            ends.append(offset + end)
            starts.append(offset + start)
    return np.array(starts), np.array(ends)


def _select_hash_spans(
    hashes: np.ndarray, unit_bounds: np.ndarray, size: int | None
) -> tuple[np.ndarray, np.ndarray]:
    """Select the word ranges to hash by winnowing.

    A long unit yields a shingle at each end, plus one starting at the minimum hash of each window of `size` words.
    """
    if size is None:
        return unit_bounds[:-1], unit_bounds[1:]
    lengths = np.diff(unit_bounds)
    positions = np.arange(len(hashes))
    unit_ends = np.repeat(unit_bounds[1:], lengths)
    fits_in_unit = positions + size <= unit_ends
    # Pack the position into the low 32 bits so the sliding minimum also gives the argmin.
    window_min = (hashes << np.uint64(32)) | positions.view(np.uint64)
    width = 1
    while width < size:
        step = min(width, size - width)
        window_min = np.minimum(window_min[:-step], window_min[step:])
        width = width + step
    selected = np.zeros(len(hashes), dtype=bool)
    selected[window_min[fits_in_unit[: len(window_min)]].astype(np.uint32)] = True
    selected &= fits_in_unit
    selected[unit_bounds[:-1]] = selected[
        unit_bounds[1:] - np.minimum(lengths, size)
    ] = True
    starts = np.flatnonzero(selected)
    return starts, np.minimum(starts + size, unit_ends[starts])


def _add_short_units(
    starts: np.ndarray,
    ends: np.ndarray,
    unit_bounds: np.ndarray,
    size: int | None,
    whole_below: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge units under `whole_below` words into the shingles. Return the sorted ranges and a mask of those units."""
    is_short = np.diff(unit_bounds) < whole_below
    # A range shorter than the shingle `size` is already a whole unit, so avoid emitting it twice.
    keep_mask = ends - starts >= min(size or whole_below, whole_below)
    starts = np.append(starts[keep_mask], unit_bounds[:-1][is_short])
    ends = np.append(ends[keep_mask], unit_bounds[1:][is_short])
    order = np.argsort(starts, kind="stable")
    return starts[order], ends[order], order >= keep_mask.sum()


def _strip_repeated_spans(
    marked: pa.StructArray, fold: CaseFolder, breaks: str, min_words: int
) -> pa.Array:
    texts, duplicate_units = marked.flatten()
    results = []
    for text, units in zip(texts.to_pylist(), duplicate_units):
        spans = (
            _find_removal_spans(text, units.values, fold, breaks, min_words)
            if units.is_valid
            else []
        )
        offsets = [0, *(offset for span in spans for offset in span), len(text)]
        cleaned_text = "".join(
            text[start:end] for start, end in zip(offsets[::2], offsets[1::2])
        )
        results.append((cleaned_text, spans, len(text) - len(cleaned_text)))
    span_type = pa.struct({"start": pa.int32(), "end": pa.int32()})
    fields = {
        "text": texts.type,
        "removed_spans": pa.list_(span_type),
        "removed_chars": pa.int64(),
    }
    return pa.array(results, pa.struct(fields))


def _find_removal_spans(
    text: str, units: pa.StructArray, fold: CaseFolder, breaks: str, min_words: int
) -> list[tuple[int, int]]:
    """Return the character spans of `whole` units and of duplicate runs with at least `min_words` words.

    Spans that reach a unit boundary include the unit's leading or trailing punctuation.
    """
    words = split_words([text], fold)

    def merge_ranges(range_starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        covered = np.zeros(len(words.hashes) + 2, dtype=bool)
        covered[concat_ranges(range_starts + 1, lengths)] = True
        return np.flatnonzero(np.diff(covered)).reshape(-1, 2).T

    positions, lengths, is_whole = (
        field.to_numpy(zero_copy_only=False) for field in units.flatten()
    )
    run_starts, run_ends = merge_ranges(positions, lengths)
    remove_mask = (
        is_whole
        | (run_ends - run_starts >= min_words)[
            np.searchsorted(run_starts, positions, "right") - 1
        ]
    )
    run_starts, run_ends = merge_ranges(positions[remove_mask], lengths[remove_mask])

    unit_starts, unit_ends = _unit_boundaries([text], words, breaks)
    unit_indices = np.searchsorted(unit_starts, words.starts, "right") - 1
    is_unit_start = run_start_mask(unit_indices)
    starts = np.where(is_unit_start, unit_starts[unit_indices], words.starts)
    ends = np.where(
        np.roll(is_unit_start, -1), unit_ends[unit_indices], np.roll(words.starts, -1)
    )
    return list(zip(starts[run_starts].tolist(), ends[run_ends - 1].tolist()))
