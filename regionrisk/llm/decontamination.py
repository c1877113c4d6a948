"""Detect benchmark contamination in training documents.

Benchmark items are indexed with BM25, and every passage of every document is used as a query. BM25 ignores word
order, so each candidate is then verified by the n-gram overlap of its question and answer with the surrounding text.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from regionrisk.llm.arrays import (
    to_list_array,
    lengths_to_bounds,
    lengths_to_row_indices,
    concat_ranges,
)
from regionrisk.llm.bm25 import Bm25Index, CollectionStats
from regionrisk.llm.frames import (
    DOC_KEY_COLUMNS,
    select_with_doc_key,
    doc_key_columns,
    kernel_column,
    unique_column_name,
    sanitized_text,
    join_results,
)
from regionrisk.llm.words import CaseFolder, split_words
from regionrisk.sources.scratch import checkpoint

# Bytes of item text per index, which is shipped to every task. Larger benchmarks are sharded, one pass per shard.
INDEX_BYTES = 16 << 20

_LEAKS_SCHEMA = "array<struct<item_id long, score double, question_overlap double, answer_overlap double, start int, end int>>"


@dataclass(frozen=True)
class ContaminationConfig:
    """Thresholds for flagging a benchmark item as leaked.

    Passages are sliding windows of `2 * stride` words that start every `stride` words. Items are indexed in chunks
    of at most `stride` words, so each chunk of a leak is fully contained in some passage. Chunks of a long item
    overlap so that any `enough_words` consecutive words contain a full chunk, which scores 1. A chunk is retrieved
    when it reaches `min_score` of its maximum BM25 score. Overlap is the fraction of words covered by n-grams of
    `run_words` words that also occur in the document. For a long question or answer, `enough_words` matched words
    suffice regardless of that fraction. Set `min_answer_overlap` to 0 to detect question-only leaks. Items shorter
    than `min_item_words` are ignored because matching them is not evidence of a leak.
    """

    stride: int = 64
    min_score: float = 0.45
    run_words: int = 4
    min_question_overlap: float = 0.5
    min_answer_overlap: float = 0.5
    enough_words: int = 50
    min_item_words: int = 5


def parse_benchmark_items(benchmark: DataFrame) -> DataFrame:
    """Split each item's `text` into `question` and `answer`. The answer is whatever follows the last question mark."""
    text = sanitized_text()
    answer = F.when(text.contains("?"), F.substring_index(text, "?", -1)).otherwise("")
    question = F.left(text, F.length(text) - F.length(answer))
    return benchmark.select(
        "item_id", question.alias("question"), answer.alias("answer")
    )


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Add `leaks` and `contaminated` columns, given `items` with an integer `item_id`, a `question` and an `answer`.

    Each leak holds the item ID, its BM25 score, both overlaps, and the `start` and `end` character offsets of the
    match. An item is reported once, at its best match, with ties going to the earliest. An empty or null question or
    answer has a null overlap and is not required to match. `leaks` is empty if the text is null or empty, or if there
    are no items. Items are deduplicated, and each row of `docs` is evaluated independently.
    """
    leaks_df = _with_leaks(docs, items, config, index_bytes, "leaks")
    return leaks_df.withColumn("contaminated", F.size("leaks") > 0)


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Return the rows in which `find_leaks` detects no leaks, with their columns unchanged."""
    leaks_col = unique_column_name(docs, "leaks")
    return (
        _with_leaks(docs, items, config, index_bytes, leaks_col)
        .filter(F.size(leaks_col) == 0)
        .drop(leaks_col)
    )


def _with_leaks(
    docs: DataFrame,
    items: DataFrame,
    config: ContaminationConfig,
    index_bytes: int,
    output_col: str,
) -> DataFrame:
    text_cols = [
        sanitized_text(column).alias(column) for column in ("question", "answer")
    ]
    items = items.select(F.col("item_id").cast("long"), *text_cols).distinct()
    total_bytes = (
        items.agg(
            F.sum(F.octet_length("question") + F.octet_length("answer") + 8)
        ).first()[0]
        or 0
    )
    if total_bytes <= index_bytes:
        return docs.withColumn(output_col, _leaks_column(items.collect(), config))

    num_shards = math.ceil(total_bytes / index_bytes)
    shard = F.pmod(F.xxhash64(*items.columns), F.lit(num_shards))
    get_shard_stats = _compute_collection_stats(items, shard, config)
    shard_dfs = []
    for shard_id in range(num_shards):
        leaks = _leaks_column(
            items.filter(shard == shard_id).collect(), config, get_shard_stats(shard_id)
        )
        shard_dfs.append(
            checkpoint(select_with_doc_key(docs, F.explode(leaks).alias("leak")))
        )
    leaks_df = (
        reduce(DataFrame.union, shard_dfs)
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(F.collect_set("leak").alias("leaks"))
    )

    def build_output(match: Column) -> Column:
        return F.struct(
            F.coalesce(F.sort_array(match["leaks"]), F.array()).alias(output_col)
        )

    return join_results(docs, doc_key_columns(), leaks_df, build_output)


def _compute_collection_stats(
    items: DataFrame, shard: Column, config: ContaminationConfig
) -> Callable[[int], CollectionStats]:
    """Compute BM25 statistics over all item chunks and return a function that collects them for one shard's terms."""

    def chunk_texts(texts: pa.Array, fold: CaseFolder) -> pa.Array:
        words = split_words(texts.to_pylist(), fold)
        item_indices, hashes, lengths = _entries(words.hashes, words.bounds, config)
        chunks = to_list_array(lengths_to_bounds(lengths), hashes.view(np.int64))
        return to_list_array(
            lengths_to_bounds(np.bincount(item_indices, minlength=len(texts))), chunks
        )

    text = F.concat_ws("\n", "question", "answer")
    chunks = kernel_column(
        text, lambda: partial(chunk_texts, fold=CaseFolder()), "array<array<long>>"
    )
    chunks_df = items.select(shard.alias("share"), F.explode(chunks).alias("words"))
    num_chunks, mean_length = chunks_df.agg(
        F.count("*"), F.avg(F.size("words"))
    ).first()
    terms_df = chunks_df.select(
        "share", F.explode(F.array_distinct("words")).alias("word")
    )
    terms_df = checkpoint(
        terms_df.groupBy("word").agg(
            F.count("*").alias("holders"), F.collect_set("share").alias("shares")
        )
    )

    def get_shard_stats(shard_id: int) -> CollectionStats:
        terms = (
            terms_df.filter(F.array_contains("shares", shard_id))
            .drop("shares")
            .toArrow()
        )
        return CollectionStats(
            num_chunks,
            mean_length,
            terms["word"].to_numpy().view(np.uint64),
            terms["holders"].to_numpy(),
        )

    return get_shard_stats


def _leaks_column(
    items: Sequence[Row],
    config: ContaminationConfig,
    whole: CollectionStats | None = None,
) -> Column:
    benchmark = _BenchmarkIndex(items, config, whole)
    if benchmark.index is None:
        return F.array().cast(_LEAKS_SCHEMA)
    return F.sort_array(
        kernel_column(
            sanitized_text(),
            lambda: partial(benchmark.leaks_in, fold=CaseFolder()),
            _LEAKS_SCHEMA,
        )
    )


def _entries(
    words: np.ndarray, bounds: np.ndarray, config: ContaminationConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split items into chunks for indexing. Return the chunks' item indices, concatenated words and lengths."""
    # Any span of `chunk_size + step - 1` words contains a full chunk, regardless of where it starts.
    min_span = max(config.enough_words, 1)
    chunk_size = min(min_span - min_span // 3, config.stride)
    step = min(min_span - chunk_size + 1, chunk_size)

    lengths = np.diff(bounds)
    chunk_sizes = np.where(lengths <= min(min_span, config.stride), lengths, chunk_size)
    chunk_counts = np.where(
        lengths >= max(config.min_item_words, 1), 1 - (chunk_sizes - lengths) // step, 0
    )
    item_indices = lengths_to_row_indices(chunk_counts)
    starts = bounds[item_indices] + np.minimum(
        concat_ranges(0, chunk_counts) * step, (lengths - chunk_sizes)[item_indices]
    )
    return (
        item_indices,
        words[concat_ranges(starts, chunk_sizes[item_indices])],
        chunk_sizes[item_indices],
    )


class _BenchmarkIndex:
    """BM25 index over benchmark items. Tokenized rows `2i` and `2i + 1` are the question and answer of item `i`."""

    def __init__(
        self,
        items: Sequence[Row],
        config: ContaminationConfig,
        whole: CollectionStats | None = None,
    ):
        # Sort by length: entries of similar length have similar impact scores, which keeps block-max bounds tight.
        items = sorted(items, key=lambda item: len(item.question) + len(item.answer))
        words = split_words(
            [text for item in items for text in (item.question, item.answer)],
            CaseFolder(),
        )
        self.rules = config
        self.ids = [item.item_id for item in items]
        self.words = words.hashes
        self.bounds = words.bounds

        self.item_of_entry, entry_words, lengths = _entries(
            self.words, self.bounds[::2], config
        )
        self.index = (
            Bm25Index(entry_words, lengths, whole=whole) if len(lengths) else None
        )

    def leaks_in(self, texts: pa.Array, fold: CaseFolder) -> pa.Array:
        words = split_words(texts.to_pylist(), fold)
        best_matches = [{} for _ in range(len(texts))]
        # Verify each (passage, item) pair once, using the score of its best chunk.
        scores = {
            hit[:3]: hit[3]
            for hit in sorted(self._retrieve(words.hashes, words.bounds))
        }
        for (text_idx, start, item_idx), score in scores.items():
            item_length = self.bounds[2 * item_idx + 2] - self.bounds[2 * item_idx]
            context_start = max(start - item_length, words.bounds[text_idx])
            context_end = min(
                start + 2 * self.rules.stride + item_length, words.bounds[text_idx + 1]
            )
            if verified := self._verify(
                item_idx, words.hashes[context_start:context_end].tolist()
            ):
                overlaps, positions = verified
                quality = (sum(overlap or 0 for overlap in overlaps), score)
                if (
                    item_idx not in best_matches[text_idx]
                    or quality > best_matches[text_idx][item_idx][0]
                ):
                    offsets = (
                        words.starts[context_start + min(positions)],
                        words.ends[context_start + max(positions)],
                    )
                    span = [
                        int(offset - words.text_starts[text_idx]) for offset in offsets
                    ]
                    best_matches[text_idx][item_idx] = quality, (
                        self.ids[item_idx],
                        score,
                        *overlaps,
                        *span,
                    )
        score_fields = dict.fromkeys(
            ("score", "question_overlap", "answer_overlap"), pa.float64()
        )
        leak_type = pa.struct(
            {
                "item_id": pa.int64(),
                **score_fields,
                "start": pa.int32(),
                "end": pa.int32(),
            }
        )
        return pa.array(
            [[leak for _, leak in matches.values()] for matches in best_matches],
            pa.list_(leak_type),
        )

    def _retrieve(
        self, words: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[int, int, int, float]]:
        """Yield (text index, passage start, item index, score) for every BM25 hit."""
        stride = self.rules.stride
        lengths = np.diff(bounds)
        passage_counts = np.maximum(-(-lengths // stride) - 1, lengths > 0)
        text_indices = lengths_to_row_indices(passage_counts)
        starts = bounds[text_indices] + concat_ranges(0, passage_counts) * stride
        ends = np.minimum(starts + 2 * stride, bounds[text_indices + 1])
        for passages, entries, scores in self.index.search(
            self.index.terms_of(words), starts, ends, self.rules.min_score
        ):
            columns = (
                text_indices[passages],
                starts[passages],
                self.item_of_entry[entries],
                scores.round(6),
            )
            yield from zip(*[column.tolist() for column in columns])

    def _verify(
        self, item_idx: int, context_words: list[int]
    ) -> tuple[list[float | None], list[int]] | None:
        """Return the question and answer overlaps and matched word positions, or None if either overlap is too low."""
        overlaps, positions = [], []
        for row, min_overlap in enumerate(
            (self.rules.min_question_overlap, self.rules.min_answer_overlap),
            2 * item_idx,
        ):
            item_words = self.words[self.bounds[row] : self.bounds[row + 1]].tolist()
            matches = _match_ngram_positions(
                item_words, context_words, min(self.rules.run_words, len(item_words))
            )
            overlaps.append(len(matches) / len(item_words) if item_words else None)
            if (
                item_words
                and overlaps[-1] < min_overlap
                and len(matches) < self.rules.enough_words
            ):
                return None
            positions += matches.values()
        return (overlaps, positions) if positions else None


def _match_ngram_positions(
    item_words: list[int], context_words: list[int], n: int
) -> dict[int, int]:
    """Map positions in `item_words` to positions in `context_words` for all words covered by a shared n-gram."""

    def enumerate_ngrams(words: list[int]) -> list[tuple[int, tuple[int, ...]]]:
        return list(enumerate(zip(*[words[offset:] for offset in range(n)])))

    first_pos = {ngram: pos for pos, ngram in reversed(enumerate_ngrams(context_words))}
    return {
        pos + i: first_pos[ngram] + i
        for pos, ngram in enumerate_ngrams(item_words)
        if ngram in first_pos
        for i in range(n)
    }
