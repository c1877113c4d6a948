"""Count byte-level BPE tokens using vectorized, rank-synchronous merges.

The distinct pre-tokens of a batch are stored in one ragged array of symbols. In each iteration, every sequence
merges all occurrences of its lowest-ranked pair. Sequences with no merges left are counted and leave the active set.

A sequence needs one iteration per merge rank it contains, so long sequences are expensive. Pre-tokens are therefore
first split between any two bytes that no merge can join, which does not affect the counts.
"""

import json
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionrisk.errors import InvalidInputError
from regionrisk.llm.arrays import (
    lengths_to_bounds,
    chunk_ranges,
    concat_ranges,
    row_sums,
    run_bounds,
)
from regionrisk.llm.frames import kernel_column, sanitized_text
from regionrisk.llm.pretokens import (
    CHUNK_BYTES,
    byte_to_unicode_table,
    read_vocabulary,
    split_pretokens,
    utf8_bytes,
)

_NO_MERGE = np.iinfo(np.int32).max
_SYMBOL_BATCH_SIZE = 1 << 18


@dataclass(frozen=True)
class MergeTable:
    """BPE merge rules: sorted symbol `pairs`, their `ranks`, and the merged symbol for each rank in `products`.

    `seams[a, b]` is true if any merge joins a token ending in byte `a` to a token starting with byte `b`.
    """

    byte_symbols: np.ndarray
    seams: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    products: np.ndarray
    added_tokens: tuple[str, ...]

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the number of tokens in each text."""
        segment_counts = np.ones(len(texts), dtype=np.int64)
        if self.added_tokens:
            segments = pc.split_pattern_regex(
                texts, "|".join(map(re.escape, self.added_tokens))
            )
            texts = segments.flatten()
            segment_counts = segments.value_lengths().to_numpy()
        pretokens = split_pretokens(texts)
        data, bounds = utf8_bytes(pretokens.distinct)
        counts = np.diff(bounds)
        for first, last in chunk_ranges(bounds, _SYMBOL_BATCH_SIZE):
            start, end = bounds[first], bounds[last]
            counts[first:last] = self._count_pretokens(
                data[start:end], bounds[first : last + 1] - start
            )
        tokens_per_segment = row_sums(counts[pretokens.indexes], pretokens.bounds)
        return pa.array(
            row_sums(tokens_per_segment, lengths_to_bounds(segment_counts))
            + segment_counts
            - 1
        )

    def _count_pretokens(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the number of tokens in each row of a ragged byte array."""
        is_split = np.pad(~self.seams[data[:-1], data[1:]], 1)
        is_split[bounds] = True
        split_points = np.flatnonzero(is_split)
        return row_sums(
            self._survivors(self.byte_symbols[data], np.diff(split_points)),
            np.searchsorted(split_points, bounds),
        )

    def _survivors(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the length of each sequence after applying all merges."""
        final_lengths = lengths.copy()
        active = np.arange(len(lengths))
        # Cache the rank of each symbol paired with its right neighbour; only pairs next to a merge are recomputed.
        ranks = np.empty(len(symbols), dtype=np.int32)
        stale = np.arange(len(symbols))
        while len(active):
            bounds = lengths_to_bounds(lengths)
            ranks[stale] = self._rank(
                symbols[stale], symbols.take(stale + 1, mode="clip")
            )
            ranks[bounds[1:] - 1] = _NO_MERGE
            min_ranks = np.minimum.reduceat(ranks, bounds[:-1])
            target_ranks = np.repeat(min_ranks, lengths)
            keep_mask = target_ranks != _NO_MERGE
            pair_starts = np.flatnonzero(keep_mask & (ranks == target_ranks))
            # Pairs overlap in a run such as "aaaa", so merge only every other one.
            pair_starts = pair_starts[
                concat_ranges(
                    0, np.diff(run_bounds(pair_starts - np.arange(len(pair_starts))))
                )
                % 2
                == 0
            ]
            symbols[pair_starts] = self.products[ranks[pair_starts]]
            ranks[pair_starts], keep_mask[pair_starts + 1] = -1, False
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            merged = np.flatnonzero(ranks < 0)
            stale = np.concatenate([merged, merged - 1])

            has_merge = min_ranks != _NO_MERGE
            active = active[has_merge]
            lengths = (lengths - np.diff(np.searchsorted(pair_starts, bounds)))[
                has_merge
            ]
            final_lengths[active] = lengths
        return final_lengths

    def _rank(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        keys = _pair_keys(left_ids, right_ids)
        indices = np.searchsorted(self.pairs, keys)
        return np.where(self.pairs[indices] == keys, self.ranks[indices], _NO_MERGE)


def read_merges(path: str) -> MergeTable:
    """Load the merge table from a `tokenizers` file, rejecting unsupported settings that would change the counts."""
    config = json.loads(read_vocabulary(path))
    if not _is_plain_byte_level(config):
        raise InvalidInputError(f"tokenizer {path} is not a plain byte-level BPE")
    vocab = config["model"]["vocab"]
    merges = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in config["model"]["merges"]
    ]
    triples = [
        (vocab[left], vocab[right], vocab[left + right]) for left, right in merges
    ]
    left_ids, right_ids, merged_ids = np.array(triples, dtype=np.int32).reshape(-1, 3).T
    pairs = _pair_keys(left_ids, right_ids)
    order = np.argsort(pairs)
    char_to_byte = {
        character: byte for byte, character in enumerate(byte_to_unicode_table())
    }
    can_merge = np.zeros((256, 256), dtype=bool)
    for left, right in merges:
        can_merge[char_to_byte[left[-1]], char_to_byte[right[0]]] = True
    return MergeTable(
        np.array([vocab[character] for character in char_to_byte], dtype=np.int32),
        can_merge,
        np.append(pairs[order], np.iinfo(np.int64).max),
        np.append(order, _NO_MERGE).astype(np.int32),
        merged_ids.copy(),
        tuple(
            sorted(
                (token["content"] for token in config["added_tokens"]),
                key=len,
                reverse=True,
            )
        ),
    )


def count_tokens(docs: DataFrame, merges: MergeTable, limit: int = 512) -> DataFrame:
    """Add `n_bytes` (UTF-8 length), `n_tokens` and `over_limit` (true above `limit` tokens).

    An added token such as `<|endoftext|>` counts as one token, and no special tokens are prepended or appended.
    Null or empty text has zero bytes and zero tokens, and long text is not truncated. Rows are processed
    independently, so IDs may be null or duplicated.
    """
    n_tokens = kernel_column(
        sanitized_text(), lambda: merges.count, "long", CHUNK_BYTES
    )
    counted_df = docs.withColumns(
        {"n_bytes": F.octet_length(sanitized_text()).cast("long"), "n_tokens": n_tokens}
    )
    return counted_df.withColumn("over_limit", F.col("n_tokens") > limit)


def _pair_keys(left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
    return (left_ids.astype(np.int64) << 32) | right_ids


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "ignore_merges",
                "continuing_subword_prefix",
                "end_of_word_suffix",
            ),
        ),
        *[
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ],
    ]
    return (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and not any(unsupported_options)
    )
