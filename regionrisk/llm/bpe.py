"""Byte-level BPE: encode text to token IDs with offsets, and decode IDs back to text.

Bytes are mapped to the Unicode alphabet used by byte-level vocabularies, then merged by the BPE model of the
`tokenizers` library, one Arrow batch at a time. No shuffle is required.
"""

import base64
import os
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from regionrisk.errors import InvalidInputError
from regionrisk.llm.arrays import (
    to_list_array,
    lengths_to_bounds,
    chunk_ranges,
    concat_ranges,
)
from regionrisk.llm.frames import (
    Kernel,
    kernel_column,
    sanitized_text,
    with_struct_fields,
)
from regionrisk.llm.pretokens import (
    CHUNK_BYTES,
    byte_to_unicode_table,
    read_vocabulary,
    split_pretokens,
    utf8_bytes,
)
from regionrisk.llm.words import code_points

# Limits memory use: `tokenizers` holds a few hundred bytes for every token in a call.
_BYTES_PER_CALL = 1 << 14


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE model serialized as `tokenizers` JSON, plus the bytes of each token ID (null if unused)."""

    definition: str
    token_bytes: pa.Array


def read_ranks(path: str) -> Vocabulary:
    """Read a `.tiktoken` file, which has a base64-encoded token and its rank on each line.

    Rank-based BPE merges any adjacent pair whose concatenation is a token, so every such split becomes a merge rule.
    """
    lines = filter(None, map(bytes.split, read_vocabulary(path).splitlines()))
    alphabet = byte_to_unicode_table()
    ranks = {
        base64.b64decode(token).decode("latin-1").translate(alphabet): int(rank)
        for token, rank in lines
    }
    if not ranks.keys() >= set(alphabet):
        raise InvalidInputError(
            f"tokenizer {path} does not have a token for every byte"
        )
    merges = [
        (token[:split], token[split:])
        for token in sorted(ranks, key=ranks.get)
        for split in range(1, len(token))
        if token[:split] in ranks and token[split:] in ranks
    ]
    return Vocabulary(
        Tokenizer(models.BPE(ranks, merges, ignore_merges=True)).to_str(),
        _token_bytes(ranks),
    )


def encode(
    docs_df: DataFrame, vocabulary: Vocabulary, offsets: bool = False
) -> DataFrame:
    """Add a `token_ids` column, plus `token_starts` and `token_ends` if `offsets` is set.

    Offsets are zero-based, end-exclusive character positions. If a character is split across tokens, each of them
    spans the whole character. No special tokens are added or recognised. Null or empty text yields no tokens, and
    long text is not truncated. Rows are encoded independently, so document IDs may be null or duplicated.
    """
    field_names = (
        ("token_ids", "token_starts", "token_ends") if offsets else ("token_ids",)
    )
    result_schema = ", ".join(f"{name} array<int>" for name in field_names)
    encoded_col = kernel_column(
        sanitized_text(),
        lambda: _make_encode_kernel(vocabulary, field_names),
        result_schema,
        CHUNK_BYTES,
    )
    return with_struct_fields(docs_df, encoded_col)


def decode(
    df: DataFrame, vocabulary: Vocabulary, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode the token IDs in `ids_col` into `decoded_bytes` and `decoded_text` columns.

    Token bytes are concatenated before UTF-8 decoding, which restores characters split across tokens.
    If a row starts or ends mid-character, the bytes are exact and the text contains U+FFFD.
    A null or unknown ID also decodes to U+FFFD. A null or empty list yields empty results.
    """
    decoded_col = kernel_column(
        F.col(ids_col), lambda: _make_decode_kernel(vocabulary), "binary"
    )
    return df.withColumn("decoded_bytes", decoded_col).withColumn(
        "decoded_text", sanitized_text("decoded_bytes")
    )


def round_trip(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Run `decode(encode(docs_df))` in one Python worker, so token IDs are transferred to the JVM only once."""

    def make_kernel() -> Kernel:
        encode_kernel = _make_encode_kernel(vocabulary, ["token_ids"])
        decode_kernel = _make_decode_kernel(vocabulary)

        def kernel(texts: pa.Array) -> pa.Array:
            (ids,) = encode_kernel(texts).flatten()
            return pa.StructArray.from_arrays(
                [ids, decode_kernel(ids)], ["token_ids", "decoded_bytes"]
            )

        return kernel

    result_col = kernel_column(
        sanitized_text(),
        make_kernel,
        "token_ids array<int>, decoded_bytes binary",
        CHUNK_BYTES,
    )
    return with_struct_fields(docs_df, result_col).withColumn(
        "decoded_text", sanitized_text("decoded_bytes")
    )


def _make_encode_kernel(vocabulary: Vocabulary, field_names: Sequence[str]) -> Kernel:
    """Build a kernel that maps texts to structs of token IDs, plus offsets if `field_names` includes them."""
    # Disable tokenizer parallelism by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    byte_lengths = pc.binary_length(vocabulary.token_bytes).fill_null(0).to_numpy()

    def kernel(texts: pa.Array) -> pa.Array:
        ids, bounds = _token_ids(texts, tokenizer, byte_lengths)
        offsets = (
            _character_offsets(texts, byte_lengths[ids], bounds)
            if len(field_names) > 1
            else ()
        )
        return pa.StructArray.from_arrays(
            [to_list_array(bounds, column) for column in (ids, *offsets)], field_names
        )

    return kernel


def _make_decode_kernel(vocabulary: Vocabulary) -> Kernel:
    token_bytes = vocabulary.token_bytes

    def kernel(id_lists: pa.Array) -> pa.Array:
        flat_ids = id_lists.flatten().fill_null(-1).to_numpy()
        masked_ids = pa.array(
            flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(token_bytes))
        )
        pieces = token_bytes.take(masked_ids).fill_null("\ufffd".encode())
        return pc.binary_join(
            to_list_array(
                lengths_to_bounds(id_lists.value_lengths().fill_null(0).to_numpy()),
                pieces,
            ),
            b"",
        )

    return kernel


def _token_bytes(token_to_id: Mapping[str, int]) -> pa.Array:
    """Return the raw bytes of each token, indexed by token ID, by inverting the byte-to-Unicode mapping."""
    unicode_to_byte = {
        ord(character): byte for byte, character in enumerate(byte_to_unicode_table())
    }
    id_to_bytes = {
        token_id: token.translate(unicode_to_byte).encode("latin-1")
        for token, token_id in token_to_id.items()
    }
    return pa.array(map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.binary())


def _token_ids(
    texts: pa.Array, tokenizer: Tokenizer, byte_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Encode the texts as a ragged array of token IDs. Each distinct pre-token is encoded only once."""
    pretokens = split_pretokens(texts)
    data, byte_bounds = utf8_bytes(pretokens.distinct)
    mapped_text = (
        code_points(byte_to_unicode_table())[data].tobytes().decode("utf-32-le")
    )
    merged_ids = []
    for chunk_start, chunk_end in chunk_ranges(byte_bounds, _BYTES_PER_CALL):
        pieces = [
            mapped_text[start:end]
            for start, end in pairwise(
                byte_bounds[chunk_start : chunk_end + 1].tolist()
            )
        ]
        merged_ids += tokenizer.encode_batch_fast(
            [pieces], is_pretokenized=True, add_special_tokens=False
        )[0].ids
    ids = np.array(merged_ids, dtype=np.int32)
    id_bounds = np.searchsorted(lengths_to_bounds(byte_lengths[ids]), byte_bounds)
    token_counts = np.diff(id_bounds)[pretokens.indexes]
    return (
        ids[concat_ranges(id_bounds[pretokens.indexes], token_counts)],
        lengths_to_bounds(token_counts)[pretokens.bounds],
    )


def _character_offsets(
    texts: pa.Array, byte_lengths: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert token byte lengths to start and end character offsets within each text."""
    data, text_bounds = utf8_bytes(texts)
    char_prefix_counts = lengths_to_bounds((data & 0xC0) != 0x80)
    byte_bounds = lengths_to_bounds(byte_lengths)
    text_offsets = np.repeat(char_prefix_counts[text_bounds[:-1]], np.diff(bounds))
    starts = char_prefix_counts[byte_bounds[:-1] + 1] - 1 - text_offsets
    ends = char_prefix_counts[byte_bounds[1:]] - text_offsets
    return starts.astype(np.int32), ends.astype(np.int32)
