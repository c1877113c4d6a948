"""Tokenizer file loading and pre-tokenization for byte-level BPE, which only merges within a pre-token."""

import os
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Regex, pre_tokenizers

from regionrisk.errors import ConfigurationError, InvalidInputError, MissingInputError
from regionrisk.llm.arrays import lengths_to_bounds, concat_ranges

# Pre-tokenization regex used by GPT-2-style vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Capped because the vocabulary is sent to every task.
MAX_VOCABULARY_BYTES = 64 << 20

# Larger chunks contain more repeated pre-tokens, and BPE runs only once per distinct pre-token.
CHUNK_BYTES = 4 << 20

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)

_STRING_LIST_TYPE = pa.list_(pa.large_string())


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise ConfigurationError(
            f"name the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return os.path.join(directory, name)


def read_vocabulary(path: str) -> bytes:
    """Read a tokenizer file. It only needs to exist on the machine that plans the job, not on the executors."""
    file = Path(path)
    if not file.is_file():
        raise MissingInputError(f"tokenizer not found at {path}")
    if file.stat().st_size > MAX_VOCABULARY_BYTES:
        raise InvalidInputError(
            f"tokenizer {path} has more than {MAX_VOCABULARY_BYTES} bytes"
        )
    return file.read_bytes()


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes of `texts` as a ragged array of (values, bounds). `texts` must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", dtype=np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


class PreTokens(NamedTuple):
    """Dictionary-encoded pre-tokens: the `distinct` values, and a ragged row of `indexes` into them for each text."""

    distinct: pa.Array
    indexes: np.ndarray
    bounds: np.ndarray


def split_pretokens(texts: pa.Array) -> PreTokens:
    """Split each text into the pre-tokens matched by `SPLIT_PATTERN`.

    Texts are first split at positions where a match is guaranteed to start. Most resulting chunks are a plain word,
    and thus a single match. Only the remaining distinct chunks go through the regex, which uses the Unicode tables
    of the `tokenizers` library.
    """
    data, text_bounds = utf8_bytes(texts)
    split_points = _find_safe_split_points(data, text_bounds)
    chunks = pa.LargeStringArray.from_buffers(
        len(split_points) - 1, pa.py_buffer(split_points), pa.py_buffer(data)
    ).dictionary_encode()
    is_word = pc.match_substring_regex(chunks.dictionary, r"^ ?\pL+$").to_numpy(
        zero_copy_only=False
    )
    splitter = pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated")
    non_word_chunks = chunks.dictionary.filter(~is_word).to_pylist()
    matches = pa.array(
        (
            [match for match, _ in splitter.pre_tokenize_str(chunk)]
            for chunk in non_word_chunks
        ),
        _STRING_LIST_TYPE,
    )
    pretokens = pa.concat_arrays(
        [chunks.dictionary.filter(is_word), matches.flatten()]
    ).dictionary_encode()

    starts = np.cumsum(is_word) - 1
    lengths = np.ones(len(is_word), dtype=np.int64)
    starts[~is_word], lengths[~is_word] = (
        is_word.sum() + matches.offsets.to_numpy()[:-1],
        matches.value_lengths().to_numpy(),
    )
    chunk_ids = chunks.indices.to_numpy()
    indexes = pretokens.indices.to_numpy()[
        concat_ranges(starts[chunk_ids], lengths[chunk_ids])
    ]
    return PreTokens(
        pretokens.dictionary,
        indexes,
        lengths_to_bounds(lengths[chunk_ids])[
            np.searchsorted(split_points, text_bounds)
        ],
    )


def byte_to_unicode_table() -> str:
    """Return the character that represents each byte in a byte-level vocabulary.

    Visible Latin-1 characters map to themselves. The remaining bytes map to consecutive characters from U+0100.
    """
    substitutes = map(chr, range(256, 512))
    return "".join(
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(256))
    )


def _find_safe_split_points(data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    """Return the offsets of text boundaries, spaces before definite non-whitespace, and ASCII non-letters after ASCII letters."""
    is_non_space = np.arange(256) > ord(" ")
    is_non_space[list(_MULTIBYTE_SPACE_LEAD_BYTES)] = False
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_split_point = np.zeros(len(data) + 1, dtype=bool)
    is_split_point[:-2] = (data[:-1] == ord(" ")) & is_non_space[data[1:]]
    is_split_point[text_bounds - 1] = False
    is_split_point[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_split_point[text_bounds] = True
    return np.flatnonzero(is_split_point)
