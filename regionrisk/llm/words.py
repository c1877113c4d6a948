"""Convert texts to arrays of code points and word hashes, for use on executors.

A word is a run of letters, marks and digits, compared in lowercase. Chinese and Japanese are written without
spaces, so each of their characters is treated as a word.
"""

import sys
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import regex

from regionrisk.llm.arrays import (
    lengths_to_bounds,
    chunk_ranges,
    concat_ranges,
    span_hashes,
)

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
LETTERS_PATTERN = r"[\p{L}\p{M}]+"

# From the start of Hiragana to the end of the CJK Unified Ideographs.
_UNSPACED_SCRIPT_RANGE = (0x3040, 0x9FFF)

_CHARACTER_BATCH_SIZE = 1 << 17


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code point of each character."""
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)


class CaseFolder:
    """Lowercase characters that match a pattern and map all others to 0, preserving character offsets."""

    def __init__(self, pattern: str = WORD_PATTERN):
        self._pattern = pattern
        self._table = np.zeros(0, dtype=np.uint32)

    def __call__(self, text: str) -> np.ndarray:
        codepoints = code_points(text)
        max_codepoint = int(codepoints.max(initial=0))
        if max_codepoint >= len(self._table):
            self._extend(min(2 * max_codepoint, sys.maxunicode) + 1)
        return self._table.take(codepoints)

    def _extend(self, size: int) -> None:
        new_entries = np.zeros(size - len(self._table), dtype=np.uint32)
        for match in regex.finditer(
            self._pattern, "".join(map(chr, range(len(self._table), size)))
        ):
            new_entries[match.start() : match.end()] = [
                ord(character.lower()[0]) for character in match[0]
            ]
        self._table = np.concatenate([self._table, new_entries])


class Words(NamedTuple):
    """The tokenized words of a batch of texts. Character offsets refer to the newline-joined texts."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return all `size`-word shingle hashes and the count per text. A shorter, non-empty text yields one shingle."""
        lengths = np.diff(self.bounds)
        counts = np.maximum(lengths - size + 1, lengths > 0)
        starts = concat_ranges(self.bounds[:-1], counts)
        return (
            span_hashes(
                self.hashes,
                starts,
                starts + np.repeat(np.minimum(lengths, size), counts),
            ),
            counts,
        )


def split_words(texts: Sequence[str], fold: CaseFolder) -> Words:
    """Tokenize a batch of texts and hash each word."""
    codepoints = fold("\n".join(texts))
    is_word_char = np.pad(codepoints != 0, 1)
    is_joinable = is_word_char & np.pad(
        (codepoints < _UNSPACED_SCRIPT_RANGE[0])
        | (codepoints > _UNSPACED_SCRIPT_RANGE[1]),
        1,
    )
    is_boundary = ~(is_joinable[:-1] & is_joinable[1:])
    starts = np.flatnonzero(is_boundary & is_word_char[1:])
    ends = np.flatnonzero(is_boundary & is_word_char[:-1])

    hashes = np.empty(len(starts), dtype=np.uint64)
    for first, last in chunk_ranges(
        np.append(starts, len(codepoints)), _CHARACTER_BATCH_SIZE
    ):
        offset, chunk = starts[first], slice(first, last)
        hashes[chunk] = span_hashes(
            codepoints[offset : ends[last - 1]],
            starts[chunk] - offset,
            ends[chunk] - offset,
        )
    text_starts = lengths_to_bounds(
        np.array([len(text) + 1 for text in texts], dtype=np.int64)
    )
    return Words(
        hashes, np.searchsorted(starts, text_starts), starts, ends, text_starts
    )
