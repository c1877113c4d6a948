"""Ragged NumPy arrays and hashing, for use inside tasks.

A ragged array is a flat array of values with `bounds`: row `i` is `values[bounds[i]:bounds[i + 1]]`.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MIX_MULTIPLIER_1 = 0xBF58476D1CE4E5B9
_MIX_MULTIPLIER_2 = 0x94D049BB133111EB


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """The bounds of rows with these lengths."""
    bounds = np.zeros(len(lengths) + 1, dtype=np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """For each value, the row that holds it."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """`start, start + 1, ...` for each row, end to end."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each row of whole numbers; 0 for an empty row."""
    return np.diff(lengths_to_bounds(values)[bounds])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Whether each position differs from the one before it in any of the columns."""
    starts = np.ones(len(columns[0]), dtype=bool)
    starts[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return starts


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """The bounds of the runs of equal values."""
    return np.append(np.flatnonzero(run_start_mask(*columns)), len(columns[0]))


def chunk_ranges(bounds: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Cut the rows into ranges of at most `size` values. A larger row is a range of its own."""
    first = 0
    while first < len(bounds) - 1:
        last = max(
            int(np.searchsorted(bounds, bounds[first] + size, "right")) - 1, first + 1
        )
        yield first, last
        first = last


def to_list_array(bounds: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """A ragged array in Arrow's form."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(_MIX_MULTIPLIER_1)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(_MIX_MULTIPLIER_2)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each `values[start:end]` that does not depend on where the span lies.

    Prefix sums of a polynomial make the cost independent of the lengths of the spans.
    """
    count = len(values)
    powers = np.full(count + 1, GOLDEN_GAMMA, dtype=np.uint64)
    np.cumprod(powers, out=powers)
    prefixes = np.zeros(count + 1, dtype=np.uint64)
    np.cumsum(values * powers[:-1], out=prefixes[1:])
    shift_back = powers[count - starts] * np.uint64(pow(GOLDEN_GAMMA, -count, 1 << 64))
    return mix64((prefixes[ends] - prefixes[starts]) * shift_back)


def label_components(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of the nodes `0 .. count - 1`, the least node that the edges connect it with."""
    roots = np.arange(count)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(jumped := roots[roots], roots):
            roots = jumped
        apart = roots[left] != roots[right]
        left = roots[left[apart]]
        right = roots[right[apart]]
    return roots
