"""Weighted shingles, their probability Jaccard similarity and its ProbMinHash sketch, for use inside tasks.

See Ertl, "ProbMinHash" (IEEE TKDE 2020), and Moulton and Jiang, "Maximally Consistent Sampling and the Jaccard
Index of Probability Distributions" (ICDM 2018). Where no shingle is repeated, it equals the ordinary Jaccard.
"""

from typing import NamedTuple

import numpy as np

from regionrisk.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_bounds,
    mix64,
    lengths_to_row_indices,
    run_bounds,
)
from regionrisk.llm.words import Words

_ARRIVAL_BATCH_SIZE = 1 << 18
_COLUMN_BATCH_SIZE = 2048


class Shingles(NamedTuple):
    """The distinct shingles of each text as a ragged array in ascending order, with `shares` that add up to 1."""

    hashes: np.ndarray
    shares: np.ndarray
    bounds: np.ndarray


def weighted_shingles(words: Words, size: int) -> Shingles:
    """Weigh each run of `size` words by how often its text has it."""
    hashes, counts = words.shingles(size)
    for row in np.split(hashes, lengths_to_bounds(counts)[1:-1]):
        row.sort()
    owners = lengths_to_row_indices(counts)
    runs = run_bounds(owners, hashes)
    firsts = runs[:-1]
    return Shingles(
        hashes[firsts],
        np.diff(runs) / counts[owners[firsts]],
        np.searchsorted(firsts, lengths_to_bounds(counts)),
    )


def compute_signatures(shingles: Shingles, registers: int) -> np.ndarray:
    """A row of `registers` shingles per text. Two texts agree in a register as often as they are similar.

    Each shingle seeds a Poisson process whose rate is its weight. Every arrival goes to a random register, and a
    register keeps the shingle that came first. A shingle stops once it is later than all registers of its text.
    """
    texts = len(shingles.bounds) - 1
    earliest = np.full(texts * registers, np.inf)
    winners = np.zeros(texts * registers, dtype=np.uint64)
    hashes = shingles.hashes
    rates = shingles.shares
    owners = lengths_to_row_indices(np.diff(shingles.bounds))
    clocks, drawn = np.zeros(len(hashes)), 0
    while len(hashes):
        # The few shingles of short texts need many arrivals, so the draws grow as the shingles thin out.
        draws = max(min(drawn // 2, _ARRIVAL_BATCH_SIZE // len(hashes)), 1)
        steps = np.arange(drawn + 1, drawn + draws + 1, dtype=np.uint64) * np.uint64(
            GOLDEN_GAMMA
        )
        bits = mix64(steps[:, None] + hashes)
        uniform = ((bits >> np.uint64(24)).view(np.int64) + 0.5) / 2**40
        times = clocks + np.cumsum(-np.log(uniform) / rates, axis=0)
        slots = owners * registers + (
            (bits.view(np.int64) & 0xFFFFFF) * registers >> 24
        )
        np.minimum.at(earliest, slots.ravel(), times.ravel())
        first = np.flatnonzero(times == earliest[slots])
        winners[slots.ravel()[first]] = hashes[first % len(hashes)]

        racing = np.flatnonzero(
            times[-1] < earliest.reshape(texts, registers).max(axis=1)[owners]
        )
        hashes = hashes[racing]
        rates = rates[racing]
        owners = owners[racing]
        clocks = times[-1][racing]
        drawn += draws
    return winners.reshape(texts, registers)


def probability_jaccard(shingles: Shingles, left: int, right: int) -> float:
    """The exact probability Jaccard similarity of two of the texts."""
    mine, theirs = (
        slice(shingles.bounds[text], shingles.bounds[text + 1])
        for text in (left, right)
    )
    _, here, there = np.intersect1d(
        shingles.hashes[mine], shingles.hashes[theirs], True, return_indices=True
    )
    x = shingles.shares[mine][here]
    y = shingles.shares[theirs][there]
    # The sum over shared i of 1 / sum_j max(x_j / x_i, y_j / y_i). In the order of x / y, each maximum is known.
    order = np.argsort(y / x)
    x, y = x[order], y[order]
    return float(
        np.sum(1 / ((1 - x.sum() + np.cumsum(x)) / x + (1 - np.cumsum(y)) / y))
    )


def similarity_upper_bounds(shingles: Shingles) -> np.ndarray:
    """For any two of the texts, a value that their similarity cannot exceed. It is tight where weights are even."""
    overlap = pairwise_overlaps(shingles)
    both = overlap * overlap.T
    return both / np.maximum(overlap + overlap.T - both, np.finfo(float).tiny)


def pairwise_overlaps(shingles: Shingles) -> np.ndarray:
    """At `[a, b]`, the summed shares of those shingles of text `a` that another text `b` has too."""
    texts = len(shingles.bounds) - 1
    order = np.argsort(shingles.hashes)
    holders = np.diff(run_bounds(shingles.hashes[order]))
    order = order[np.repeat(holders > 1, holders)]
    holders = holders[holders > 1]
    rows = lengths_to_row_indices(np.diff(shingles.bounds))[order]
    shares = shingles.shares[order]
    bounds = lengths_to_bounds(holders)

    overlap = np.zeros((texts, texts))
    for first in range(0, len(holders), _COLUMN_BATCH_SIZE):
        columns = holders[first : first + _COLUMN_BATCH_SIZE]
        part = slice(bounds[first], bounds[first + len(columns)])
        weights = np.zeros((texts, len(columns)))
        weights[rows[part], lengths_to_row_indices(columns)] = shares[part]
        overlap += weights @ np.sign(weights).T
    return overlap
