"""Burrows-Wheeler transforms (BWTs) of string collections, built per shard and merged without re-sorting.

A collection is an array of byte symbols in which 0 terminates each string. End markers sort before all
other symbols, with ties broken by position, so no common prefix crosses a string boundary.

The merge uses the iterative interleave refinement of Holt and McMillan (2014). Following Egidi and Manzini
(2017), it also computes the longest common prefix (LCP) array and skips blocks that are already resolved.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from perkwise.llm.arrays import lengths_to_offsets

END = 0
_RANK_BITS = 16
# At this shard size, three ranks and a position fit in one 64-bit key, which is fastest to sort.
SHARD_SYMBOLS = (1 << _RANK_BITS) - 256


@dataclass(frozen=True)
class BurrowsWheelerTransform:
    """A BWT and its suffix array: one row per sorted suffix, with its preceding symbol and start position."""

    symbols: np.ndarray
    positions: np.ndarray

    def last_to_first(self) -> np.ndarray:
        """Map each row to the row of the suffix starting at its symbol (LF mapping). Not valid for end markers."""
        rows = np.empty(len(self.symbols), np.intp)
        rows[np.argsort(self.symbols, kind="stable")] = np.arange(len(rows))
        return rows


def transform(shard: np.ndarray) -> BurrowsWheelerTransform:
    """Compute the BWT of at most ``SHARD_SYMBOLS`` symbols, sorting suffixes by prefix tripling."""
    size = len(shard)
    if size > SHARD_SYMBOLS:
        raise ValueError(f"a shard holds at most {SHARD_SYMBOLS} symbols")
    ends = np.flatnonzero(shard == END)
    rank = shard.astype(np.uint64) + len(ends)
    rank[ends] = np.arange(len(ends))
    indices = np.arange(size, dtype=np.uint64)
    step = 1
    while True:
        keys = rank << 3 * _RANK_BITS | indices
        keys[:-step] |= rank[step:] << 2 * _RANK_BITS
        keys[: -2 * step] |= rank[2 * step :] << _RANK_BITS
        keys.sort()
        positions = keys.astype(np.uint16).astype(np.intp)
        keys >>= _RANK_BITS
        key_changed = keys[1:] != keys[:-1]
        if key_changed.all():
            return BurrowsWheelerTransform(shard[positions - 1], positions)
        rank[positions] = lengths_to_offsets(key_changed)
        step *= 3


def merge(
    shards: Sequence[BurrowsWheelerTransform], depth: int
) -> tuple[BurrowsWheelerTransform, np.ndarray]:
    """Merge the shards and return the combined BWT and each row's LCP length with the previous row.

    The interleave lists the rows of all shards, preserving the order within each shard. Each pass
    stable-sorts it by symbol, which extends the sorted prefix by one symbol and splits its blocks. The pass
    that separates two adjacent rows determines their LCP. A row in a singleton block is in its final
    position, so later passes skip it. Sort order and LCP values are exact up to ``depth`` symbols.
    """
    offsets = lengths_to_offsets(np.array([len(shard.symbols) for shard in shards]))
    symbols = np.concatenate([shard.symbols for shard in shards])
    lf_mapping = np.concatenate(
        [shard.last_to_first() + offset for shard, offset in zip(shards, offsets)]
    )
    interleave = np.empty(len(symbols), np.intp)
    lcp = np.full(len(symbols), depth, np.uint16)
    is_unresolved = np.ones(len(symbols), bool)

    # Track the unresolved interleave slots, the rows they hold, and which of them start a block.
    order = np.argsort(symbols, kind="stable")
    slots = np.arange(len(symbols))
    rows = lf_mapping[order]
    was_start = np.zeros(len(symbols), bool)
    is_start = _run_start_mask(symbols[order]) | (symbols[order] == END)
    for prefix_length in range(depth):
        lcp[slots[np.flatnonzero(is_start != was_start)]] = prefix_length
        is_singleton = is_start & np.append(is_start[1:], True)
        if prefix_length + 1 == depth or is_singleton.all():
            break
        resolved = np.flatnonzero(is_singleton)
        unresolved = np.flatnonzero(~is_singleton)
        interleave[slots[resolved]] = rows[resolved]
        is_unresolved[rows[resolved]] = False
        slots = slots[unresolved]
        was_start = is_start[unresolved]
        block_ids = np.cumsum(is_start, dtype=np.int32)

        lf_rows = lf_mapping[rows]
        active = np.flatnonzero(is_unresolved[lf_rows])
        order = active[np.argsort(symbols[rows][active], kind="stable")]
        rows = lf_rows[order]
        is_start = was_start | _run_start_mask(block_ids[order])
    interleave[slots] = rows
    positions = np.concatenate(
        [shard.positions + offset for shard, offset in zip(shards, offsets)]
    )
    return BurrowsWheelerTransform(symbols[interleave], positions[interleave]), lcp


def _run_start_mask(values: np.ndarray) -> np.ndarray:
    return np.append(True, values[1:] != values[:-1])


def interval_minima(
    merged: BurrowsWheelerTransform, lcp: np.ndarray, length: int, values: np.ndarray
) -> np.ndarray:
    """For each position, return the minimum of ``values`` over all suffixes sharing its first ``length`` symbols."""
    matches_previous = lcp >= length
    rows = np.flatnonzero(matches_previous | np.roll(matches_previous, -1))
    interval_starts = np.flatnonzero(~matches_previous[rows])
    positions = merged.positions[rows]
    result = values.copy()
    minima = np.minimum.reduceat(values[positions], interval_starts)
    result[positions] = np.repeat(minima, np.diff(interval_starts, append=len(rows)))
    return result
