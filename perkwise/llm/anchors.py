"""Split texts into short chunks so that identical windows fall into chunks with the same anchor.

A window's anchor is its minimizer: the smallest hash among its substrings of about half its length.
It depends only on the window's own bytes, and adjacent windows usually share it. A chunk is a run of
consecutive windows with the same anchor.
"""

from dataclasses import dataclass, field

import numpy as np

from perkwise.llm.arrays import concat_ranges, run_starts
from perkwise.llm.bwt import END

MIN_WINDOW_LENGTH = 8
NUM_ANCHOR_SLOTS = 1 << 22
WINDOW_BATCH_SIZE = 1 << 15
_HASH_MULTIPLIER = np.uint64(0x9E37_79B9_7F4A_7C15)


def _mix_bits(values: np.ndarray) -> np.ndarray:
    product = values * _HASH_MULTIPLIER
    return product ^ (product >> 29)


def _window_hashes(symbols: np.ndarray, length: int) -> np.ndarray:
    """Hash every sliding window of ``length`` symbols, reading eight bytes at a time."""
    words = np.ndarray(len(symbols) - 7, "<u8", symbols, strides=(1,)).copy()
    n_windows = len(symbols) - length + 1
    hashes = _mix_bits(words[length - 8 :])
    for offset in range(0, length - 8, 8):
        hashes = _mix_bits(hashes + words[offset : offset + n_windows])
    return hashes


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


@dataclass(frozen=True)
class AnchorChunker:
    """Content-defined chunker for sliding windows of ``window`` symbols.

    A phrase that recurs in many different contexts would make its anchor a hot key. To avoid this skew,
    windows whose anchor falls into one of the ``crowded`` slots use their full-window hash instead.
    """

    window: int
    crowded: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))

    def stretches(
        self, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return chunk starts, lengths and anchors. Each window without an end marker is in exactly one chunk."""
        is_hot_slot = np.zeros(NUM_ANCHOR_SLOTS, bool)
        is_hot_slot[self.crowded] = True
        parts = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))]
        for base in range(0, len(symbols) - self.window + 1, WINDOW_BATCH_SIZE):
            batch = symbols[base : base + WINDOW_BATCH_SIZE + self.window - 1]
            anchors = self._anchors(batch, is_hot_slot)
            is_valid = _sliding_min(batch, self.window) != END
            starts = run_starts(anchors, is_valid)
            mask = is_valid[starts]
            parts.append(
                (
                    base + starts[mask],
                    np.diff(starts, append=len(is_valid))[mask],
                    anchors[starts[mask]],
                )
            )
        starts, n_windows, anchors = map(np.concatenate, zip(*parts))

        # Periodic text can keep the same anchor indefinitely, so split long runs to bound the chunk size.
        n_chunks = -(-n_windows // self.window)
        offsets = concat_ranges(np.zeros_like(n_chunks), n_chunks) * self.window
        lengths = (
            np.minimum(np.repeat(n_windows, n_chunks) - offsets, self.window)
            + self.window
            - 1
        )
        return (
            np.repeat(starts, n_chunks) + offsets,
            lengths,
            np.repeat(_mix_bits(anchors), n_chunks),
        )

    def _anchors(self, batch: np.ndarray, is_hot_slot: np.ndarray) -> np.ndarray:
        length = max(self.window // 16 * 8, MIN_WINDOW_LENGTH)
        anchors = _sliding_min(_window_hashes(batch, length), self.window - length + 1)
        if len(self.crowded):
            return np.where(
                is_hot_slot[anchor_slots(_mix_bits(anchors))],
                _window_hashes(batch, self.window),
                anchors,
            )
        return anchors


def anchor_slots(anchors: np.ndarray) -> np.ndarray:
    """Map anchors to the hash slots used to identify hot anchors."""
    return (anchors & (NUM_ANCHOR_SLOTS - 1)).astype(np.int64)
