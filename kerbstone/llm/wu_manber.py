"""Search an array of word codes for many equal-length patterns at once.

Based on Wu and Manber, "A Fast Algorithm for Multi-Pattern Searching". The last few words of the
search window form its block. A shift table maps each block to the distance the window can advance
without missing a match. When the shift is 0, the block's hash selects a bucket of patterns, the hash
of the preceding words narrows down the candidates, and an exact comparison verifies each match.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from kerbstone.llm.batches import concat_ranges

BLOCK_WORDS = 3
# The text is split into stripes of this many words, scanned in lockstep so that each step is vectorized.
STRIPE_WORDS = 256

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class PatternSet:
    """Shift table and hash buckets for `patterns`, a 2D array of word codes with one pattern per row."""

    def __init__(self, patterns: np.ndarray):
        self.patterns = patterns
        self.length = patterns.shape[1]
        self._block = min(BLOCK_WORDS, -(-self.length // 2))
        self._slot_bits = min(max((4 * patterns.size).bit_length(), 16), 24)

        self._shifts = np.full(
            1 << self._slot_bits, min(self.length - self._block + 1, 255), np.uint8
        )
        for end in range(self._block, self.length + 1):
            self._shifts[self._slots(patterns[:, end - self._block : end])] = min(
                self.length - end, 255
            )
        keys = self._bucket_keys(patterns)
        self._by_key = np.argsort(keys)
        self._keys = keys[self._by_key]

    def find(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset in `text` and the pattern index of every match, including overlapping ones."""
        if len(text) < self.length:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        windows = sliding_window_view(text, self.length)
        candidates = self._stops(windows)
        keys = self._bucket_keys(windows[candidates])
        bucket_starts = np.searchsorted(self._keys, keys, "left")
        bucket_sizes = np.searchsorted(self._keys, keys, "right") - bucket_starts
        starts = np.repeat(candidates, bucket_sizes)
        pattern_indices = self._by_key[concat_ranges(bucket_starts, bucket_sizes)]
        is_match = (windows[starts] == self.patterns[pattern_indices]).all(axis=1)
        return starts[is_match], pattern_indices[is_match]

    def _stops(self, windows: np.ndarray) -> np.ndarray:
        """Return the indices of the candidate windows, which the shift table cannot skip."""
        cursors = np.arange(0, len(windows), STRIPE_WORDS)
        stripe_ends = np.minimum(cursors + STRIPE_WORDS, len(windows))
        blocks = windows[:, -self._block :]
        candidates = []
        while len(cursors):
            shifts = self._shifts[self._slots(blocks[cursors])]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, stripe_ends = (
                cursors[cursors < stripe_ends],
                stripe_ends[cursors < stripe_ends],
            )
        return np.concatenate(candidates)

    def _slots(self, blocks: np.ndarray) -> np.ndarray:
        return _hash_rows(blocks) >> (64 - self._slot_bits)

    def _bucket_keys(self, windows: np.ndarray) -> np.ndarray:
        return (
            self._slots(windows[:, -self._block :]) << 32
            | _hash_rows(windows[:, : -self._block]) >> 32
        )


def _hash_rows(rows: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(rows), np.uint64)
    for column in rows.T:
        hashes = (hashes + column.astype(np.uint64)) * _HASH_MULTIPLIER
    return hashes
