"""Edit distance and local alignment for sequences of word hashes."""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

MATCH, MISMATCH, GAP = 2, 1, 1

_BLOCK_CELLS = 1 << 22
_INITIAL_BAND_WIDTH = 256


def _distance_in_band(
    longer: np.ndarray, shorter: np.ndarray, max_distance: int
) -> int | None:
    """Compute Hyyrö's bit-parallel edit distance over only the diagonals reachable within ``max_distance``."""
    length_diff = len(longer) - len(shorter)
    padding = (max_distance - length_diff) // 2
    width = length_diff + 2 * padding + 1
    windows = sliding_window_view(np.pad(longer, padding), width)
    in_bounds = sliding_window_view(np.pad(np.ones(len(longer), bool), padding), width)

    band_mask = (1 << width) - 1
    last_diagonal = 1 << (length_diff + padding)
    vn = (1 << padding) - 1
    vp, distance = band_mask ^ vn, length_diff
    block_size = max(1, _BLOCK_CELLS // width)
    for start in range(0, len(shorter), block_size):
        block = slice(start, start + block_size)
        match_masks = np.packbits(
            (windows[block] == shorter[block, None]) & in_bounds[block],
            axis=1,
            bitorder="little",
        )
        for column in match_masks.view(f"V{match_masks.shape[1]}").ravel().tolist():
            matches = int.from_bytes(column, "little")
            d0 = ((((matches & vp) + vp) ^ vp) | matches | vn) & band_mask
            if not d0 & last_diagonal:
                distance += 1
                if distance > max_distance:
                    return None
            hp = vn | band_mask ^ (d0 | vp)
            d0_shifted = d0 >> 1
            vp = d0 & vp | band_mask ^ (d0_shifted | hp)
            vn = d0_shifted & hp
    return distance


def banded_edit_distance(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> int | None:
    """Return the edit distance, or None if it exceeds ``max_distance``. The band is widened only as needed."""
    longer, shorter = (left, right) if len(left) >= len(right) else (right, left)
    length_diff = len(longer) - len(shorter)
    if length_diff > max_distance:
        return None
    for _ in ("common start", "common end"):
        mismatches = np.flatnonzero(longer[: len(shorter)] != shorter)
        if not len(mismatches):
            return length_diff
        longer = longer[mismatches[0] :][::-1]
        shorter = shorter[mismatches[0] :][::-1]

    band = min(max_distance, length_diff + _INITIAL_BAND_WIDTH)
    while (
        distance := _distance_in_band(longer, shorter, band)
    ) is None and band < max_distance:
        band = min(max_distance, 4 * band)
    return distance


class LocalMatch(NamedTuple):
    """The score of the best local alignment and its word span ``[start, end)`` in the passage."""

    score: int
    start: int
    end: int


def smith_waterman(query: np.ndarray, passage: np.ndarray) -> LocalMatch:
    """Find the best local alignment of a query against a passage, computing one matrix row at a time.

    Each cell encodes ``score * scale + start``, so taking a maximum also propagates the alignment's start position
    and no traceback is needed. Score ties are broken in favour of the latest start.
    """
    scale = len(passage) + 1
    initial_row = np.arange(scale, dtype=np.int64)
    gap_offsets = initial_row * (GAP * scale)
    row, best, end = initial_row, 0, 0
    for word in query.tolist():
        diagonal = row[:-1] + np.where(
            passage == word, MATCH * scale, -MISMATCH * scale
        )
        row = np.maximum(initial_row, row - GAP * scale)
        np.maximum(row[1:], diagonal, out=row[1:])
        row = np.maximum.accumulate(row + gap_offsets) - gap_offsets
        column = int(row.argmax())
        if row[column] > best:
            best, end = int(row[column]), column
    return LocalMatch(*divmod(best, scale), end)
