"""Content-defined anchors (minimizers) for sliding windows over text.

A window's anchor is its fixed-length substring with the smallest hash, taking the leftmost on ties
(Roberts et al., 2004). Identical windows have the same anchor at the same offset, and adjacent
windows usually share an anchor, so the windows of a text can be grouped into a small number of runs.
"""

from typing import NamedTuple

import numpy as np

from tillhouse.llm.arrays import run_start_mask

_TILE = 1 << 15
_POSITION_BITS = 24
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows within a text that share an anchor, as parallel arrays.

    ``text`` is the text index, ``windows`` the window count and ``anchor`` the anchor hash. ``start``
    is the first window's offset in the concatenated bytes; ``lead`` is the anchor's offset from it.
    """

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    lead: np.ndarray
    anchor: np.ndarray


def anchor_length(window: int) -> int:
    """Return a power-of-two length: long enough to be rare in a corpus, short enough for long runs."""
    return 1 << min(5, max(1, window // 2).bit_length() - 1)


def find_anchor_runs(data: np.ndarray, offsets: np.ndarray, window: int) -> AnchorRuns:
    """Assign each window of the texts in ``data``, delimited by ``offsets``, to exactly one run."""
    if len(data) < window:
        return AnchorRuns(*np.empty((5, 0), np.int64))
    tiles = [
        _find_tile_anchors(data, first, window)
        for first in range(0, len(data) - window + 1, _TILE)
    ]
    starts, positions, hashes = (np.concatenate(column) for column in zip(*tiles))

    stops = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    bounds = np.sort(
        np.concatenate([starts[run_start_mask(positions)], offsets, stops])
    )
    bounds = bounds[run_start_mask(bounds)]
    text_idx = np.searchsorted(offsets, bounds[:-1], "right") - 1
    valid = bounds[:-1] < stops[text_idx]
    start = bounds[:-1][valid]
    run_idx = np.searchsorted(starts, start, "right") - 1
    return AnchorRuns(
        text_idx[valid],
        start,
        np.diff(bounds)[valid],
        positions[run_idx] - start,
        hashes[run_idx],
    )


def _find_tile_anchors(
    data: np.ndarray, first: int, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the run starts, anchor positions and anchor hashes for the tile starting at ``first``."""
    hashes = data[first : first + _TILE + window - 1].astype(np.uint64)
    span, length = 1, anchor_length(window)
    while span < length:
        combined = hashes[:-span] * _HASH_MULTIPLIER
        combined ^= combined >> 29
        combined += hashes[span:]
        hashes, span = combined, 2 * span

    min_keys = hashes * _HASH_MULTIPLIER >> _POSITION_BITS << _POSITION_BITS
    min_keys |= np.arange(len(min_keys), dtype=np.uint64)
    span, num_candidates = 1, window - length + 1
    while step := min(span, num_candidates - span):
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        span = span + step
    starts = np.flatnonzero(run_start_mask(min_keys))
    positions = (min_keys[starts] & (1 << _POSITION_BITS) - 1).view(np.int64)
    return first + starts, first + positions, hashes[positions].view(np.int64)
