"""Small NumPy idioms for the work inside tasks."""

from collections.abc import Iterator

import numpy as np


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several consecutive stretches starts, followed by where the last ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``arange(start, start + length)`` of every stretch, joined."""
    offsets = lengths_to_offsets(lengths)
    joined = np.repeat(starts - offsets[:-1], lengths)
    joined += np.arange(offsets[-1])
    return joined


def owners(lengths: np.ndarray) -> np.ndarray:
    """For every element of consecutive stretches, the number of its stretch."""
    return np.repeat(np.arange(len(lengths)), lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value begins a run of equal ones."""
    begins = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=begins[1:])
    return begins


def group_indices(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Every distinct key with the places that hold it."""
    order = np.argsort(keys, kind="stable")
    firsts = np.flatnonzero(run_start_mask(keys[order]))
    return zip(keys[order[firsts]].tolist(), np.split(order, firsts[1:]))


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices whose sizes add up to at most ``limit``, or that hold a single item."""
    offsets = lengths_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The union of half-open intervals, in order; those that touch become one."""
    order = np.argsort(starts)
    starts = starts[order]
    reach = np.maximum.accumulate(ends[order])
    opens = np.ones(len(starts), bool)
    opens[1:] = starts[1:] > reach[:-1]
    return starts[opens], reach[np.roll(opens, -1)]


def splitmix64(values: np.ndarray | int) -> np.ndarray | int:
    """The SplitMix64 scrambling of unsigned 64-bit values, or of one Python integer."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values = (values ^ values >> shift) * factor & 0xFFFFFFFFFFFFFFFF
    return values ^ values >> 31


def union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Add the links ``a``-``b`` to ``roots``, which maps each node to the least one it reaches."""
    while (apart := roots[a] != roots[b]).any():
        a, b = roots[a[apart]], roots[b[apart]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while ((above := roots[roots]) != roots).any():
            roots[:] = above
