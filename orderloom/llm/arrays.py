"""NumPy helpers for vectorised processing within a task."""

import numpy as np

# Odd multipliers with well-distributed bits.
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_HASH_BASE = 0x9E3779B97F4A7C15


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = np.cumsum(lengths) - lengths
    return np.repeat(starts - offsets, lengths) + np.arange(lengths.sum())


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is True at the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def sort_order(keys: np.ndarray) -> np.ndarray:
    """Argsort non-negative integers; several times faster when key and index pack into 63 bits."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        return np.argsort(keys)
    return np.sort(keys << index_bits | np.arange(len(keys))) & ((1 << index_bits) - 1)


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Read a zero-padded little-endian uint64 at every byte offset, including ``len(data)``."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit-mixing function to unsigned 64-bit integers."""
    for multiplier in _MIX_MULTIPLIERS:
        values = values * multiplier
        values ^= values >> np.uint64(31)
    return values


def rolling_hashes(
    hashes: np.ndarray, width: int, current_width: int = 1
) -> np.ndarray:
    """Combine hashes of ``current_width`` windows into a hash of each ``width`` sliding window."""
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = (
            hashes[:-step] * np.uint64(pow(_HASH_BASE, step, 2**64)) + hashes[step:]
        )
        current_width += step
    return hashes


def rolling_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def component_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's connected component, for edges ``left``-``right``."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, ancestors := roots[roots]):
            roots = ancestors
        left, right = roots[left], roots[right]
        unmerged = left != right
        left, right = left[unmerged], right[unmerged]
    return roots
