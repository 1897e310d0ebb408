"""Vectorised suffix array construction and search for a single shard."""

from collections.abc import Iterator

import numpy as np

from orderloom.llm.arrays import (
    run_start_mask,
    uint64_windows,
    concat_ranges,
    sort_order,
)

_SYMBOL_BITS = 9
_KEY_SYMBOLS = 4


def two_stage_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes of a byte array, in lexicographic order.

    Only S-type suffixes (those smaller than their successor, about half) are sorted directly. The
    order of the remaining L-type suffixes is then induced in one scan over the first-byte buckets.
    """
    if not len(text):
        return np.zeros(0, np.int64)
    is_s_type = _smaller_than_successor(text)
    return _induce_l_type_suffixes(
        text, is_s_type, _sort_s_type_suffixes(text, is_s_type)
    )


def _smaller_than_successor(text: np.ndarray) -> np.ndarray:
    run_starts = np.flatnonzero(run_start_mask(text))
    is_ascending = np.append(text[run_starts[:-1]] < text[run_starts[1:]], False)
    return np.repeat(is_ascending, np.diff(run_starts, append=len(text)))


def _sort_s_type_suffixes(text: np.ndarray, is_s_type: np.ndarray) -> np.ndarray:
    """Sort S-type suffixes by their bytes up to the next S-type suffix, then by prefix doubling."""
    starts = np.flatnonzero(is_s_type)
    count = len(starts)
    # Pack each byte with its type so that tied suffixes have S-type positions at the same offsets.
    symbols = np.append(2 * text.astype(np.int64) + is_s_type + 1, [0] * _KEY_SYMBOLS)
    last_s_index = np.append(np.cumsum(is_s_type), [count] * _KEY_SYMBOLS) - 1

    rank = np.zeros(count, np.int64)
    jump = np.arange(count)
    tied = np.arange(count)
    slots = np.arange(count)
    depth = 0
    deferred = [(tied[:0], slots[:0])]
    while len(tied):
        keys, positions = rank[tied], starts[tied] + depth
        for offset in range(_KEY_SYMBOLS):
            keys = keys << _SYMBOL_BITS | symbols[offset:][positions]
        jump[tied] = last_s_index[positions + _KEY_SYMBOLS - 1]
        tied, slots = _break_ties(rank, tied, slots, keys)
        can_jump = jump[tied] > tied
        deferred.append((tied[can_jump], slots[can_jump]))
        tied = tied[~can_jump]
        slots = slots[~can_jump]
        depth = depth + _KEY_SYMBOLS

    tied, slots = map(np.concatenate, zip(*deferred))
    slots.sort()
    while len(tied):
        targets = jump[tied]
        jump[tied] = jump[targets]
        tied, slots = _break_ties(rank, tied, slots, rank[tied] * count + rank[targets])

    sorted_suffixes = np.empty(count, np.int64)
    sorted_suffixes[rank] = starts
    return sorted_suffixes


def _break_ties(
    rank: np.ndarray, tied: np.ndarray, slots: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Assign ``tied`` suffixes to ascending ``slots`` by key; return remaining ties and their slots.

    Updates ``rank`` in place, giving each suffix the first slot among those with the same key.
    """
    order = sort_order(keys)
    tied = tied[order]
    is_group_start = run_start_mask(keys[order])
    rank[tied] = np.maximum.accumulate(slots * is_group_start)
    remaining = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
    return tied[remaining], slots[remaining]


def _induce_l_type_suffixes(
    text: np.ndarray, is_s_type: np.ndarray, s_suffixes: np.ndarray
) -> np.ndarray:
    """Place sorted ``s_suffixes`` at the bucket tails, then induce L-type suffixes at the heads."""
    bucket_sizes = np.bincount(text, minlength=256)
    l_type_counts = bucket_sizes - np.bincount(text[s_suffixes], minlength=256)
    bucket_ends = np.cumsum(bucket_sizes)
    bucket_heads = bucket_ends - bucket_sizes
    suffixes = np.empty(len(text), np.int64)
    suffixes[
        np.arange(len(s_suffixes)) + np.cumsum(l_type_counts)[text[s_suffixes]]
    ] = s_suffixes
    follows_l_type = np.insert(~is_s_type, 0, False)

    def induce_predecessors(positions: np.ndarray) -> None:
        predecessors = positions[np.flatnonzero(follows_l_type[positions])] - 1
        first_bytes = text[predecessors]
        counts = np.bincount(first_bytes, minlength=256)
        suffixes[concat_ranges(bucket_heads, counts)] = predecessors[
            np.argsort(first_bytes, kind="stable")
        ]
        bucket_heads[:] += counts

    induce_predecessors(np.array([len(text)]))
    for byte in np.flatnonzero(bucket_sizes):
        cursor = bucket_ends[byte] - bucket_sizes[byte]
        # A run of this byte inserts more suffixes at the bucket head during the scan.
        while cursor < (head := bucket_heads[byte]):
            induce_predecessors(suffixes[cursor:head])
            cursor = head
        induce_predecessors(suffixes[cursor : bucket_ends[byte]])
    return suffixes


def lcp_array(text: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return each sorted suffix's longest common prefix (LCP) length with the previous one.

    The first entry is 0. If two adjacent suffixes are preceded by the same symbol, their LCP is one
    less than that of the suffixes starting at that symbol. Only the remaining (irreducible) pairs
    are compared, eight bytes at a time.
    """
    size, width = len(text), text.itemsize
    prev_suffix = np.full(size, size)
    prev_suffix[suffixes[1:]] = suffixes[:-1]
    prev_symbol = np.insert(text.astype(np.promote_types(text.dtype, np.int16)), 0, -1)
    active = np.flatnonzero(
        (prev_symbol[:size] != prev_symbol[prev_suffix]) | (prev_suffix == size)
    )

    blocks = uint64_windows(text.view(np.uint8))[::width]
    match_ends = np.zeros(size, np.int64)
    left = active
    right = prev_suffix[active]
    step = 8 // width
    while len(active):
        diff_bits = blocks[left] ^ blocks[right]
        match_lengths = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) // (
            8 * width
        )
        match_lengths = np.minimum(match_lengths, size - np.maximum(left, right))
        match_ends[active] = left + match_lengths
        remaining = np.flatnonzero(match_lengths == step)
        active = active[remaining]
        left = left[remaining] + step
        right = right[remaining] + step
    return np.maximum.accumulate(match_ends)[suffixes] - suffixes


def word_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of a sequence of word ids by prefix doubling.

    Negative symbols are separators: they terminate suffixes and never start one. The last symbol
    must be a separator.
    """
    rank = np.cumsum(symbols < 0) - 1
    starts = np.flatnonzero(symbols >= 0)
    num_separators = len(symbols) - len(starts)
    tied, slots = _break_ties(
        rank, starts, np.arange(num_separators, len(symbols)), symbols[starts]
    )
    depth = 1
    while len(tied):
        keys = rank[tied] * len(symbols) + rank[tied + depth]
        tied, slots = _break_ties(rank, tied, slots, keys)
        depth *= 2
    suffixes = np.empty(len(starts), np.int64)
    suffixes[rank[starts] - num_separators] = starts
    return suffixes


def maximal_matches(
    symbols: np.ndarray,
    suffixes: np.ndarray,
    pattern: np.ndarray,
    min_lengths: np.ndarray,
) -> Iterator[np.ndarray]:
    """Find maximal exact matches by binary-searching all suffixes of ``pattern``, word by word.

    Yields arrays with three rows: position in ``symbols``, position in ``pattern`` and length. Each
    match cannot be extended in either direction and meets ``min_lengths`` at its pattern position.
    ``pattern`` must end with a separator. Its separators must not occur in ``symbols``, and
    ``min_lengths`` must be 0 at their positions.
    """

    def lower_bound(
        targets: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        low, high = low.copy(), high.copy()
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            is_below = symbols[suffixes[middle] + depth] < targets[active]
            low[active] = np.where(is_below, middle + 1, low[active])
            high[active] = np.where(is_below, high[active], middle)
        return low

    starts, depth = np.flatnonzero(min_lengths), 0
    low, high = np.zeros_like(starts), np.full_like(starts, len(suffixes))
    while len(starts):
        targets = pattern[starts + depth]
        next_low = lower_bound(targets, low, high)
        next_high = lower_bound(targets + 1, next_low, high)
        # Suffixes excluded from the range at this step match exactly ``depth`` words.
        for first, end in ((low, next_low), (next_high, high)):
            counts = np.where(min_lengths[starts] <= depth, end - first, 0)
            text_pos = suffixes[concat_ranges(first, counts)]
            pattern_pos = np.repeat(starts, counts)
            matches = np.stack([text_pos, pattern_pos, np.full_like(text_pos, depth)])
            yield matches[:, symbols[text_pos - 1] != pattern[pattern_pos - 1]]
        has_match = next_low < next_high
        starts, low, high, depth = (
            starts[has_match],
            next_low[has_match],
            next_high[has_match],
            depth + 1,
        )
