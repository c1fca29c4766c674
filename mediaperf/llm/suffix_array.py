"""Suffix array for a single shard, sorted only up to the length of the search patterns."""

from __future__ import annotations

import numpy as np

from mediaperf.llm.arrays import sliding_uint64

# Two group ids and an offset are packed into one 64-bit sort key.
_BITS = 21
MAX_BYTES = 2**_BITS - 1

_LANE_LENGTH = 251


def sort_suffixes(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix start offsets, sorted by the first ``depth`` bytes and then by offset.

    Uses prefix doubling (Larsson and Sadakane, "Faster suffix sorting", 2007). Suffixes with equal
    prefixes form a group. Each pass doubles the sorted depth by ordering each group by the group ids
    of the suffixes that follow the shared prefix. Singleton groups are skipped in later passes.
    """
    n = len(data)
    if n > MAX_BYTES:
        raise ValueError(f"A shard may hold {MAX_BYTES} bytes at most.")
    keys, sorted_depth = _pack_prefixes(data, depth)
    suffix_array = np.empty(n, np.int64)
    group_by_suffix = np.zeros(n + depth, np.int32)
    suffixes = np.arange(n)
    slots = np.arange(n, dtype=np.int32)
    while len(slots):
        keys <<= _BITS
        keys |= suffixes
        keys.sort()
        suffix_array[slots] = suffixes = keys & MAX_BYTES
        if sorted_depth == depth:
            break
        keys >>= _BITS
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        group_by_suffix[suffixes] = group_ids = np.maximum.accumulate(
            (slots + 1) * is_group_start[:-1]
        )
        unsorted = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        suffixes = suffixes[unsorted]
        slots = slots[unsorted]
        step = min(sorted_depth, depth - sorted_depth)
        keys = (
            group_ids[unsorted].astype(np.int64) << _BITS
            | group_by_suffix[step:][suffixes]
        )
        sorted_depth += step
    return suffix_array


def compute_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each sorted suffix and its predecessor, capped at ``depth``.

    Follows Kasai et al. (2001): in text order, the LCP drops by at most one from one suffix to the
    next, so comparisons resume from that length. The text is split into lanes that are scanned
    in lockstep to vectorize the loop.
    """
    n, words = len(data), sliding_uint64(data)
    predecessors = np.empty(n, np.int32)
    lengths = np.empty(n, np.int32)
    predecessors[suffix_array] = np.concatenate([[n], suffix_array])[:-1]
    lcp = pred_starts = np.zeros(n // _LANE_LENGTH + 1, np.int64)
    for step in range(min(_LANE_LENGTH, n)):
        starts = np.arange(step, n, _LANE_LENGTH)
        lcp = lcp[: len(starts)]
        last_pred_starts = pred_starts[: len(starts)]
        pred_starts = predecessors[step::_LANE_LENGTH]
        # Suffixes tied at full depth are not in lexicographic order, so their LCP carries over only to the same pair.
        lcp = np.maximum(lcp - 1, 0) * (
            (lcp < depth) | (pred_starts == last_pred_starts + 1)
        )
        limit = np.minimum(n - np.maximum(starts, pred_starts), depth)
        active_lanes = np.flatnonzero(lcp < limit)
        while len(active_lanes):
            active_lcp = lcp[active_lanes]
            diff_bits = (
                words[starts[active_lanes] + active_lcp]
                ^ words[pred_starts[active_lanes] + active_lcp]
            )
            n_equal = np.bitwise_count((diff_bits - np.uint64(1)) & ~diff_bits) >> 3
            lcp[active_lanes] = active_lcp = active_lcp + n_equal
            active_lanes = active_lanes[
                (n_equal == 8) & (active_lcp < limit[active_lanes])
            ]
        lengths[step::_LANE_LENGTH] = lcp = np.minimum(lcp, limit)
    return lengths[suffix_array]


def sliding_byte_windows(data: np.ndarray, width: int) -> np.ndarray:
    """Return a strided view of the ``width`` bytes starting at each offset."""
    return np.ndarray(
        len(data),
        f"S{width}",
        np.concatenate([data, np.zeros(width, np.uint8)]),
        strides=(1,),
    )


def find_last_matches(
    data: np.ndarray, suffix_array: np.ndarray, patterns: np.ndarray
) -> np.ndarray:
    """Binary search ``suffix_array`` for the index of each pattern's last match. All patterns must occur in ``data``."""
    return (
        np.searchsorted(
            sliding_byte_windows(data, patterns.itemsize),
            patterns,
            "right",
            sorter=suffix_array,
        )
        - 1
    )


def _pack_prefixes(data: np.ndarray, depth: int) -> tuple[np.ndarray, int]:
    """Return each suffix's leading bytes packed into an integer, and how many bytes fit given the alphabet size."""
    codes = np.cumsum(np.bincount(data, minlength=256) > 0).astype(np.uint16)
    bits_per_symbol = max(int(codes[-1]).bit_length(), 1)
    n_packed = min(2 * _BITS // bits_per_symbol, depth)
    symbols = np.concatenate([codes[data], np.zeros(n_packed, np.uint16)])
    keys = np.zeros(len(data), np.int64)
    for offset in range(n_packed):
        keys <<= bits_per_symbol
        keys |= symbols[offset : offset + len(data)]
    return keys, n_packed
