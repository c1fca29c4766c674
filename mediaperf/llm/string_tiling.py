"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993), on token ids from 0 to 2**31."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from mediaperf.llm.arrays import (
    HASH_MULTIPLIER,
    lengths_to_bounds,
    expand_ranges,
    find_run_bounds,
    mix64,
)

_INVERSE_MULTIPLIER = np.uint64(pow(int(HASH_MULTIPLIER), -1, 2**64))


class Tile(NamedTuple):
    item_start: int
    doc_start: int
    length: int


def greedy_tiles(item: np.ndarray, doc: np.ndarray, min_match: int) -> list[Tile]:
    """Repeatedly mark the longest common run of unmarked tokens until no run of ``min_match`` tokens remains.

    Ties are broken by position in the item, then by position in the document. Each pass finds
    the runs of at least the current search length, which is halved between passes.
    """
    item_unmarked = np.ones(len(item), bool)
    doc_unmarked = np.ones(len(doc), bool)
    tiles = []
    search_length = min(len(item), len(doc))
    while search_length >= min_match and item_unmarked.any():
        heap = sorted(
            _find_maximal_matches(item, doc, item_unmarked, doc_unmarked, search_length)
        )
        while heap:
            negated_length, i, j = heapq.heappop(heap)
            length = -negated_length
            unmarked = item_unmarked[i : i + length] & doc_unmarked[j : j + length]
            if unmarked.all():
                item_unmarked[i : i + length] = doc_unmarked[j : j + length] = False
                tiles.append(Tile(i, j, length))
            elif unmarked.any():
                run_bounds = find_run_bounds(unmarked).tolist()
                for start, end in zip(run_bounds, run_bounds[1:]):
                    if unmarked[start] and end - start >= search_length:
                        heapq.heappush(heap, (start - end, i + start, j + start))
        search_length = (
            max(search_length // 2, min_match) if search_length > min_match else 0
        )
    return sorted(tiles)


def _find_maximal_matches(
    item: np.ndarray,
    doc: np.ndarray,
    item_unmarked: np.ndarray,
    doc_unmarked: np.ndarray,
    search_length: int,
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(-length, item_start, doc_start)`` for each maximal match of unmarked tokens."""
    for i, j in _find_match_starts(
        item, doc, item_unmarked, doc_unmarked, search_length
    ):
        limit = min(len(item) - i, len(doc) - j)
        is_match = (
            (item[i : i + limit] == doc[j : j + limit])
            & item_unmarked[i : i + limit]
            & doc_unmarked[j : j + limit]
        )
        length = limit if is_match.all() else int(is_match.argmin())
        if length >= search_length:
            yield -length, i, j


def _find_match_starts(
    item: np.ndarray,
    doc: np.ndarray,
    item_unmarked: np.ndarray,
    doc_unmarked: np.ndarray,
    length: int,
) -> Iterator[tuple[int, int]]:
    """Yield pairs of start offsets that have equal hashes and are not preceded by equal unmarked tokens.

    In periodic text, nearly all pairs fall inside a longer match. Sorting the item's offsets by hash and
    then by preceding token makes those pairs contiguous, so they are skipped without being enumerated.
    """
    item_starts, item_hashes = _rolling_hashes(item, item_unmarked, length)
    doc_starts, doc_hashes = _rolling_hashes(doc, doc_unmarked, length)
    unique_hashes, item_groups = np.unique(item_hashes, return_inverse=True)
    doc_groups = np.searchsorted(unique_hashes, doc_hashes)
    is_hit = doc_groups < np.searchsorted(unique_hashes, doc_hashes, "right")
    doc_starts = doc_starts[is_hit]
    doc_groups = doc_groups[is_hit]
    if not len(doc_starts):
        return

    # The sentinels 0 (item) and 1 (document) mean "no unmarked preceding token" and never match anything.
    item_keys = (
        item_groups << 32
        | np.append(0, np.where(item_unmarked, item + 2, 0))[item_starts]
    )
    doc_keys = (
        doc_groups << 32 | np.append(1, np.where(doc_unmarked, doc + 2, 1))[doc_starts]
    )
    order = np.argsort(item_keys)
    bounds = np.searchsorted(
        item_keys[order],
        [doc_groups << 32, doc_keys, doc_keys + 1, (doc_groups + 1) << 32],
    )
    for lo, hi in zip(bounds[::2], bounds[1::2]):
        item_offsets = item_starts[order[expand_ranges(lo, hi - lo)]]
        doc_offsets = np.repeat(doc_starts, hi - lo)
        yield from zip(item_offsets.tolist(), doc_offsets.tolist())


def _rolling_hashes(
    tokens: np.ndarray, unmarked: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and Karp-Rabin hash (modulo 2**64) of each window of ``length`` unmarked tokens."""
    terms = mix64(tokens.astype(np.uint64)) * np.cumprod(
        np.full(len(tokens), HASH_MULTIPLIER)
    )
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms)])
    n_unmarked = lengths_to_bounds(unmarked)
    starts = np.flatnonzero(n_unmarked[length:] - n_unmarked[:-length] == length)
    inverse_powers = np.cumprod(np.full(len(tokens), _INVERSE_MULTIPLIER))
    return (
        starts,
        (prefix_sums[starts + length] - prefix_sums[starts]) * inverse_powers[starts],
    )
