"""Co-locate identical text windows without shuffling one row per window.

The *anchor* of a window is its minimizer: the minimum hash of its shorter n-grams (Schleimer et al.,
"Winnowing", 2003). Identical windows have the same anchor, and adjacent windows usually do too. A
window with a unique anchor cannot be a duplicate and is not shuffled. All other windows are
partitioned by ``home``, a key derived from the first document containing their anchor. Adjacent
windows with the same key are merged into one *passage*, so duplicated text is shuffled once, as a unit.

Hashes are only used for partitioning. A collision shuffles an extra passage but never changes the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from mediaperf.llm.arrays import (
    to_binary_column,
    split_batches_by_bytes,
    lengths_to_bounds,
    sliding_uint64,
    flatten_bytes,
    ngram_hashes,
    expand_ranges,
    find_run_bounds,
    mix64,
    approximate_word_hashes,
)
from mediaperf.llm.blocks import (
    Blocks,
    aggregate_across_blocks,
    unpack_global_aggregates,
    cogroup_blocks,
)
from mediaperf.llm.corpus import IDENTITY_COLUMNS, checkpoint_and_free_shuffle

PASSAGE_SCHEMA = (
    "home long, block long, rank long, text_hash long, start long, text binary"
)
SPANS_SCHEMA = "array<struct<start: long, end: long>>"
SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

# Windows are hashed in chunks that fit in the CPU cache. A passage covers at most one chunk of windows.
_CHUNK_SIZE = 2**15


class SlidingWindowSpec(NamedTuple):
    """Sliding windows of ``width`` bytes or words. Word windows require exactly one space after each word."""

    width: int
    of_words: bool
    recur_within_documents: bool

    @property
    def gram_width(self) -> int:
        """N-gram width, large enough to limit chance matches and the extra text shuffled around a duplicate."""
        return max(2 * self.width // 5 if self.of_words else 13 * self.width // 20, 1)


class _AnchorRuns(NamedTuple):
    """A block's runs of adjacent windows that share an anchor, with metadata for each distinct anchor."""

    doc: np.ndarray
    first_window: np.ndarray
    end_window: np.ndarray
    anchor_index: np.ndarray
    anchors: np.ndarray
    homes: np.ndarray
    recurs: np.ndarray


def find_candidate_passages(
    blocks: Blocks, window_spec: SlidingWindowSpec
) -> DataFrame:
    """Return passages covering all potential duplicate windows; ``start`` is the byte offset in the document."""

    def get_anchor_keys(docs: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        runs = _build_anchor_runs(docs, window_spec)
        return runs.anchors, runs.homes

    def extract_block_passages(docs: pa.Table, aggregates: pa.Table) -> pa.Table:
        return _extract_passages(docs, aggregates, window_spec)

    return checkpoint_and_free_shuffle(
        cogroup_blocks(
            blocks,
            aggregate_across_blocks(blocks, get_anchor_keys, np.minimum, np.int32),
            extract_block_passages,
            PASSAGE_SCHEMA,
        )
    )


def map_shards(
    passages: DataFrame,
    func: Callable[[pa.Table], pa.Table],
    schema: str,
    shard_bytes: int,
) -> DataFrame:
    """Sort passages by ``home`` and corpus order, then apply ``func`` to shards of about ``shard_bytes``.

    A skewed ``home`` key is therefore spread over many shards and tasks. Each shard gets two extra
    columns: ``shard``, its id, and ``is_split``, whether the row's key may also appear in another shard.
    """

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        first_shard_id = TaskContext.get().partitionId() << 32
        for shard_id, (rows, is_split) in enumerate(
            _split_into_shards(batches, shard_bytes), first_shard_id
        ):
            shard = rows.append_column("shard", pa.array(np.full(len(rows), shard_id)))
            yield from func(
                shard.append_column("is_split", pa.array(is_split))
            ).to_batches()

    sort_keys = ("home", *IDENTITY_COLUMNS, "start")
    return (
        passages.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(process_partition, schema)
    )


def word_bounds(data: np.ndarray) -> np.ndarray:
    """Return word boundary offsets, where each word includes its trailing space."""
    return np.concatenate([[0], np.flatnonzero(data == ord(" ")) + 1])


def remove_spans(
    text: bytes, spans: Iterable[tuple[int, int]]
) -> tuple[bytes, list[tuple[int, int]]]:
    """Remove ``spans`` from ``text`` and return the remaining text and the merged spans."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    bounds = [0, *(offset for span in merged for offset in span), len(text)]
    return (
        b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2])),
        merged,
    )


def _build_anchor_runs(docs: pa.Table, window_spec: SlidingWindowSpec) -> _AnchorRuns:
    doc_index, first_window, end_window, anchors = _find_runs(docs["text"], window_spec)
    order = np.argsort(anchors)
    group_bounds = find_run_bounds(anchors[order])
    sizes = np.diff(group_bounds)
    ranks = docs["rank"].to_numpy()[doc_index[order]]
    anchor_index = np.empty_like(order)
    anchor_index[order] = np.repeat(np.arange(len(sizes)), sizes)
    min_rank = np.minimum.reduceat(ranks, group_bounds[:-1])
    is_repeated = (
        sizes > 1
        if window_spec.recur_within_documents
        else min_rank < np.maximum.reduceat(ranks, group_bounds[:-1])
    )
    return _AnchorRuns(
        doc_index,
        first_window,
        end_window,
        anchor_index,
        anchors[order[group_bounds[:-1]]],
        _rank_to_partition_key(min_rank),
        is_repeated,
    )


def _rank_to_partition_key(ranks: np.ndarray) -> np.ndarray:
    """Hash ranks to 32-bit partition keys. Collisions are harmless: the documents just share a key."""
    bits = ranks.astype(np.uint64)
    return (bits ^ mix64(bits >> np.uint64(32))).astype(np.int32)


def _find_runs(
    texts: pa.ChunkedArray, window_spec: SlidingWindowSpec
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return each run's document index, first window, end window and anchor. Windows index the concatenated texts."""
    data, doc_bounds = flatten_bytes(texts)
    gram_width = window_spec.gram_width
    if window_spec.of_words:
        word_offsets = word_bounds(data)
        values = approximate_word_hashes(data, word_offsets[:-1], word_offsets[1:])
        step = 1
        unused_bits = 0
        doc_bounds = np.searchsorted(word_offsets, doc_bounds)
    else:
        values = sliding_uint64(data)
        step = min(gram_width, 8)
        unused_bits = 64 - 8 * step
    offsets = [*range(0, gram_width - step, step), gram_width - step]
    grams_per_window = window_spec.width - gram_width + 1

    n_windows = max(doc_bounds[-1] - window_spec.width + 1, 0)
    doc_ends = np.maximum(doc_bounds[1:] - window_spec.width + 1, doc_bounds[:-1])
    is_run_start = np.zeros(doc_bounds[-1] + 1, bool)
    is_run_start[doc_bounds] = is_run_start[doc_ends] = is_run_start[::_CHUNK_SIZE] = (
        is_run_start[n_windows]
    ) = True
    anchors = [np.zeros(0, np.uint64)]
    for start in range(0, n_windows, _CHUNK_SIZE):
        stop = min(start + _CHUNK_SIZE, n_windows)
        chunk = values[start : stop + window_spec.width] & np.uint64(
            2**64 - 1 >> unused_bits
        )
        gram_hashes = ngram_hashes(chunk, offsets, stop - start + grams_per_window - 1)
        min_hashes = _sliding_minimum(gram_hashes, grams_per_window)
        is_run_start[start + 1 : stop] |= min_hashes[1:] != min_hashes[:-1]
        if window_spec.recur_within_documents:
            # In periodic text, an anchor leaving the window is replaced by a copy that must be counted separately.
            is_run_start[start + 1 : stop] |= (
                min_hashes[:-1] == gram_hashes[: len(min_hashes) - 1]
            )
        anchors.append(min_hashes[is_run_start[start:stop]])

    bounds = np.flatnonzero(is_run_start[: n_windows + 1])
    doc_index = np.searchsorted(doc_bounds, bounds[:-1], "right") - 1
    within_doc = bounds[:-1] < doc_ends[doc_index]
    return (
        doc_index[within_doc],
        bounds[:-1][within_doc],
        bounds[1:][within_doc],
        mix64(np.concatenate(anchors)[within_doc]),
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _extract_passages(
    docs: pa.Table, aggregates: pa.Table, window_spec: SlidingWindowSpec
) -> pa.Table:
    runs = _build_anchor_runs(docs, window_spec)
    is_shared, anchor_keys = unpack_global_aggregates(aggregates, runs.homes)
    candidates = np.flatnonzero((is_shared | runs.recurs)[runs.anchor_index])
    doc_index = runs.doc[candidates]
    partition_keys = anchor_keys[runs.anchor_index[candidates]]
    passage_bounds = find_run_bounds(
        doc_index,
        partition_keys,
        candidates - np.arange(len(candidates)),
        runs.first_window[candidates] // _CHUNK_SIZE,
    )
    first = passage_bounds[:-1]
    last = passage_bounds[1:] - 1

    data, doc_bounds = flatten_bytes(docs["text"])
    starts = runs.first_window[candidates[first]]
    ends = runs.end_window[candidates[last]] + window_spec.width - 1
    if window_spec.of_words:
        word_offsets = word_bounds(data)
        starts = word_offsets[starts]
        ends = word_offsets[ends]
    return pa.table(
        {
            "home": partition_keys[first].astype(np.int64),
            **{
                name: docs[name].take(doc_index[first])
                for name in ("block", *IDENTITY_COLUMNS)
            },
            "start": starts - doc_bounds[doc_index[first]],
            "text": to_binary_column(
                data[expand_ranges(starts, ends - starts)],
                lengths_to_bounds(ends - starts),
            ),
        }
    )


def _split_into_shards(
    batches: Iterable[pa.RecordBatch], shard_bytes: int
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Split a partition into shards, at ``home`` boundaries if possible, and flag rows whose key may span shards."""
    buffer, first_key_is_split = None, True
    for batch in split_batches_by_bytes(batches, "text", shard_bytes):
        batch_table = pa.Table.from_batches([batch])
        buffer = (
            batch_table if buffer is None else pa.concat_tables([buffer, batch_table])
        )
        while (
            len(buffer) > 1
            and (end_offsets := np.cumsum(pc.binary_length(buffer["text"]).to_numpy()))[
                -1
            ]
            > shard_bytes
        ):
            keys = buffer["home"].to_numpy()
            max_rows = max(np.searchsorted(end_offsets, shard_bytes, "right"), 1)
            key_boundary = np.searchsorted(keys, keys[max_rows])
            n_rows = int(key_boundary or max_rows)
            yield buffer[:n_rows], (keys[:n_rows] == keys[0]) & (
                first_key_is_split or not key_boundary
            )
            buffer = buffer[n_rows:]
            first_key_is_split = not key_boundary
    if buffer is not None:
        keys = buffer["home"].to_numpy()
        yield buffer, (keys == keys[0]) & first_key_is_split | (keys == keys[-1])
