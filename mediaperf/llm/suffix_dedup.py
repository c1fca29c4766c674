"""Exact substring deduplication across documents, using one suffix array per shard.

Candidate passages are shuffled into shards (see ``passages``). Within a shard, equal substrings are
adjacent in the suffix array, and the LCP array gives the group boundaries. Shards that share a
``home`` key are then merged, and only text not yet marked for removal is stored for that step:
Spark finds each shard's substrings that occur in an earlier document in another shard, and the
shard locates them in its suffix array by binary search.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mediaperf.llm.arrays import (
    to_binary_column,
    lengths_to_bounds,
    flatten_bytes,
    expand_ranges,
    find_run_bounds,
)
from mediaperf.llm.blocks import partition_into_blocks, cogroup_blocks
from mediaperf.llm.corpus import (
    IDENTITY_COLUMNS,
    checkpoint_and_free_shuffle,
    rewrite_texts,
    sanitize_text,
)
from mediaperf.llm.passages import (
    SPANS_SCHEMA,
    SPANS_TYPE,
    SlidingWindowSpec,
    find_candidate_passages,
    remove_spans,
    map_shards,
)
from mediaperf.llm.suffix_array import (
    MAX_BYTES,
    compute_lcp_array,
    find_last_matches,
    sort_suffixes,
    sliding_byte_windows,
)
from mediaperf.operators.joins import lookup_join

# A document segment: a span to remove if its text is empty, otherwise a passage pending the cross-shard check.
_SEGMENT_SCHEMA = "home long, shard long, block long, rank long, text_hash long, start long, end long, text binary"

_LEAST_WAVE_BYTES = 2**26


class _SuffixIndex(NamedTuple):
    """A shard's suffix array, split into groups of suffixes with the same prefix.

    ``holder`` maps each suffix array entry to its document's index in ``ranks``, or to ``len(ranks)`` if
    the prefix extends past the end of its passage. ``first_holder`` is the minimum ``holder`` per group.
    """

    data: np.ndarray
    passage_bounds: np.ndarray
    order: np.ndarray
    group_bounds: np.ndarray
    ranks: np.ndarray
    holder: np.ndarray
    first_holder: np.ndarray


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 50,
    block_bytes: int = 2**21,
    shard_bytes: int = 2**19,
) -> DataFrame:
    """Remove every substring of ``min_bytes`` bytes that also occurs in a document with a smaller ``doc_id``.

    Texts are compared as UTF-8 against the original input, and matches never span document boundaries.
    ``block_bytes`` and ``shard_bytes`` limit memory per task and do not affect the result.

    Returns one row per input row with ``doc_id``, the identity columns, ``n_bytes``, the maximal removed
    ``spans``, the ``kept`` bytes, and those bytes decoded as ``text``, with partial characters replaced by
    U+FFFD. Nothing is removed from null, empty or short text. Rows with the same id, including duplicate
    rows, are not deduplicated against each other.
    """
    if not 1 <= min_bytes <= shard_bytes <= MAX_BYTES // 2:
        raise ValueError(f"Choose 1 <= min_bytes <= shard_bytes <= {MAX_BYTES // 2}.")
    blocks = partition_into_blocks(docs, sanitize_text().cast("binary"), block_bytes)
    passages = find_candidate_passages(
        blocks,
        SlidingWindowSpec(min_bytes, of_words=False, recur_within_documents=False),
    )
    segments = checkpoint_and_free_shuffle(
        map_shards(
            passages,
            lambda shard: _find_local_duplicates(shard, min_bytes),
            _SEGMENT_SCHEMA,
            shard_bytes,
        )
    )

    is_duplicate = F.octet_length("text") == 0
    cross_shard_spans = _merge_in_batches(
        segments.filter(~is_duplicate),
        min_bytes,
        max(blocks.n_bytes, _LEAST_WAVE_BYTES),
    )
    duplicate_spans = reduce(
        DataFrame.union, cross_shard_spans, segments.filter(is_duplicate)
    ).drop("home", "shard", "text")
    schema = f"doc_id long, rank long, text_hash long, n_bytes long, spans {SPANS_SCHEMA}, kept binary"
    result = cogroup_blocks(blocks, duplicate_spans, _remove_spans, schema)
    return result.withColumn("text", F.make_valid_utf8(F.col("kept").cast("string")))


def without_repeated_bytes(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Replace ``text`` with the output of ``remove_repeated_bytes``, preserving all input rows and columns.

    ``n_chars`` is recomputed, and null text stays null.
    """
    changed_docs = (
        remove_repeated_bytes(docs, min_bytes)
        .filter(F.size("spans") > 0)
        .select(*IDENTITY_COLUMNS, "text")
    )
    return rewrite_texts(docs, changed_docs, F.col("text"))


def _merge_in_batches(
    pending_segments: DataFrame, width: int, batch_bytes: int
) -> Iterator[DataFrame]:
    """Yield the cross-shard duplicate spans for one batch of ``home`` keys at a time.

    The merge shuffles a full substring twice for every input byte, and more keys are split across shards as
    the corpus grows. Each batch therefore shuffles about ``batch_bytes`` and frees them before the next starts.
    """
    n_substrings = pending_segments.agg(
        F.zeroifnull(F.sum(F.octet_length("text") - width + 1))
    ).first()[0]
    n_batches = 1 + 2 * width * n_substrings // batch_bytes
    for batch_id in range(n_batches):
        shards = pending_segments.filter(
            F.pmod(F.xxhash64("home"), n_batches) == batch_id
        )
        cogrouped = shards.groupBy("shard").cogroup(
            _held_earlier_elsewhere(shards, width).groupBy("shard")
        )
        yield checkpoint_and_free_shuffle(
            cogrouped.applyInArrow(
                lambda shard, duplicates: _find_cross_shard_duplicates(
                    shard, duplicates, width
                ),
                _SEGMENT_SCHEMA,
            )
        )


def _held_earlier_elsewhere(shards: DataFrame, width: int) -> DataFrame:
    """Return the (``shard``, ``string``) pairs whose substring occurs in an earlier document in another shard."""
    substrings = shards.groupBy("shard").applyInArrow(
        lambda shard: _distinct_strings(shard, width),
        "shard long, string binary, rank long",
    )
    rank_bounds = substrings.groupBy("string").agg(
        F.min("rank").alias("first"), F.max("rank").alias("last")
    )
    return (
        lookup_join(substrings, rank_bounds.filter("first < last"), "string")
        .filter("first < rank")
        .select("shard", "string")
    )


def _build_suffix_index(shard: pa.Table, width: int) -> _SuffixIndex:
    data, passage_bounds = flatten_bytes(shard["text"])
    suffix_array = sort_suffixes(data, width)
    group_bounds = np.append(
        np.flatnonzero(compute_lcp_array(data, suffix_array, width) < width), len(data)
    )

    ranks, doc_by_passage = np.unique(shard["rank"].to_numpy(), return_inverse=True)
    run_values = np.column_stack(
        [doc_by_passage, np.full(len(shard), len(ranks))]
    ).astype(np.int32)
    run_lengths = np.column_stack(
        [np.diff(passage_bounds) - width + 1, np.full(len(shard), width - 1)]
    )
    doc_by_suffix = np.repeat(run_values.ravel(), run_lengths.ravel())[suffix_array]
    first_doc_by_group = np.minimum.reduceat(doc_by_suffix, group_bounds[:-1])
    return _SuffixIndex(
        data,
        passage_bounds,
        suffix_array,
        group_bounds,
        ranks,
        doc_by_suffix,
        first_doc_by_group,
    )


def _distinct_strings(shard: pa.Table, width: int) -> pa.Table:
    index = _build_suffix_index(shard, width)
    valid_groups = np.flatnonzero(index.first_holder < len(index.ranks))
    substrings = sliding_byte_windows(index.data, width)[
        index.order[index.group_bounds[valid_groups]]
    ]
    return pa.table(
        {
            "shard": np.full(len(valid_groups), shard["shard"][0].as_py()),
            "string": to_binary_column(substrings, np.arange(len(valid_groups) + 1)),
            "rank": index.ranks[index.first_holder[valid_groups]],
        }
    )


def _find_local_duplicates(shard: pa.Table, width: int) -> pa.Table:
    """Return the duplicate spans within a shard, plus the remaining text of ``home`` keys split across shards."""
    return _build_segments(
        shard, _build_suffix_index(shard, width), shard["is_split"].to_numpy(), width
    )


def _find_cross_shard_duplicates(
    shard: pa.Table, duplicates: pa.Table, width: int
) -> pa.Table:
    """Return the spans of substrings that occur in earlier documents in other shards."""
    index = _build_suffix_index(shard, width)
    match_indices = find_last_matches(
        index.data,
        index.order,
        flatten_bytes(duplicates["string"])[0].view(f"S{width}"),
    )
    index.first_holder[
        np.searchsorted(index.group_bounds, match_indices, "right") - 1
    ] = -1
    return _build_segments(shard, index, np.zeros(len(shard), bool), width)


def _build_segments(
    shard: pa.Table, index: _SuffixIndex, is_pending: np.ndarray, width: int
) -> pa.Table:
    """Return a span for each run of repeated substrings, plus the text of the other runs in pending passages."""
    is_later_doc = index.holder > np.repeat(
        index.first_holder, np.diff(index.group_bounds)
    )
    is_repeat = np.zeros(len(index.data), bool)
    is_repeat[index.order[is_later_doc & (index.holder < len(index.ranks))]] = True

    start_limits = index.passage_bounds[1:] - width + 1
    segment_bounds = np.union1d(
        find_run_bounds(is_repeat), np.concatenate([index.passage_bounds, start_limits])
    )
    starts = segment_bounds[:-1]
    ends = segment_bounds[1:]
    passage_ids = np.searchsorted(index.passage_bounds, starts, "right") - 1
    mask = is_repeat[starts] | is_pending[passage_ids] & (
        starts < start_limits[passage_ids]
    )
    starts, ends, passage_ids = starts[mask], ends[mask] + width - 1, passage_ids[mask]

    offset_shift = (
        shard["start"].to_numpy()[passage_ids] - index.passage_bounds[passage_ids]
    )
    lengths = np.where(is_repeat[starts], 0, ends - starts)
    return pa.table(
        {
            **{
                name: shard[name].take(passage_ids)
                for name in ("home", "shard", "block", *IDENTITY_COLUMNS)
            },
            "start": starts + offset_shift,
            "end": ends + offset_shift,
            "text": to_binary_column(
                index.data[expand_ranges(starts, lengths)], lengths_to_bounds(lengths)
            ),
        }
    )


def _remove_spans(docs: pa.Table, cuts: pa.Table) -> pa.Table:
    spans_by_doc = defaultdict(list)
    for rank, text_hash, start, end in zip(
        *(
            cuts[name].to_numpy().tolist()
            for name in (*IDENTITY_COLUMNS, "start", "end")
        )
    ):
        spans_by_doc[rank, text_hash].append((start, end))
    texts = docs["text"].to_pylist()
    doc_keys = zip(*(docs[name].to_pylist() for name in IDENTITY_COLUMNS))
    deduplicated_texts, removed_spans = zip(
        *(remove_spans(text, spans_by_doc[key]) for text, key in zip(texts, doc_keys))
    )
    return pa.table(
        {
            **{name: docs[name] for name in ("doc_id", *IDENTITY_COLUMNS)},
            "n_bytes": pa.array(map(len, texts), pa.int64()),
            "spans": pa.array(removed_spans, SPANS_TYPE),
            "kept": pa.array(deduplicated_texts, pa.binary()),
        }
    )
