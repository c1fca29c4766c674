"""Partition documents into blocks and compute corpus-wide aggregates for each block's keys.

A join with one row per word or phrase would shuffle many times the corpus size. Instead, each block
pre-aggregates its keys, shuffles them as packed arrays, one per key range, and receives the global
aggregates in the same order. Even a hot key found in a third of all documents costs one entry per block.
Tree aggregation bounds the fan-in of each task: blocks are merged in groups (``team``), then across groups.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mediaperf.llm.arrays import (
    to_binary_column,
    lengths_to_bounds,
    flatten_bytes,
    find_run_bounds,
)
from mediaperf.llm.corpus import IDENTITY_COLUMNS, doc_id, identity_columns

TEAM_SIZE = 2**20
_TEXT_BYTES_PER_RANGE = 16 * 2**20

_PARTIAL_AGG_SCHEMA = "block long, key_range long, keys binary, values binary"
_GLOBAL_AGG_SCHEMA = "block long, key_range long, shared binary, values binary"

BlockAggregator = Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]


class Blocks(NamedTuple):
    """Documents with ``block``, ``doc_id``, identity and ``text`` columns, plus the block count and total text size."""

    rows: DataFrame
    n_blocks: int
    n_bytes: int


def partition_into_blocks(
    docs: DataFrame, text: Column, block_bytes: int, *extra_columns: Column
) -> Blocks:
    """Hash-partition documents into blocks of about ``block_bytes``, so assignment is the same on every pass."""
    n_bytes = docs.agg(F.zeroifnull(F.sum(F.octet_length("text")))).first()[0]
    df = docs.select(doc_id(), *identity_columns(), text.alias("text"), *extra_columns)
    n_blocks = 1 + n_bytes // block_bytes
    return Blocks(
        df.withColumn("block", F.pmod(F.xxhash64(*IDENTITY_COLUMNS), F.lit(n_blocks))),
        n_blocks,
        n_bytes,
    )


def cogroup_blocks(
    blocks: Blocks,
    other: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup the documents with ``other`` by ``block`` and apply ``func`` to each pair of groups."""
    cogrouped = blocks.rows.groupBy("block").cogroup(other.groupBy("block"))
    return cogrouped.applyInArrow(
        lambda docs, other_rows: func(docs, other_rows), schema
    )


def aggregate_across_blocks(
    blocks: Blocks,
    aggregate_block: BlockAggregator,
    combine: np.ufunc,
    dtype: type = np.int64,
) -> DataFrame:
    """Aggregate values by key across all blocks. Decode a block's result rows with ``unpack_global_aggregates``.

    ``aggregate_block`` returns a block's distinct keys, as uniformly distributed ``uint64`` in ascending
    order, and a ``dtype`` value for each. Keys are also cast to ``dtype`` for the shuffle: ``int32`` halves
    its size, but keys in the same range collide if their low bits match.
    """
    range_width = np.uint64(
        (2**64 - 1) // (1 + blocks.n_bytes // _TEXT_BYTES_PER_RANGE)
    )

    def compute_partials(docs: pa.Table) -> pa.Table:
        keys, values = aggregate_block(docs)
        key_range = (keys // range_width).astype(np.int64)
        bounds = find_run_bounds(key_range)
        return pa.table(
            {
                "block": np.full(len(bounds) - 1, docs["block"][0].as_py()),
                "key_range": key_range[bounds[:-1]],
                "keys": to_binary_column(keys.astype(dtype), bounds),
                "values": to_binary_column(values, bounds),
            }
        )

    return _tree_aggregate(
        blocks.rows.groupBy("block").applyInArrow(
            compute_partials, _PARTIAL_AGG_SCHEMA
        ),
        blocks.n_blocks,
        combine,
        dtype,
    )


def unpack_global_aggregates(
    aggregates: pa.Table, local_values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the block's keys that also occur in other blocks, and each key's corpus-wide value."""
    aggregates = aggregates.sort_by("key_range")
    is_shared = flatten_bytes(aggregates["shared"])[0].view(bool)
    values = local_values.copy()
    values[is_shared] = flatten_bytes(aggregates["values"])[0].view(values.dtype)
    return is_shared, values


def _tree_aggregate(
    partials: DataFrame, n_blocks: int, combine: np.ufunc, dtype: type
) -> DataFrame:
    """Compute global aggregates for every block. Each merged group of blocks acts as one block at the parent level."""
    if n_blocks <= TEAM_SIZE:
        return partials.groupBy("key_range").applyInArrow(
            lambda rows: _build_block_responses(rows, None, combine, dtype),
            _GLOBAL_AGG_SCHEMA,
        )
    groups = partials.withColumn("team", F.expr(f"block div {TEAM_SIZE}")).groupBy(
        "team", "key_range"
    )
    group_partials = groups.applyInArrow(
        lambda rows: _aggregate_for_parent(rows, combine, dtype), _PARTIAL_AGG_SCHEMA
    )
    parent_aggregates = _tree_aggregate(
        group_partials, -(-n_blocks // TEAM_SIZE), combine, dtype
    ).groupBy("block", "key_range")
    return groups.cogroup(parent_aggregates).applyInArrow(
        lambda rows, aggregates: _build_block_responses(
            rows, aggregates, combine, dtype
        ),
        _GLOBAL_AGG_SCHEMA,
    )


def _combine_partials(
    partials: pa.Table, combine: np.ufunc, dtype: type
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct keys, their aggregated values, and the index of each input entry's key."""
    keys = flatten_bytes(partials["keys"])[0].view(dtype)
    values = flatten_bytes(partials["values"])[0].view(dtype)
    order = np.argsort(keys)
    key_bounds = find_run_bounds(keys[order])
    key_indices = np.empty_like(order)
    key_indices[order] = np.repeat(np.arange(len(key_bounds) - 1), np.diff(key_bounds))
    return (
        keys[order[key_bounds[:-1]]],
        combine.reduceat(values[order], key_bounds[:-1]),
        key_indices,
    )


def _aggregate_for_parent(
    partials: pa.Table, combine: np.ufunc, dtype: type
) -> pa.Table:
    keys, values, _ = _combine_partials(partials, combine, dtype)
    grouping_columns = {
        "block": partials["team"][:1],
        "key_range": partials["key_range"][:1],
    }
    return pa.table(
        {**grouping_columns, "keys": [keys.tobytes()], "values": [values.tobytes()]}
    )


def _build_block_responses(
    partials: pa.Table,
    parent_aggregates: pa.Table | None,
    combine: np.ufunc,
    dtype: type,
) -> pa.Table:
    _, values, key_indices = _combine_partials(partials, combine, dtype)
    in_other_groups, values = (
        (False, values)
        if parent_aggregates is None
        else unpack_global_aggregates(parent_aggregates, values)
    )
    is_shared = ((np.bincount(key_indices) > 1) | in_other_groups)[key_indices]
    bounds = lengths_to_bounds(
        pc.binary_length(partials["keys"]).to_numpy() // np.dtype(dtype).itemsize
    )
    return pa.table(
        {
            "block": partials["block"],
            "key_range": partials["key_range"],
            "shared": to_binary_column(is_shared.view(np.uint8), bounds),
            "values": to_binary_column(
                values[key_indices[is_shared]], lengths_to_bounds(is_shared)[bounds]
            ),
        }
    )
