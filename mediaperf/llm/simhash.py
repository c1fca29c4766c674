"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and sharded BK-trees.

The 64 bits are split into ``radius + 1`` bands, so fingerprints within the Hamming radius match on at
least one band. Each shard holds the distinct fingerprints that match on a band, and only those are
queried against its tree. Oversized shards are split recursively on the remaining bits. No matches
are missed, and tree size stays bounded as the corpus grows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from mediaperf.llm.arrays import (
    split_batches_by_bytes,
    lengths_to_bounds,
    chunk_by_size,
)
from mediaperf.llm.bk_tree import Forest, build_forest, search
from mediaperf.llm.corpus import (
    IDENTITY_COLUMNS,
    MAX_RANK,
    doc_id,
    nest_with_identity,
    identity_columns,
    sanitize_text,
)
from mediaperf.operators.components import connected_components
from mediaperf.operators.joins import lookup_join, prepare_join_table
from mediaperf.operators.ordering import first_per_group
from mediaperf.session import materialize

SEED = 42
BROADCAST_FOREST_BYTES = 8 * 2**20

_SHINGLES_PER_STEP = 2**16
_VISITS_PER_STEP = 2**20
_SHARD_KEY = ("mask", "bits")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_tree_size: int = 2048,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Returns one row per input row: ``doc_id``, the identity columns, ``fingerprint`` (a signed long),
    ``component_id`` (the group's smallest id) and ``is_first`` (whether the document is first in its group).
    Texts without words get fingerprint zero and are matched like any other. ``component_id`` is null
    if no document in the group has an id. Duplicate rows get the same result. ``max_tree_size``
    limits the work per task and does not affect the result.
    """
    if (
        shingle_words < 1
        or not 0 <= max_distance < 32
        or max_tree_size < 2 ** (max_distance + 1)
    ):
        raise ValueError(
            "Choose shingle_words >= 1, max_distance >= 0 and tree_size >= 2 ** (max_distance + 1)."
        )
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min(F.struct(*IDENTITY_COLUMNS)).alias("first")
        )
    )
    edges = find_spanning_edges(
        distinct_fingerprints.select("fingerprint"), max_distance, max_tree_size
    )

    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    members = materialize(distinct_fingerprints.join(components, "fingerprint", "left"))
    matched = members.filter("component IS NOT NULL")
    representatives = matched.groupBy("component").agg(F.min("first").alias("first"))
    labels = lookup_join(
        matched.drop("first"), representatives, "component"
    ).unionByName(members.filter("component IS NULL"))
    return lookup_join(fingerprints, labels, "fingerprint").select(
        *fingerprints.columns,
        F.nullif(F.col("first.rank"), F.lit(MAX_RANK)).alias("component_id"),
        (F.col("first") == F.struct(*IDENTITY_COLUMNS)).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, the one with the smallest id, preserving all columns."""
    representatives = (
        near_duplicate_groups(docs, shingle_words, max_distance)
        .filter("is_first")
        .select(*IDENTITY_COLUMNS)
    )
    representative_rows = nest_with_identity(docs).join(
        representatives.hint("merge"), list(IDENTITY_COLUMNS), "left_semi"
    )
    return first_per_group(
        representative_rows, IDENTITY_COLUMNS, IDENTITY_COLUMNS
    ).select("row.*")


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Compute each document's SimHash ``fingerprint``: the bits set in over half of its XXH64 shingle hashes.

    Only ASCII letters are lowercased. A text shorter than ``shingle_words`` is treated as a single shingle.
    """

    def fingerprint_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", 2**22):
            packed = b"".join(
                _compute_simhash(text, shingle_words)
                for text in batch["text"].to_pylist()
            )
            yield batch.drop_columns("text").append_column(
                "fingerprint", pa.array(np.frombuffer(packed, np.int64))
            )

    texts = docs.select(
        doc_id(), *identity_columns(), sanitize_text().cast("binary").alias("text")
    )
    return texts.mapInArrow(
        fingerprint_batches, "doc_id long, rank long, text_hash long, fingerprint long"
    )


def find_spanning_edges(
    distinct_fingerprints: DataFrame, radius: int, max_tree_size: int
) -> DataFrame:
    """Return edges, at most one per shard member, that preserve the similarity graph's connected components.

    The trees are broadcast if their measured size is small enough, and otherwise shuffle-joined on the shard key.
    """
    shards = _build_shards(distinct_fingerprints, radius, max_tree_size)
    trees = shards.mapInArrow(
        _build_trees, "mask long, bits long, nodes array<long>, parents array<int>"
    )
    probes = shards.withColumnRenamed("nodes", "probes")
    probes_with_trees = probes.join(
        prepare_join_table(trees, BROADCAST_FOREST_BYTES).rows, list(_SHARD_KEY)
    )
    return materialize(
        probes_with_trees.mapInArrow(
            lambda batches: _search_trees(batches, radius), "one long, other long"
        )
    )


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = map(xxh64_intdigest, shingles, repeat(SEED))
    votes = np.zeros(64, np.int64)
    while len(chunk := np.fromiter(islice(hashes, _SHINGLES_PER_STEP), np.uint64)):
        votes += 2 * np.unpackbits(chunk.view(np.uint8)).reshape(-1, 64).sum(
            axis=0, dtype=np.int32
        ) - len(chunk)
    return np.packbits(votes > 0).tobytes()


def _build_shards(
    distinct_fingerprints: DataFrame, radius: int, max_tree_size: int
) -> DataFrame:
    """Group fingerprints with the same ``bits`` under a ``mask`` into shards of 2 to ``max_tree_size`` ``nodes``."""
    free_bits = F.expr(
        "filter(transform(sequence(0, 63), bit -> shiftleft(1L, bit)), bit -> (mask & bit) = 0)"
    )
    band_bits = F.filter(
        "free_bits", lambda _, position: position % (radius + 1) == F.col("part")
    )
    extended_mask = F.aggregate(
        band_bits, "mask", lambda mask, bit: mask.bitwiseOR(bit)
    )

    pending = distinct_fingerprints.withColumn("mask", F.lit(0).cast("long"))
    completed = []
    while not completed or not pending.isEmpty():
        bands = pending.withColumn("free_bits", free_bits).withColumn(
            "part", F.explode(F.lit([*range(radius + 1)]))
        )
        members = bands.select("fingerprint", extended_mask.alias("mask")).withColumn(
            "bits", F.expr("fingerprint & mask")
        )
        members = members.distinct() if completed else members
        shard_sizes = members.groupBy(*_SHARD_KEY).count().filter("count > 1")
        members = materialize(lookup_join(members, shard_sizes, _SHARD_KEY))
        completed.append(members.filter(F.col("count") <= max_tree_size))
        pending = members.filter(F.col("count") > max_tree_size).select(
            "fingerprint", "mask"
        )
    members = reduce(DataFrame.union, completed)
    return materialize(
        members.groupBy(*_SHARD_KEY).agg(
            F.sort_array(F.collect_set("fingerprint")).alias("nodes")
        )
    )


def _flatten_to_uint64(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    return lists.flatten().to_numpy().view(np.uint64), lengths_to_bounds(
        lists.value_lengths().to_numpy()
    )


def _build_trees(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        forest = build_forest(*_flatten_to_uint64(batch["nodes"]))
        yield batch.append_column(
            "parents",
            pa.ListArray.from_arrays(forest.bounds.astype(np.int32), forest.parents),
        )


def _search_trees(
    batches: Iterable[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Search the trees and reduce each component of matches to a star graph centered on its smallest fingerprint."""
    for batch in batches:
        for rows in chunk_by_size(
            batch["nodes"].value_lengths().to_numpy().astype(np.int64) ** 2,
            _VISITS_PER_STEP,
        ):
            (nodes, bounds), (probes, probe_bounds) = _flatten_to_uint64(
                batch["nodes"][rows]
            ), _flatten_to_uint64(batch["probes"][rows])
            forest = Forest(nodes, batch["parents"][rows].flatten().to_numpy(), bounds)
            tree_ids = np.repeat(np.arange(len(bounds) - 1), np.diff(probe_bounds))
            fingerprints = np.union1d(nodes, probes)
            roots = np.arange(len(fingerprints))
            for chunk in chunk_by_size(np.diff(bounds)[tree_ids], _VISITS_PER_STEP):
                probe_index, node_index = search(
                    forest, tree_ids[chunk], probes[chunk], radius
                )
                _union_sets(
                    roots,
                    np.searchsorted(fingerprints, probes[chunk][probe_index]),
                    np.searchsorted(fingerprints, nodes[node_index]),
                )
            is_non_root = roots != np.arange(len(fingerprints))
            fingerprints = fingerprints.view(np.int64)
            yield pa.record_batch(
                {
                    "one": fingerprints[is_non_root],
                    "other": fingerprints[roots[is_non_root]],
                }
            )


def _union_sets(roots: np.ndarray, one: np.ndarray, other: np.ndarray) -> None:
    """Merge each pair's sets in place (union-find); ``roots`` maps each element to its set's smallest member."""
    while (is_disjoint := roots[one] != roots[other]).any():
        one = roots[one[is_disjoint]]
        other = roots[other[is_disjoint]]
        np.minimum.at(roots, np.maximum(one, other), np.minimum(one, other))
        while (roots != roots[roots]).any():
            roots[:] = roots[roots]
