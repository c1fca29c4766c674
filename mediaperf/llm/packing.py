"""Pack documents into fixed-length training sequences with little padding.

Shortest-pack-first histogram packing (Krell et al., "Efficient sequence packing", 2021) needs only
a histogram of piece lengths, so the plan does not grow with the corpus. Pieces of each length
are then assigned to the planned slots in rank order.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mediaperf.llm.arrays import (
    to_binary_column,
    split_batches_by_bytes,
    lengths_to_bounds,
    flatten_bytes,
    expand_ranges,
)
from mediaperf.llm.corpus import (
    IDENTITY_COLUMNS,
    broadcast_with_code,
    doc_id,
    identity_columns,
    sanitize_text,
)
from mediaperf.llm.subwords import BATCH_BYTES, load_encoder
from mediaperf.operators.joins import prepare_join_table
from mediaperf.operators.ordering import with_cumulative_counts
from mediaperf.session import materialize, create_local_dataframe

CAPACITY, END_ID = 1024, 0
ID_TYPE = np.dtype("<u4")


class PiecePlacement(NamedTuple):
    """Placement of ``n_pieces`` of one ``length`` at ``first_offset`` in consecutive sequences, ``per_pack`` each."""

    length: int
    first_rank: int
    n_pieces: int
    per_pack: int
    first_sequence: int
    first_offset: int


class _PackPattern(NamedTuple):
    """A run of consecutive sequences that currently contain the same piece lengths."""

    n_tokens: int
    first_sequence: int
    n_packs: int


def pack_documents(
    docs: DataFrame,
    capacity: int = CAPACITY,
    tokenizer: str | None = None,
    end_id: int = END_ID,
) -> DataFrame:
    """Split documents into pieces and assign each to a sequence; see ``cut_into_pieces`` and ``place_pieces``."""
    return place_pieces(cut_into_pieces(docs, capacity, tokenizer, end_id), capacity)


def training_sequences(
    docs: DataFrame,
    capacity: int = CAPACITY,
    tokenizer: str | None = None,
    end_id: int = END_ID,
) -> DataFrame:
    """Pack documents and assemble the token ID sequences used for training."""
    return assemble_sequences(
        pack_documents(docs, capacity, tokenizer, end_id), capacity, end_id
    )


def packing_manifest(
    docs: DataFrame,
    capacity: int = CAPACITY,
    tokenizer: str | None = None,
    end_id: int = END_ID,
) -> DataFrame:
    """Return the ``pack_documents`` rows with an ``ids_crc32`` checksum in place of the IDs to avoid shuffling them."""
    pieces = cut_into_pieces(docs, capacity, tokenizer, end_id)
    checksum = F.crc32("ids").alias("ids_crc32")
    return place_pieces(
        pieces.select(
            "doc_id", *IDENTITY_COLUMNS, "start", "length", checksum, "doc_tokens"
        ),
        capacity,
    )


def cut_into_pieces(
    docs: DataFrame,
    capacity: int = CAPACITY,
    tokenizer: str | None = None,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split it into pieces of ``capacity`` tokens plus any remainder.

    Returns one row per piece: ``doc_id``, the identity columns, ``start``, ``length``, ``doc_tokens``
    and the ``ids`` as little-endian 32-bit integers. Null or empty text yields only ``end_id``. Every
    row is packed, including duplicates and rows with a null ID.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold a token at least.")
    encoder = broadcast_with_code(
        docs.sparkSession, load_encoder(tokenizer, "byte_bpe_50k.json")
    )

    def tokenize_and_split(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", BATCH_BYTES):
            encoded = batch.drop_columns("text").append_column(
                "ids", encoder.value.encode(batch["text"], ID_TYPE)
            )
            yield from (
                _split_batch(rows, capacity, end_id)
                for rows in split_batches_by_bytes([encoded], "ids", 2**22)
            )

    texts = docs.select(doc_id(), *identity_columns(), sanitize_text().alias("text"))
    schema = "doc_id long, rank long, text_hash long, start long, length long, doc_tokens long, ids binary"
    return texts.mapInArrow(tokenize_and_split, schema)


def place_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` within that sequence, leaving no gaps.

    Pieces of equal length are ranked by document and start, with parallelism that scales with the piece count.
    """
    pieces = materialize(pieces)
    histogram = dict(pieces.groupBy("length").count().collect())
    schema = ", ".join(f"{name} long" for name in PiecePlacement._fields)
    plan = create_local_dataframe(
        pieces.sparkSession, shortest_pack_first(histogram, capacity), schema
    )

    ranked = with_cumulative_counts(pieces, ["length"], [*IDENTITY_COLUMNS, "start"])
    candidates = ranked.join(prepare_join_table(plan).rows, "length").withColumn(
        "place", F.expr("n_before - first_rank")
    )
    return candidates.filter("place >= 0 AND place < n_pieces").select(
        *pieces.drop(*IDENTITY_COLUMNS).columns,
        F.expr("first_sequence + place div per_pack").alias("sequence_id"),
        F.expr("first_offset + place % per_pack * length").alias("offset"),
    )


def assemble_sequences(
    placed_pieces: DataFrame, capacity: int = CAPACITY, pad_id: int = END_ID
) -> DataFrame:
    """Return one row per sequence with ``n_tokens``, ``piece_lengths`` (for the attention mask) and ``ids``.

    Token IDs are padded to ``capacity`` unless the token count is a power of two.
    """
    pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "ids"))).alias(
        "pieces"
    )
    sequences = placed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), pieces
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        capacity
    )
    padded = F.rpad(
        ids,
        (padded_length * ID_TYPE.itemsize).cast("int"),
        F.lit(np.array(pad_id, ID_TYPE).tobytes()),
    )
    return sequences.withColumns(
        {"piece_lengths": F.col("pieces.length"), "ids": padded}
    ).drop("pieces")


def shortest_pack_first(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[PiecePlacement]:
    """Assign pieces to the shortest packs in descending length order, opening new packs when none has room.

    Each length adds at most three patterns, so runtime and plan size are bounded by the capacity.
    """
    patterns: list[_PackPattern] = []
    n_sequences = 0
    for length, n_pieces in sorted(histogram.items(), reverse=True):
        if not 1 <= length <= capacity:
            raise ValueError(
                f"A piece of {length} tokens does not fit a sequence of {capacity}."
            )
        rank = 0
        while n_remaining := n_pieces - rank:
            if patterns and patterns[0].n_tokens + length <= capacity:
                shortest, per_pack = heapq.heappop(patterns), 1
                packs = shortest._replace(n_packs=min(shortest.n_packs, n_remaining))
                if n_unused := shortest.n_packs - packs.n_packs:
                    heapq.heappush(
                        patterns,
                        _PackPattern(
                            packs.n_tokens,
                            packs.first_sequence + packs.n_packs,
                            n_unused,
                        ),
                    )
            else:
                per_pack = min(capacity // length, n_remaining)
                packs = _PackPattern(0, n_sequences, n_remaining // per_pack)
                n_sequences += packs.n_packs
            yield PiecePlacement(
                length,
                rank,
                packs.n_packs * per_pack,
                per_pack,
                packs.first_sequence,
                packs.n_tokens,
            )
            heapq.heappush(
                patterns, packs._replace(n_tokens=packs.n_tokens + per_pack * length)
            )
            rank += packs.n_packs * per_pack


def _split_batch(docs: pa.RecordBatch, capacity: int, end_id: int) -> pa.RecordBatch:
    data, byte_bounds = flatten_bytes(docs["ids"])
    bounds = byte_bounds // ID_TYPE.itemsize
    ids = np.insert(data.view(ID_TYPE), bounds[1:], end_id)
    doc_tokens = np.diff(bounds) + 1
    n_pieces = -(-doc_tokens // capacity)
    doc_indices = np.repeat(np.arange(len(docs)), n_pieces)
    start = expand_ranges(np.zeros_like(n_pieces), n_pieces) * capacity
    length = np.minimum(doc_tokens[doc_indices] - start, capacity)
    return pa.record_batch(
        {
            **{
                name: docs[name].take(doc_indices)
                for name in ("doc_id", *IDENTITY_COLUMNS)
            },
            "start": start,
            "length": length,
            "doc_tokens": doc_tokens[doc_indices],
            "ids": to_binary_column(ids, lengths_to_bounds(length)),
        }
    )
