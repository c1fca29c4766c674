import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from mediaperf.llm.packing import (
    assemble_sequences,
    pack_documents,
    packing_manifest,
    shortest_pack_first,
)
from tests.compare import collect_rows, collect_sorted_tuples
from tests.llm.samples import documents, prose


@settings(deadline=None, max_examples=300)
@given(st.dictionaries(st.integers(1, 16), st.integers(1, 30)))
def test_plan_places_every_piece_without_overlap(histogram):
    end_offsets, ranks = Counter(), defaultdict(list)
    for (
        length,
        first_rank,
        n_pieces,
        per_pack,
        first_sequence,
        first_offset,
    ) in shortest_pack_first(histogram, 16):
        for piece_index in range(n_pieces):
            sequence_id = first_sequence + piece_index // per_pack
            if sequence_id not in end_offsets:
                assert sequence_id == len(end_offsets) and all(
                    end + length > 16 for end in end_offsets.values()
                )
            assert (
                first_offset + piece_index % per_pack * length
                == end_offsets[sequence_id]
                <= 16 - length
            )
            end_offsets[sequence_id] += length
            ranks[length].append(first_rank + piece_index)
    assert ranks == {length: list(range(count)) for length, count in histogram.items()}


def test_plan_fills_shortest_pack_first_and_stays_compact_for_large_counts():
    plan = list(shortest_pack_first({7: 10**12, 6: 10**12, 3: 10**12}, 10))
    assert [(step.length, step.first_sequence, step.first_offset) for step in plan] == [
        (7, 0, 0),
        (6, 10**12, 0),
        (3, 10**12, 6),
    ]


def test_packing_round_trips_every_document(spark, many_partitions, tokenize):
    rows = [
        (n, prose(n, n % 70) if n % 3 else "a third are copies") for n in range(400)
    ]
    rows += [
        (-1, None),
        (-2, ""),
        (-3, "é語😀 <|endoftext|>  \n"),
        (-4, prose("long", 9000)),
    ]
    rows += [(None, "no id"), rows[3]]
    packed_pieces = pack_documents(documents(spark, rows), capacity=96).cache()
    sequences = {
        row["sequence_id"]: row
        for row in collect_rows(assemble_sequences(packed_pieces, capacity=96))
    }

    unpacked = Counter()
    for piece in collect_rows(packed_pieces):
        ids = np.frombuffer(sequences[piece["sequence_id"]]["ids"], "<u4")[
            piece["offset"] :
        ][: piece["length"]]
        unpacked.update(
            (piece["doc_id"], piece["doc_tokens"], *entry)
            for entry in enumerate(ids, piece["start"])
        )
    tokenized_docs = [(doc_id, [*tokenize(text), 0]) for doc_id, text in rows]
    assert unpacked == Counter(
        (doc_id, len(ids), *entry)
        for doc_id, ids in tokenized_docs
        for entry in enumerate(ids)
    )

    assert sorted(sequences) == list(
        range(len(sequences))
    ) and unpacked.total() > 0.98 * 96 * len(sequences)
    for row in sequences.values():
        assert sum(row["piece_lengths"]) == row["n_tokens"]
        assert len(row["ids"]) == 4 * (
            row["n_tokens"] if row["n_tokens"].bit_count() == 1 else 96
        )


def test_manifest_includes_checksums(spark, tokenize):
    checksum = zlib.crc32(np.array([*tokenize("hello world"), 0], "<u4").tobytes())
    assert collect_sorted_tuples(
        packing_manifest(documents(spark, [(7, "hello world")]))
    ) == [(7, 0, 3, checksum, 3, 0, 0)]


def test_empty_input_returns_no_rows(spark):
    assert pack_documents(documents(spark, [])).collect() == []
