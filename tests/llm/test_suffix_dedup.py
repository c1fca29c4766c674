import os
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from mediaperf.llm import suffix_dedup
from mediaperf.llm.suffix_array import (
    compute_lcp_array,
    find_last_matches,
    sort_suffixes,
)
from mediaperf.llm.suffix_dedup import remove_repeated_bytes
from mediaperf.session import get_checkpoint_dir
from tests.compare import collect_rows, collect_sorted_tuples
from tests.llm.samples import documents, make_overlapping_corpus, prose

REPETITIVE_BYTES_STRATEGY = st.lists(
    st.sampled_from([b"a", b"b", b"\0", b"abab" * 9, bytes(range(256))]), max_size=40
).map(b"".join)


@settings(deadline=None, max_examples=80)
@given(REPETITIVE_BYTES_STRATEGY, st.integers(1, 60))
def test_suffix_array_matches_naive_sort(text, depth):
    data = np.frombuffer(text, np.uint8)
    suffix_array = sort_suffixes(data, depth)
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start : start + depth]
    )

    prefixes = [text[start : start + depth] for start in suffix_array]
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert compute_lcp_array(data, suffix_array, depth).tolist() == expected_lcp

    full_prefixes = [prefix for prefix in prefixes if len(prefix) == depth]
    assert [
        prefixes[rank]
        for rank in find_last_matches(
            data, suffix_array, np.array(full_prefixes, f"S{depth}")
        )
    ] == full_prefixes


def brute_force_duplicates(rows, width):
    seen, duplicate_masks = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        ngrams = [data[start : start + width] for start in range(len(data) - width + 1)]
        duplicate_masks[doc_id] = np.zeros(len(data), bool)
        for start, ngram in enumerate(ngrams):
            if ngram in seen:
                duplicate_masks[doc_id][start : start + width] = True
        seen.update(ngrams)
    return duplicate_masks


@pytest.mark.parametrize(
    "width, block_bytes, shard_bytes",
    [(50, 2**21, 2**19), (50, 9000, 4000), (7, 2**17, 2**16)],
)
def test_cross_document_dedup_matches_brute_force(
    spark, many_partitions, width, block_bytes, shard_bytes
):
    rows = make_overlapping_corpus()
    expected = brute_force_duplicates(rows, width)
    texts = dict(rows)
    result = collect_rows(
        remove_repeated_bytes(documents(spark, rows), width, block_bytes, shard_bytes)
    )
    assert sorted(row["doc_id"] for row in result) == sorted(texts)
    for row in result:
        data = np.frombuffer((texts[row["doc_id"]] or "").encode(), np.uint8)
        duplicate_mask = expected[row["doc_id"]]
        boundaries = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        )
        assert row["n_bytes"] == len(data)
        assert [
            boundary for span in row["spans"] for boundary in span.values()
        ] == boundaries.tolist()
        assert row["kept"] == data[~duplicate_mask].tobytes()


@pytest.mark.parametrize("n_originals, most_copies", [(400, 0.25), (20, 1.75)])
def test_checkpoints_skip_common_phrases_and_store_duplicates_once(
    spark, n_originals, most_copies
):
    rows = [(i, prose(i % n_originals, 600, n_kinds=5)) for i in range(400)]
    checkpoint_dir = Path(get_checkpoint_dir(spark))
    existing_files = set(checkpoint_dir.glob("*/rdd-*/part-*"))
    result = remove_repeated_bytes(documents(spark, rows))
    checkpoint_bytes = sum(
        file.stat().st_size
        for file in set(checkpoint_dir.glob("*/rdd-*/part-*")) - existing_files
    )
    assert (
        0
        < checkpoint_bytes
        < most_copies
        * sum(n_bytes for (n_bytes,) in collect_sorted_tuples(result, "n_bytes"))
    )


def test_split_shards_are_merged_in_batches(spark, monkeypatch):
    batch_sizes = []
    original_fn = suffix_dedup._held_earlier_elsewhere

    def record_batch_size(shards, width):
        batch_sizes.append(shards.count())
        return original_fn(shards, width)

    monkeypatch.setattr(suffix_dedup, "_held_earlier_elsewhere", record_batch_size)
    monkeypatch.setattr(suffix_dedup, "_LEAST_WAVE_BYTES", 2**19, raising=False)
    rows = [
        (i, f"{prose(i, 9)} {prose(f'line {i % 20}', 20)} {prose(f'end {i}', 9)}")
        for i in range(300)
    ]
    result = remove_repeated_bytes(documents(spark, rows), shard_bytes=600)
    expected = [
        (doc_id, (~duplicate_mask).sum())
        for doc_id, duplicate_mask in brute_force_duplicates(rows, 50).items()
    ]
    assert collect_sorted_tuples(result, "doc_id", F.octet_length("kept")) == expected
    assert max(batch_sizes) < 0.8 * sum(batch_sizes)


def test_preserves_order_of_ids_differing_only_in_high_bits(spark, many_partitions):
    text = prose(2, 60)
    result = remove_repeated_bytes(
        documents(spark, [(i << 40, text) for i in range(-9, 9)]), 50, 500, 500
    )
    assert collect_sorted_tuples(result.filter("text != ''"), "doc_id", "text") == [
        (-9 << 40, text)
    ]


def test_splitting_multibyte_character_yields_valid_utf8(spark):
    result = remove_repeated_bytes(documents(spark, [(1, "abcé"), (2, "abcè")]), 4)
    assert collect_sorted_tuples(result, "doc_id", "text") == [
        (1, "abcé"),
        (2, "\ufffd"),
    ]


def test_does_not_deduplicate_within_same_id_and_null_ids_sort_last(spark):
    text = prose(1, 30)
    result = remove_repeated_bytes(
        documents(spark, [(5, text), (5, text), (5, text + "!"), (None, text + "?")])
    )
    assert collect_sorted_tuples(result, "doc_id", "text") == [
        (None, "?"),
        (5, text),
        (5, text),
        (5, text + "!"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_bytes(documents(spark, [])).collect() == []
