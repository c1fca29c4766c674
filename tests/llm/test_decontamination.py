import random
import tracemalloc

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from mediaperf.llm.decontamination import drop_contaminated, find_contamination
from mediaperf.llm.string_tiling import greedy_tiles
from tests.compare import collect_sorted_tuples
from tests.llm.samples import documents, prose

ITEM_SCHEMA = "item_id long, text string"


def brute_force_tiling(item, doc, min_match):
    item, doc, tiles = list(item), list(doc), []

    def match_length_at(i, j):
        return next(
            (k for k, (a, b) in enumerate(zip(item[i:], doc[j:])) if a != b),
            min(len(item) - i, len(doc) - j),
        )

    while matches := [
        (-n, i, j)
        for i in range(len(item))
        for j in range(len(doc))
        if (n := match_length_at(i, j))
    ]:
        negated_length, i, j = min(matches)
        if (length := -negated_length) < min_match:
            break
        item[i : i + length], doc[j : j + length] = ["marked in item"] * length, [
            "marked in document"
        ] * length
        tiles.append((i, j, length))
    return sorted(tiles)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(0, 2), max_size=25),
    st.lists(st.integers(0, 2), max_size=40),
    st.integers(1, 4),
)
def test_running_karp_rabin_tiling_matches_brute_force(item, doc, min_match):
    tiles = greedy_tiles(np.array(item, np.int64), np.array(doc, np.int64), min_match)
    assert tiles == brute_force_tiling(item, doc, min_match)


def test_tiling_long_periodic_texts_stays_within_memory_limit():
    item = np.append(np.ones(20_000, np.int64), 2)
    doc = np.ones(40_000, np.int64)
    tracemalloc.start()
    try:
        assert greedy_tiles(item, doc, 4) == [(0, 0, 20_000)]
        assert tracemalloc.get_traced_memory()[1] < 50 * 2**20
    finally:
        tracemalloc.stop()


def test_seeded_search_matches_all_pairs_tiling(spark, many_partitions):
    items = [(i, prose(-i, 6 + i, 3)) for i in range(1, 13)]
    rows = [(i, prose(100 + i, 22, 3)) for i in range(30)]
    covered_tokens = {
        (doc_id, item_id, len(item.split())): sum(
            tile[2] for tile in brute_force_tiling(item.split(), doc.split(), 4)
        )
        for doc_id, doc in rows
        for item_id, item in items
    }
    expected = sorted(
        (*pair, n_covered)
        for pair, n_covered in covered_tokens.items()
        if 2 * n_covered >= pair[2]
    )
    matches = find_contamination(
        documents(spark, rows), documents(spark, items, ITEM_SCHEMA)
    )
    assert 20 < len(expected) < len(covered_tokens) / 2
    assert (
        collect_sorted_tuples(
            matches, "doc_id", "item_id", "item_tokens", "covered_tokens"
        )
        == expected
    )


def test_drops_reordered_and_reformatted_contamination_and_keeps_clean_documents(spark):
    words = ["été", *prose("item", 29).split()]
    item = " ".join(words)
    chunks = [" ".join(words[start : start + 6]) for start in range(0, 30, 6)]
    contaminated_rows = [
        (1, f"{prose(1, 50_000)} {item}"),
        (2, f" {prose(2, 9)} ".join(reversed(chunks))),
        (3, "“" + "—\n".join(words).upper() + "!”"),
        (None, item),
        (None, item),
    ]
    clean_rows = [
        (None, "no id"),
        (3, chunks[0]),
        (5, " ".join(random.Random(0).sample(words, 30))),
        (6, None),
        (7, ""),
    ]
    docs = documents(spark, contaminated_rows + clean_rows + clean_rows[:1])
    benchmark = documents(
        spark, [(None, item), (None, item), (2, None), (3, "no id")], ITEM_SCHEMA
    )

    matches = collect_sorted_tuples(
        find_contamination(docs, benchmark), "doc_id", "item_id", "coverage"
    )
    assert matches == [(doc_id, None, 1.0) for doc_id in (None, 1, 2, 3)]
    decontaminated = drop_contaminated(docs, benchmark)
    assert (
        decontaminated.columns == docs.columns
        and collect_sorted_tuples(decontaminated, "doc_id", "text")
        == clean_rows[:1] + clean_rows
    )


def test_empty_inputs_return_no_matches(spark):
    docs = documents(spark, [(1, prose(1, 20))])
    benchmark = documents(spark, [(1, prose(1, 20))], ITEM_SCHEMA)
    assert find_contamination(docs.limit(0), benchmark).collect() == []
    assert drop_contaminated(docs, benchmark.limit(0)).count() == 1


def test_shared_template_counts_toward_coverage_but_is_not_flagged_alone(spark):
    template = prose("question", 9)
    items = [(item_id, f"{template} {prose(item_id, 11)}") for item_id in range(50)]
    rows = [
        (1, template),
        (2, f"{prose(7, 4)} and {template}"),
        (3, f"{template} {prose(8, 1)}"),
        (4, prose(9, 4)),
    ]
    matches = find_contamination(
        documents(spark, rows), documents(spark, items, ITEM_SCHEMA)
    )
    assert collect_sorted_tuples(matches, "doc_id", "item_id", "covered_tokens") == [
        (2, 7, 13),
        (3, 8, 10),
    ]


def test_long_match_is_flagged_regardless_of_coverage_or_item_frequency(spark):
    words = prose("item", 59).split()
    shared_passage = prose("shared", 13)
    items = [
        (0, " ".join(words)),
        *((item_id, f"{shared_passage} {prose(item_id, 40)}") for item_id in (1, 2, 3)),
    ]
    passages = [
        words[10:39],
        words[-13:],
        words[:12],
        [*words[:12], "and", *words[20:32]],
        shared_passage.split(),
    ]
    docs = documents(
        spark,
        [
            (doc_id, f"before {' '.join(passage)} after")
            for doc_id, passage in enumerate(passages)
        ],
    )
    benchmark = documents(spark, items, ITEM_SCHEMA)
    matches = collect_sorted_tuples(
        find_contamination(docs, benchmark), "doc_id", "item_id", "covered_tokens"
    )
    assert matches == [(0, 0, 29), (1, 0, 13), (4, 1, 13), (4, 2, 13), (4, 3, 13)]
    assert collect_sorted_tuples(drop_contaminated(docs, benchmark), "doc_id") == [
        (2,),
        (3,),
    ]
