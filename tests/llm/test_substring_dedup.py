import pytest

from mediaperf.llm.substring_dedup import remove_repeated_phrases
from tests.compare import collect_rows, collect_sorted_tuples
from tests.llm.samples import documents, make_overlapping_corpus, prose, split_words


def brute_force_duplicates(rows, width):
    seen, removed = set(), {}
    for doc_id, text in sorted(rows):
        words, removed[doc_id] = split_words(text), set()
        for start in range(len(words) - width + 1):
            ngram = tuple(words[start : start + width])
            if ngram in seen:
                removed[doc_id].update(range(start, start + width))
            seen.add(ngram)
    return removed


@pytest.mark.parametrize(
    "width, block_bytes, shard_bytes",
    [(20, 2**20, 2**21), (20, 9000, 1500), (1, 2**17, 2**16)],
)
def test_phrase_dedup_matches_brute_force(
    spark, many_partitions, width, block_bytes, shard_bytes
):
    rows = make_overlapping_corpus()
    expected = brute_force_duplicates(rows, width)
    texts = dict(rows)
    result = collect_rows(
        remove_repeated_phrases(documents(spark, rows), width, block_bytes, shard_bytes)
    )
    assert sorted(row["doc_id"] for row in result) == sorted(texts)
    for row in result:
        words, removed = split_words(texts[row["doc_id"]]), expected[row["doc_id"]]
        assert row["n_words"] == len(words)
        assert [
            position
            for span in row["spans"]
            for position in range(span["start"], span["end"])
        ] == sorted(removed)
        assert row["text"] == " ".join(
            word for position, word in enumerate(words) if position not in removed
        )


def test_phrases_match_whole_words_only(spark):
    rows = [(1, "a b c"), (2, "a b c"), (3, "xa b c"), (4, "a b cx")]
    result = remove_repeated_phrases(documents(spark, rows), 3)
    assert collect_sorted_tuples(result, "doc_id", "text") == [
        (1, "a b c"),
        (2, ""),
        (3, "xa b c"),
        (4, "a b cx"),
    ]


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    text, other_text = prose(1, 30), prose(2, 30)
    result = remove_repeated_phrases(
        documents(
            spark,
            [(5, text), (5, text), (5, other_text), (None, text), (9, other_text)],
        )
    )
    assert collect_sorted_tuples(result, "doc_id", "text") == [
        (None, ""),
        *sorted([(5, text), (5, text), (5, other_text)]),
        (9, ""),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_phrases(documents(spark, [])).collect() == []
