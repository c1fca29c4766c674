"""Tests for operators that rewrite document text. The password used here is fake."""

from functools import partial

import pytest

from mediaperf.llm.secret_scan import redact_secrets
from mediaperf.llm.substring_dedup import without_repeated_phrases
from mediaperf.llm.suffix_dedup import without_repeated_bytes
from tests.compare import assert_same_rows, collect_sorted_tuples
from tests.llm.samples import documents, prose


@pytest.mark.parametrize(
    "operator, text, rewritten",
    [
        (
            partial(without_repeated_phrases, window_words=3),
            "Head\nred green  blue\n\n\tend\n",
            "Head\n\n\tend\n",
        ),
        (partial(without_repeated_bytes, min_bytes=12), "é[red\ngreen blue]", "é[]"),
        (redact_secrets, "é\npasswd=12345678\nend", "é\n[SECRET]\nend"),
    ],
    ids=["phrases", "bytes", "secrets"],
)
def test_rewrites_only_affected_text_and_preserves_rows_and_columns(
    spark, operator, text, rewritten
):
    unchanged_rows = [
        (1, " red\ngreen blue "),
        (2, None),
        (3, ""),
        (4, "same id"),
        (5, prose(1, 20_000, 10**9)),
    ]
    docs = documents(spark, [*unchanged_rows, (4, text), (4, text), (None, "no id")])
    expected = [*unchanged_rows, (4, rewritten), (4, rewritten), (None, "no id")]
    result = operator(docs)
    assert result.columns == [*docs.columns, "n_chars"]
    assert_same_rows(
        collect_sorted_tuples(result, "doc_id", "text", "n_chars", "spans"),
        [
            (doc_id, text, None if text is None else len(text), "extra")
            for doc_id, text in expected
        ],
    )
    assert operator(docs.limit(0)).collect() == []
