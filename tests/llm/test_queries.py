import hashlib

import duckdb
import pandas as pd
import pytest

from mediaperf.llm import queries, statements
from tests.compare import assert_same_rows, collect_rows


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.repeated_phrase_removal, statements.REPEATED_PHRASE_REMOVAL),
        (queries.boilerplate_removal, statements.BOILERPLATE_REMOVAL),
    ],
    ids=["phrases", "boilerplate"],
)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(sql).to_arrow_table().to_pylist()
    assert any(row["n_removed"] for row in expected)
    assert_same_rows(collect_rows(query(spark, data_dir)), expected)


def test_exact_duplicates_are_fully_removed_and_grouped_with_original(spark, tiny_dir):
    docs = (
        pd.read_parquet(f"{tiny_dir}/documents.parquet")
        .set_index("doc_id")
        .sort_index()
    )
    duplicate_ids = docs.index[docs.text.duplicated() & (docs.text.str.len() >= 50)]
    removal_stats = (
        queries.repeated_byte_removal(spark, tiny_dir)
        .toPandas()
        .set_index("doc_id")
        .loc[duplicate_ids]
    )
    groups = queries.near_duplicates(spark, tiny_dir).toPandas().set_index("doc_id")
    assert (
        len(duplicate_ids)
        and (removal_stats.n_removed == removal_stats.n_bytes).all()
        and (removal_stats.n_spans == 1).all()
    )
    assert set(removal_stats.kept_sha256) == {hashlib.sha256().hexdigest()}
    assert (
        groups.component_id[duplicate_ids] < duplicate_ids
    ).all() and groups.fingerprint.str.fullmatch("[0-9a-f]{16}").all()


def test_reports_documents_containing_benchmark_items(spark, data_dir):
    docs, items = (
        pd.read_parquet(f"{data_dir}/{name}.parquet")
        for name in ("documents", "benchmark")
    )
    exact_matches = {
        (d.doc_id, item.item_id)
        for item in items.itertuples()
        for d in docs.itertuples()
        if item.text in d.text
    }
    reported_matches = {
        (row.doc_id, row.item_id)
        for row in queries.benchmark_contamination(spark, data_dir).collect()
    }
    assert (
        exact_matches
        and exact_matches <= reported_matches
        and len(reported_matches) <= 1.5 * len(exact_matches)
    )


def test_calibrated_rules_reject_low_quality_documents_missed_by_base_rules(
    spark, data_dir
):
    results = (
        queries.quality_filter_results(spark, data_dir)
        .toPandas()
        .merge(pd.read_parquet(f"{data_dir}/labels.parquet"))
    )
    retention_rates = results[~results.base_failed].groupby("quality").kept.mean()
    assert (
        retention_rates[1] > 0.98
        and retention_rates[0] < 0.1
        and not results.kept[results.base_failed].any()
    )


def test_secret_digest_covers_only_fixed_patterns(spark, data_dir):
    findings = collect_rows(queries.secret_findings(spark, data_dir))
    assert any(row["n_novel"] for row in findings)
    for row in findings:
        fixed_pattern_spans = [
            span
            for span in row["spans"].split(",")
            if span and not span.startswith("novel")
        ]
        assert (
            len(fixed_pattern_spans) == row["n_assign"] + row["n_access"] + row["n_hex"]
        )
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(fixed_pattern_spans).encode()).hexdigest()
        )


def test_page_texts_contain_no_markup(spark, tiny_dir):
    texts = queries.page_texts(spark, tiny_dir).toPandas().text
    assert (texts.str.len() > 0).all() and not texts.str.contains(
        r"</|&copy;|track\("
    ).any()
