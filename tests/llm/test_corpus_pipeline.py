import pandas as pd
import pytest

import corpus_pipeline
from mediaperf.llm.corpus import TABLES
from mediaperf.session import create_local_dataframe
from tests.compare import collect_sorted_tuples
from tests.llm.samples import documents, prose


def test_each_stage_transforms_previous_stage_output(spark, data_dir, output, tokenize):
    pieces = corpus_pipeline.run(spark, data_dir, output).toPandas()
    docs, items = (
        pd.read_parquet(f"{data_dir}/{name}.parquet")
        for name in ("documents", "benchmark")
    )
    filtered, stripped, deduplicated, decontaminated = (
        pd.read_parquet(f"{output}/{name}") for name, _ in corpus_pipeline.STAGES[:-1]
    )

    assert all(
        list(stage.columns) == list(docs.columns)
        for stage in (filtered, stripped, deduplicated, decontaminated)
    )
    assert (
        set(docs.doc_id)
        > set(filtered.doc_id)
        == set(stripped.doc_id)
        > set(deduplicated.doc_id)
        > set(decontaminated.doc_id)
    )
    assert len(decontaminated) > 0.65 * len(docs)
    assert (
        stripped.n_chars.sum() < filtered.n_chars.sum()
        and (stripped.n_chars == stripped.text.str.len()).all()
    )
    assert deduplicated.text.is_unique and not any(
        item in text for item in items.text for text in decontaminated.text
    )
    n_tokens = {
        doc.doc_id: len(tokenize(doc.text)) + 1 for doc in decontaminated.itertuples()
    }
    assert pieces.groupby("doc_id").length.sum().to_dict() == n_tokens


@pytest.fixture(scope="module")
def empty_corpus_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name, schema in TABLES.items():
        create_local_dataframe(spark, [], schema).write.parquet(
            f"{corpus_dir}/{name}.parquet"
        )
    return str(corpus_dir)


def test_stages_handle_edge_case_rows_and_preserve_extra_columns(
    spark, empty_corpus_dir
):
    short_text = prose(1, 40)
    long_text = prose(2, 30_000)
    rows = [(1, short_text), (1, short_text), (None, long_text), (2, None), (3, "")]
    docs = documents(
        spark, [(*row, None, None, None) for row in rows], TABLES["documents"]
    )
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, empty_corpus_dir).checkpoint()
        assert docs.columns == columns
    assert collect_sorted_tuples(docs, "doc_id", "text", "rank") == [
        (None, long_text, "extra"),
        (1, short_text, "extra"),
    ]
    assert {
        row.doc_id
        for row in corpus_pipeline.pack(spark, docs, empty_corpus_dir).collect()
    } == {None, 1}


def test_empty_corpus_returns_no_rows(spark, empty_corpus_dir):
    assert corpus_pipeline.run(spark, empty_corpus_dir).collect() == []


def test_failed_run_resumes_after_last_completed_stage(
    spark, tiny_dir, output, monkeypatch
):
    calls = []

    def make_filter_stage(name, condition):
        def apply_filter(spark, docs, sf_dir):
            calls.append(name)
            return docs.where(condition)

        return name, apply_filter

    even_stage = make_filter_stage("even", "doc_id % 2 = 0")
    failing_stage = make_filter_stage(
        "small", "assert_true(doc_id < 0, 'stopped') IS NULL"
    )
    monkeypatch.setattr(corpus_pipeline, "STAGES", [even_stage, failing_stage])
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run(spark, tiny_dir, output)

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [even_stage, make_filter_stage("small", "doc_id BETWEEN 1 AND 5")],
    )
    for _ in range(2):
        assert collect_sorted_tuples(
            corpus_pipeline.run(spark, tiny_dir, output, resume=True), "doc_id"
        ) == [(2,), (4,)]
    assert calls == ["even", "small", "small"]
    with pytest.raises(Exception, match="already exists"):
        corpus_pipeline.run(spark, tiny_dir, output)
