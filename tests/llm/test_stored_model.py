import os

import pytest
from pyspark.sql import functions as F

from mediaperf.llm.lm_scoring import score_documents
from mediaperf.llm.stored_model import score_with_model, train_model
from tests.compare import assert_same_rows, collect_sorted_tuples
from tests.llm.samples import documents, prose

SCORE_COLUMNS = ("doc_id", "score", "n_subwords", "perplexity")


@pytest.fixture(scope="module")
def corpus(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (4, prose("long", 20_000)),
    ]
    return documents(
        spark, rows + [(seed, prose(seed, 50, 30)) for seed in range(10, 40)]
    ).checkpoint()


@pytest.fixture(scope="module")
def stored(spark, corpus, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("models") / "model")
    train_model(corpus).write.parquet(path)
    return spark.read.parquet(path)


def test_stored_model_scores_match_freshly_trained_model(corpus, stored):
    expected = collect_sorted_tuples(
        score_documents(corpus, held_out=F.lit(False)), *SCORE_COLUMNS
    )
    assert_same_rows(
        collect_sorted_tuples(score_with_model(corpus, stored), *SCORE_COLUMNS),
        expected,
    )
    assert score_with_model(corpus.limit(0), stored).collect() == []


@pytest.mark.parametrize("verbatim", [False, True])
def test_only_verbatim_model_is_case_and_whitespace_sensitive(spark, stored, verbatim):
    docs = documents(spark, [(1, "w1 w2"), (2, "W1\n\nw2 ")])
    score_a, score_b = collect_sorted_tuples(
        score_with_model(docs, stored.withColumn("verbatim", F.lit(verbatim))), "score"
    )
    assert (score_a != pytest.approx(score_b)) == verbatim


def test_rejects_mismatched_tokenizer_or_multiple_models(corpus, stored):
    with pytest.raises(ValueError, match="another tokenizer"):
        score_with_model(
            corpus,
            stored,
            os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"),
        )
    with pytest.raises(ValueError, match="one row"):
        score_with_model(corpus, stored.union(stored))
