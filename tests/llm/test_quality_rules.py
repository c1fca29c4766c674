import math
import random
import re
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from mediaperf.llm import quality_rules
from mediaperf.session import create_local_dataframe
from tests.compare import collect_rows, collect_sorted_tuples
from tests.llm.samples import documents, make_overlapping_corpus, split_words

DOCS = "doc_id long, text string, lang string"
LABELS = "doc_id long, quality int"


def compute_expected_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat = len(
        {
            start + k
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(8)
        }
    )
    counts = (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
    )
    return (*counts, n_repeat, len(words) < 20 or 100 * n_repeat > 30 * len(words))


def make_random_text(seed):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(30))


def test_signal_counts_match_brute_force(spark):
    rows = make_overlapping_corpus() + [
        (-100, "a#\n\n \n\n \na#\na#\r\n<|>*$%&😀\na#"),
        (-101, "a " * 8),
        (-102, "a " * 9),
    ]
    signals = quality_rules.compute_text_signals(documents(spark, rows), F.lit("all"))
    columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    assert collect_sorted_tuples(signals, "doc_id", *columns) == sorted(
        (doc_id, *compute_expected_counts(text)) for doc_id, text in rows
    )


def test_long_text_is_counted_without_truncation(spark):
    text = " ".join(map(str, [*range(500_000), *range(10)]))
    signals = quality_rules.compute_text_signals(
        documents(spark, [(1, text)]), F.lit("all")
    )
    assert collect_sorted_tuples(signals, "n_words", "n_repeat_words") == [
        (500_010, 20)
    ]


def test_binomial_lower_tail_matches_exact_fractions(spark):
    cases = [
        (0, 1),
        (0, 59),
        (1, 21),
        (3, 100),
        (20, 500),
        (21, 500),
        (200, 5000),
        (700, 15_000),
    ]
    trials = create_local_dataframe(spark, cases, "k long, n long")
    for k, n, tail in trials.select(
        "*", quality_rules.binomial_lower_tail(trials.k, trials.n, 0.05)
    ).collect():
        exact = Fraction(
            sum(math.comb(n, j) * 19 ** (n - j) for j in range(k + 1)), 20**n
        )
        assert tail == pytest.approx(float(exact), rel=1e-9)


def test_cutoffs_bound_false_rejection_rate_in_all_strata_simultaneously(spark):
    """Good documents have uniform severity on [0, 4), so the true false rejection rate is known; bad documents favor lower cutoffs."""
    signals = spark.range(60 * 600).select(
        F.col("id").alias("doc_id"),
        F.lit(0).alias("text_hash"),
        (F.col("id") % 60).cast("string").alias("stratum"),
        (F.col("id") < 60 * 200).cast("int").alias("quality"),
        (4 * F.rand(1)).alias("severity"),
        F.lit(False).alias("base_failed"),
    )
    cutoffs = collect_rows(
        quality_rules.calibrate_cutoffs(signals, signals, max_false_rejection=0.28)
    )
    false_rejection_rates = [max(1 - row["cutoff"] / 4, 0) for row in cutoffs]
    assert (
        len(false_rejection_rates) == 60
        and max(false_rejection_rates) <= 0.28
        and sum(rate > 0.1 for rate in false_rejection_rates) > 30
    )


def test_cutoffs_are_calibrated_per_stratum(spark):
    """Symbols indicate low quality in ``prose`` but are normal in ``code``; the two small strata need a pooled cutoff."""
    strata = ["prose"] * 150 + ["code"] * 150 + ["rare"] * 70 + [None] * 70
    rows = [
        (
            n,
            make_random_text(n).replace(
                " ", "# " if n % 10 == 0 or s == "code" else " "
            ),
            s,
        )
        for n, s in enumerate(strata)
    ]
    labels = [
        (n, int(n % 10 > 0 or stratum == "code")) for n, stratum in enumerate(strata)
    ]
    labels += [(1, 0), (1, 1), (10, None), (None, 0), (9999, 1)]
    unlabelled = [
        (1000, rows[0][1], "unseen"),
        (1001, make_random_text(1), "unseen"),
        (None, make_random_text(2), None),
    ]
    docs = documents(
        spark,
        [*rows, *unlabelled, rows[1], (1002, None, "prose"), (1003, "", None)],
        DOCS,
    )

    filtered = quality_rules.drop_low_quality(docs, documents(spark, labels, LABELS))
    expected = [n for n, stratum in enumerate(strata) if n % 10 or stratum == "code"]
    assert filtered.columns == docs.columns
    assert Counter(row.doc_id for row in filtered.collect()) == Counter(
        [*expected, 1, 1001, None]
    )


def test_only_base_rules_apply_without_labels(spark):
    docs = documents(
        spark,
        [(1, make_random_text(1).replace(" ", "### "), "en"), (2, "too short", "en")],
        DOCS,
    )
    labels = create_local_dataframe(spark, [], LABELS)
    classified = quality_rules.classify_quality(docs, labels)
    assert collect_sorted_tuples(classified, "doc_id", "cutoff", "kept") == [
        (1, None, True),
        (2, None, False),
    ]
    assert quality_rules.classify_quality(docs.limit(0), labels).collect() == []
