"""Rule-based quality filtering with a statistical bound on the false rejection rate.

Each rule compares a ratio, such as symbols per character, with a conventional threshold. A
document's *severity* is the maximum of ratio / threshold over all rules. A severity cutoff is chosen
per stratum with "Learn then Test" (Angelopoulos et al., 2021): a candidate is certified if an exact
binomial test on the labelled good documents rules out a false rejection rate above the target.
The rules and candidates are fixed in advance, so all labels serve as a holdout set. The significance
level is split across strata (Bonferroni correction). Within a stratum, candidates are tested in a
fixed sequence from most to least lenient, which needs no further correction.

This module uses only built-in DataFrame functions.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mediaperf.functions.binding import let
from mediaperf.llm.corpus import (
    IDENTITY_COLUMNS,
    WORD,
    doc_id,
    nest_with_identity,
    identity_columns,
    sanitize_text,
)
from mediaperf.operators.joins import lookup_join, prepare_join_table
from mediaperf.session import materialize

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30
MAX_FALSE_REJECTION, ERROR_LEVEL = 0.05, 0.05

# Ratio expressions over the ``compute_text_signals`` columns, mapped to their conventional thresholds.
RULES = {
    "try_divide(n_symbols, word_chars)": 0.05,
    "try_divide(n_non_letters, word_chars)": 0.3,
    "try_divide(n_capitals, word_chars)": 0.3,
    "try_divide(n_dup_lines, n_lines)": 0.5,
    "try_divide(n_echo_words, n_words)": 0.2,
}

# Candidate cutoffs, from 0.25x to 16x the rule thresholds.
CUTOFFS = [2 ** (step / 4) for step in range(-8, 17)]


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: Column | str = "lang",
    max_false_rejection: float = MAX_FALSE_REJECTION,
    error_level: float = ERROR_LEVEL,
    rules: Mapping[str, float] = RULES,
) -> DataFrame:
    """Classify each document using the base rules, then the calibrated cutoff for its stratum.

    With probability ``1 - error_level``, every stratum's cutoff rejects at most
    ``max_false_rejection`` of the good documents that pass the base rules, assuming the labelled
    documents are a random sample. If the labels cannot certify a cutoff, only the base rules apply.

    Returns one row per input row, with the ``compute_text_signals`` columns, ``severity``, ``cutoff``
    (null if none is certified) and ``kept``. Null or empty text has no words and fails the base rules.
    Null is treated as its own stratum, duplicate rows get the same result, and a severity equal to
    the cutoff passes.
    """
    severity = F.greatest(
        F.lit(0.0), *(F.expr(ratio) / threshold for ratio, threshold in rules.items())
    )
    signals = materialize(compute_text_signals(docs, stratum)).withColumn(
        "severity", severity
    )
    cutoffs = prepare_join_table(
        calibrate_cutoffs(signals, labels, max_false_rejection, error_level)
    )

    pooled_cutoff = cutoffs.stored.filter("is_pool").agg(F.max("cutoff")).first()[0]
    stratum_cutoffs = cutoffs.rows.filter("NOT is_pool").select(
        "stratum", "is_pool", "cutoff"
    )
    cutoff = F.when(F.col("is_pool").isNull(), F.lit(pooled_cutoff)).otherwise(
        F.col("cutoff")
    )
    with_cutoffs = (
        lookup_join(signals, stratum_cutoffs, "stratum", "left")
        .withColumn("cutoff", cutoff)
        .drop("is_pool")
    )
    return with_cutoffs.withColumn(
        "kept", F.expr("NOT base_failed AND (cutoff IS NULL OR severity <= cutoff)")
    )


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, stratum: Column | str = "lang", **settings
) -> DataFrame:
    """Return the rows that pass ``classify_quality``, preserving all input columns."""
    join_keys = [*IDENTITY_COLUMNS, "stratum"]
    rejected = (
        classify_quality(docs, labels, stratum, **settings)
        .filter("NOT kept")
        .select(*join_keys)
    )
    rows = nest_with_identity(docs, _stratum_column(stratum))
    return lookup_join(
        rows, prepare_join_table(rejected).rows, join_keys, "left_anti"
    ).select("row.*")


def compute_text_signals(docs: DataFrame, stratum: Column | str = "lang") -> DataFrame:
    """Return each row's ``doc_id``, identity columns, ``stratum``, ``base_failed`` flag and the counts below.

    * ``n_words`` and their total ``word_chars``, which include ``n_symbols``, ``n_non_letters`` and ``n_capitals``
    * ``n_lines`` (lines containing a word) and ``n_dup_lines`` (those that duplicate an earlier line)
    * ``n_repeat_words`` (words in repeated windows) and ``n_echo_words`` (words equal to the next word)
    """
    texts = docs.select(
        doc_id(),
        *identity_columns(),
        _stratum_column(stratum),
        sanitize_text().alias("text"),
    )

    def count_matches(pattern: str) -> Column:
        return F.regexp_count("text", F.lit(pattern))

    def compute_word_counts(words: Column) -> Column:
        return F.struct(
            F.size(words).alias("n_words"),
            F.length(F.concat_ws("", words)).alias("word_chars"),
            _count_repeated_words(words).alias("n_repeat_words"),
            F.size(
                F.filter(
                    words, lambda word, position: word == F.get(words, position + 1)
                )
            ).alias("n_echo_words"),
        )

    def compute_line_counts(lines: Column) -> Column:
        n_lines = F.size(lines)
        return F.struct(
            n_lines.alias("n_lines"),
            (n_lines - F.size(F.array_distinct(lines))).alias("n_dup_lines"),
        )

    words = F.regexp_extract_all("text", F.lit(WORD), 0)
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD))
    # A generator evaluates the struct once; selecting its fields directly would recompute it for each field.
    signals = texts.select(
        "*", F.inline_outer(F.transform(F.array(words), compute_word_counts))
    )
    signals = signals.select(
        "*", F.inline_outer(F.transform(F.array(lines), compute_line_counts))
    ).withColumns(
        {
            "n_symbols": count_matches("[#*$%&|<>]"),
            "n_non_letters": count_matches(r"[^\pL\s\pM]"),
            "n_capitals": count_matches(r"\p{Lu}"),
        }
    )
    counts = [F.col(name).cast("long") for name in signals.drop(*texts.columns).columns]
    base_failed = F.expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    return signals.select(*texts.drop("text").columns, *counts).withColumn(
        "base_failed", base_failed
    )


def calibrate_cutoffs(
    signals: DataFrame,
    labels: DataFrame,
    max_false_rejection: float = MAX_FALSE_REJECTION,
    error_level: float = ERROR_LEVEL,
) -> DataFrame:
    """Select the certified ``cutoff`` with the fewest holdout errors per stratum; ties go to the most lenient.

    Strata with too few good documents to certify any cutoff are pooled into one row, which is also the
    fallback for unlabelled strata. Labels with a null id or quality are ignored, and a document is good
    if any of its labels is positive. Returns ``stratum``, ``is_pool``, ``n_good`` and ``n_bad``, plus
    ``cutoff``, ``good_rejected``, ``bad_rejected`` and ``p_value``, which are null if no cutoff is certified.
    """
    if not (0 < max_false_rejection < 1 and 0 < error_level < 0.5):
        raise ValueError(
            "Choose 0 < max_false_rejection < 1 and 0 < error_level < 0.5."
        )
    doc_labels = (
        labels.filter("quality IS NOT NULL")
        .groupBy(doc_id())
        .agg((F.max("quality") > 0).alias("is_good"))
    )
    holdout = signals.filter("NOT base_failed").join(doc_labels, "doc_id")
    holdout = holdout.select(
        "doc_id", "text_hash", "stratum", "severity", "is_good"
    ).distinct()
    count_conditions = {
        "n_good": "is_good",
        "n_bad": "NOT is_good",
        "good_rejected": "is_good AND severity > cutoff",
        "bad_rejected": "NOT is_good AND severity > cutoff",
    }
    cutoff_stats = materialize(
        holdout.withColumn("cutoff", F.explode(F.lit(CUTOFFS)))
        .groupBy("stratum", "cutoff")
        .agg(
            *(
                F.count_if(F.expr(condition)).alias(name)
                for name, condition in count_conditions.items()
            )
        )
    )

    alpha = error_level / max(cutoff_stats.count() // len(CUTOFFS), 1)
    is_pool = F.col("n_good") < math.log(alpha) / math.log(1 - max_false_rejection)
    group_keys = ("stratum", "is_pool")
    cutoff_window = Window.partitionBy(*group_keys).orderBy(F.desc("cutoff"))
    test_results = (
        cutoff_stats.groupBy(
            F.when(~is_pool, F.col("stratum")).alias("stratum"),
            is_pool.alias("is_pool"),
            "cutoff",
        )
        .agg(*(F.sum(name).alias(name) for name in count_conditions))
        .withColumn(
            "p_value",
            binomial_lower_tail(
                F.col("good_rejected"), F.col("n_good"), max_false_rejection
            ),
        )
        .withColumn("is_certified", F.max("p_value").over(cutoff_window) <= alpha)
    )
    ranking_key = F.when(
        F.col("is_certified"),
        F.struct(F.expr("bad_rejected - good_rejected"), "cutoff"),
    )
    best = F.max_by(
        F.struct("cutoff", "good_rejected", "bad_rejected", "p_value"), ranking_key
    )
    return (
        test_results.groupBy(*group_keys, "n_good", "n_bad")
        .agg(best.alias("best"))
        .select("*", "best.*")
        .drop("best")
    )


def binomial_lower_tail(k: Column, n: Column, rate: float) -> Column:
    """Return the probability of at most ``k`` successes in ``n`` trials if ``k`` is below the mean, otherwise 1.

    The sum is truncated about twelve standard deviations below ``k``, where the remaining terms are
    lost to rounding. This gives double precision in ``O(sqrt(n))`` steps.
    """
    log_coefficient = _log_factorial(n) - _log_factorial(k) - _log_factorial(n - k)
    pmf_at_k = F.exp(log_coefficient + k * math.log(rate) + (n - k) * math.log1p(-rate))
    lower_bound = F.greatest(k - F.ceil(12 * F.sqrt(n * rate)) - 40, F.lit(0))
    odds = (1 - rate) / rate
    tail_to_pmf_ratio = F.aggregate(
        F.sequence(lower_bound, k),
        F.lit(0.0),
        lambda acc, j: 1 + acc * odds * j / (n - j + 1),
    )
    return F.when(k < n * rate, pmf_at_k * tail_to_pmf_ratio).otherwise(1.0)


def _log_factorial(n: Column) -> Column:
    """Compute ``ln(n!)``, using Stirling's series (accurate to twelve digits) when ``n!`` would overflow a long."""
    series = (n + 0.5) * F.ln(n) - n + math.log(2 * math.pi) / 2
    series += 1 / (12 * n) - 1 / (360 * F.pow(n, 3)) + 1 / (1260 * F.pow(n, 5))
    return F.when(n <= 20, F.ln(F.factorial(n.cast("int")))).otherwise(series)


def _may_repeat(words: Column) -> Column:
    """Check whether any two windows share a hash. This prefilter lets most texts skip the exact count."""
    hashes = F.transform(words, lambda word: F.xxhash64(word))
    width = 1
    while width < REPEAT_WINDOW:
        step = min(width, REPEAT_WINDOW - width)
        hashes = let(hashes, partial(_combine_hashes, step=step))
        width = width + step
    return F.size(F.array_distinct(hashes)) < F.size(words)


def _combine_hashes(hashes: Column, step: int) -> Column:
    shifted = F.slice(hashes, step + 1, F.size(hashes))
    return F.zip_with(hashes, shifted, lambda left, right: F.xxhash64(left, right))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by windows that occur more than once. Sorting makes duplicate windows adjacent."""

    def build_window(start: Column) -> Column:
        # Inside a lambda, ``slice`` would copy the whole array for every window.
        window = F.concat_ws(
            " ", *(F.get(words, start + offset) for offset in range(REPEAT_WINDOW))
        )
        return F.struct(window.alias("window"), start.alias("start"))

    def find_repeated_starts(sorted_windows: Column) -> Column:
        def has_equal_neighbor(entry: Column, position: Column) -> Column:
            return entry["window"].isin(
                F.get(sorted_windows, position - 1)["window"],
                F.get(sorted_windows, position + 1)["window"],
            )

        return F.sort_array(F.filter(sorted_windows, has_equal_neighbor)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                F.get(starts, i + 1) - start, F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    windows = F.transform(
        F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW), build_window
    )
    n_words = let(let(F.sort_array(windows), find_repeated_starts), count_covered_words)
    return F.when(
        (F.size(words) > REPEAT_WINDOW) & _may_repeat(words), n_words
    ).otherwise(0)


def _stratum_column(stratum: Column | str) -> Column:
    return (
        (F.col(stratum) if isinstance(stratum, str) else stratum)
        .cast("string")
        .alias("stratum")
    )
