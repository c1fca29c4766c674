"""Edge case tests for column functions. The malformed strings are synthetic."""

import json
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from mediaperf.functions import json_text, labels, numbers, sampling, times
from mediaperf.functions.analysis import overlay_words
from tests.compare import apply_column_function, collect_sorted_tuples

hypothesis_settings = settings(
    max_examples=10, deadline=None, derandomize=True, database=None
)

json_values = st.recursive(
    st.none() | st.booleans() | st.integers() | st.text('{}[]",\\ aé\n', max_size=4),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.text("ab{", max_size=2), children, max_size=2),
    max_leaves=6,
)


def assert_function_results(spark, function, cases, data_type="string"):
    values, expected = zip(*cases)
    assert apply_column_function(spark, function, values, data_type) == list(expected)


def test_finite_decimal_parses_only_plain_decimals(spark):
    valid = [
        ("12", 12),
        (" 12 ", 12),
        ("12.0", 12),
        ("1.20e+03", 1200),
        ("-1", -1),
        ("+0", 0),
    ]
    invalid = [
        None,
        "",
        "nan",
        "None",
        "inf",
        "1e999",
        "1,204",
        "1.2K",
        "12d",
        "0x1p3",
        "\t5",
        "5\n",
        "١٢٣",
        "1 2",
    ]
    assert_function_results(
        spark, numbers.finite_decimal, valid + [(text, None) for text in invalid]
    )


def test_ieee_number_preserves_nan_and_infinity(spark):
    assert_function_results(
        spark,
        numbers.ieee_number,
        [("INF", math.inf), (" -infinity ", -math.inf), ("None", None), ("12d", None)],
    )
    assert all(
        map(
            math.isnan,
            apply_column_function(spark, numbers.ieee_number, ["nan", " NaN "]),
        )
    )


def test_per_view_ratio_is_zero_unless_views_are_positive(spark):
    cases = [(4.0, 0.5), (0.0, 0.0), (-4.0, 0.0), (None, 0.0)]
    assert_function_results(
        spark, lambda views: numbers.per_view(F.lit(2.0), views), cases, "double"
    )


def test_sentiment_counts_labels_not_terms(spark):
    cases = [
        (["Smile", "Technology", "Sky"], 0.0),
        (["Interactive technology"], 0.0),
        (["Infrared", "red toy"], 1.0),
        (["Red toy", "SCREENSHOT", "screenshot", "Mobile phone"], -0.5),
        (["mobile", "phone"], 0.0),
        (["Smile", None], 0.0),
        ([], 0.0),
        (None, 0.0),
    ]
    assert_function_results(spark, labels.sentiment_score, cases, "array<string>")


def test_lexicon_supports_whole_word_matching(spark):
    lexicon = labels.Lexicon(positive=["Red", "c++"], negative=[], whole_words=True)
    cases = [
        (["Infrared", "red2", "éred"], 0.0),
        (["dark-red"], 1.0),
        (["C++ code"], 1.0),
        (["cc"], 0.0),
    ]
    assert_function_results(
        spark,
        lambda values: labels.sentiment_score(values, lexicon),
        cases,
        "array<string>",
    )


def test_labels_and_words_are_normalized_and_deduplicated(spark):
    assert_function_results(
        spark,
        labels.clean_labels,
        [([" Café ", "CAFÉ", "Cafe", "", " ", None], ["café", "cafe"])],
        "array<string>",
    )
    assert_function_results(
        spark,
        overlay_words,
        [
            ("NEW!\nnew Über_24h", ["new", "über", "24h"]),
            ("No text detected", []),
            (None, []),
        ],
    )


def test_label_json_must_be_a_strict_array_of_strings(spark):
    valid = [("[]", []), (' [ "a" , "\\u0053\\"" ] ', ["a", 'S"'])]
    invalid = [
        None,
        "nan",
        "['a']",
        '["a"',
        '["a",]',
        '["a" "b"]',
        '["a"] x',
        '[1, "a"]',
        "[null]",
        "[{}]",
        '[["a"]]',
    ]
    assert_function_results(
        spark, json_text.string_array, valid + [(text, None) for text in invalid]
    )


def test_long_label_lists_are_not_truncated(spark):
    long_labels = [f'label "{i}"' * 20 for i in range(5_000)]
    assert_function_results(
        spark, json_text.string_array, [(json.dumps(long_labels), long_labels)]
    )


@hypothesis_settings
@given(st.lists(st.lists(json_values, max_size=4), min_size=1, max_size=30))
def test_object_elements_distinguishes_objects_from_json_like_strings(spark, arrays):
    actual = apply_column_function(
        spark, json_text.object_elements, [json.dumps(array) for array in arrays]
    )
    parsed = [[text and json.loads(text) for text in texts] for texts in actual]
    assert parsed == [
        [value if isinstance(value, dict) else None for value in array]
        for array in arrays
    ]


@hypothesis_settings
@given(
    st.lists(
        st.text('{}[]",:1 ', max_size=6) | json_values.map(json.dumps),
        min_size=1,
        max_size=100,
    )
)
def test_is_valid_json_matches_stdlib_parser(spark, texts):
    def is_parsable(text):
        try:
            json.loads(text)
        except ValueError:
            return False
        return True

    assert apply_column_function(spark, json_text.is_valid_json, texts) == list(
        map(is_parsable, texts)
    )


def test_is_valid_json_rejects_trailing_content(spark):
    texts = [
        '{"a": 1}]',
        "[1],[2]]",
        '{"a": 1},{"a": 2}]',
        "[1],null]",
        "[1],null] tail",
        "1,2",
    ]
    assert_function_results(
        spark, json_text.is_valid_json, [(text, False) for text in texts]
    )


def test_iso_month_is_null_for_invalid_timestamps(spark):
    invalid = [
        "2023-02-29T00:00:00Z",
        "2024-05-01T24:00:00Z",
        "2024-05-01",
        "2024-05-01T12:00:00Z\n",
        None,
    ]
    assert_function_results(
        spark,
        times.iso_month,
        [("2024-02-29T23:59:59Z", "2024-02")] + [(text, None) for text in invalid],
    )


def test_random_folds_do_not_depend_on_partitioning(spark):
    def assign_folds(n_partitions):
        return collect_sorted_tuples(
            spark.range(0, 2_000, 1, n_partitions).withColumn(
                "fold", sampling.random_fold("id")
            )
        )

    assert assign_folds(1) == assign_folds(7)


def test_poisson_counts_have_unit_mean_and_variance(spark):
    count = sampling.uniform_to_poisson(sampling.uniform("id"))
    assert tuple(
        spark.range(100_000).agg(F.avg(count), F.var_pop(count)).first()
    ) == pytest.approx((1, 1), abs=0.02)
