"""Test thumbnail A/B test analysis against hand-calculated results."""

import math
from itertools import count
from string import ascii_letters, punctuation

import numpy as np
import pytest

from mediaperf.plans.traffic import queries
from mediaperf.plans.traffic.winners import win_chances
from tests.compare import assert_same_rows, collect_sorted_tuples
from tests.samples import START_TIME, analysis, make_document, make_event, write_tables


@pytest.fixture
def tests_with(tmp_path):
    """Return a helper that writes tables from (video, label, impressions, clicks) per variant, with IDs starting at 1."""

    def write_experiment_tables(*arms):
        variants, events, event_ids = [], [], count()
        for variant_id, (video_id, label, n_impressions, n_clicks) in enumerate(
            arms, 1
        ):
            variant_fields = {"video_id": video_id, "analysis": analysis([label])}
            variants.append(
                {"variant_id": variant_id, "created_at": START_TIME, **variant_fields}
            )
            event_types = ["impression"] * n_impressions + ["click"] * n_clicks
            events += [
                make_event(next(event_ids), event_type, variant=variant_id)
                for event_type in event_types
            ]
        return write_tables(
            tmp_path,
            thumbnail_variants=variants,
            engagement_events=events + events[:50],
        )

    return write_experiment_tables


def test_pooled_effect_weights_each_experiment_by_its_traffic_split(spark, tests_with):
    """Weighted clicks are 20 * 1/2 + 10 * 3/4 = 17.5 for positive variants and 10 * 1/2 + 15 * 1/4 = 8.75 for the rest."""
    input_dir = tests_with(
        ("a", "Smile", 100, 20),
        ("a", "Screenshot", 100, 10),
        ("b", "Smile", 100, 10),
        ("b", "Screenshot", 300, 15),
    )
    ci_factor = math.exp(1.96 * math.sqrt((30 / 4 + 25 * 3 / 16) / (17.5 * 8.75)))
    expected = [
        (contrast, 2, 600, 2.0, 2 / ci_factor, 2 * ci_factor)
        for contrast in ("all", "high-low")
    ]
    assert_same_rows(
        collect_sorted_tuples(queries.pooled_sentiment_effect(spark, input_dir)),
        expected,
    )


def test_flags_sample_ratio_mismatch_above_chi_square_critical_value(spark, tests_with):
    """The critical values (99.9th percentile) are 10.83 for two variants and 13.82 for three."""
    splits = {"near": (65, 35), "far": (68, 32), "unshown": (15, 15, 0), "single": (9,)}
    input_dir = tests_with(
        *((video_id, "Sky", n, 0) for video_id, split in splits.items() for n in split)
    )
    expected = [("far", 2, 100, 0.68, 12.96, True), ("near", 2, 100, 0.65, 9.0, False)]
    expected += [("unshown", 3, 30, 0.5, 15.0, True)]
    assert_same_rows(
        collect_sorted_tuples(queries.traffic_split_check(spark, input_dir)), expected
    )


def test_rolls_out_winners_and_continues_inconclusive_experiments(spark, tests_with):
    """Beta(2, 1) exceeds Beta(1, 2) with probability 5/6."""
    arms = [
        ("open", 1, 3),
        ("open", 1, 0),
        ("clear", 200, 60),
        ("clear", 200, 10),
        *[("tied", 9, 2)] * 3,
    ]
    input_dir = tests_with(
        *(
            (video_id, "Sky", *traffic)
            for video_id, *traffic in [*arms, ("lone", 5, 1), ("lone", 0, 1)]
        )
    )
    win_probabilities, decisions = zip(
        *(
            row[4:]
            for row in collect_sorted_tuples(
                queries.pick_test_winners_job(spark, input_dir)
            )
        )
    )
    assert win_probabilities == pytest.approx(
        [5 / 6, 1 / 6, 1, 0, 1 / 3, 1 / 3, 1 / 3], abs=0.001
    )
    assert decisions == (
        *["keep_testing"] * 2,
        "roll_out",
        "retire",
        *["keep_testing"] * 3,
    )


@pytest.mark.parametrize(
    "arms",
    [
        [(0, 1, 1), (300_000, 1_000_000, 1), (3, 10, 2)],
        [(0, 10**9, 1), (1, 10**9, 1), (0, 10**8, 1)],
        [(10**6, 10**6, 1), (10**7, 10**7, 1)],
        [(5, 100, 30), (12, 100, 1)],
    ],
)
def test_win_probabilities_match_monte_carlo_simulation(arms):
    clicks, impressions, arm_counts = np.array(arms).T
    alpha = np.repeat(1 + clicks, arm_counts)
    beta = np.repeat(1 + impressions - clicks, arm_counts)
    winners = np.repeat(np.arange(len(arms)), arm_counts)[
        np.random.default_rng(0).beta(alpha, beta, (300_000, len(alpha))).argmax(1)
    ]
    assert win_chances(arms) == pytest.approx(
        np.bincount(winners) / len(winners) / arm_counts, abs=0.004
    )


def test_click_through_preserves_special_characters_in_labels(
    spark, tmp_path, many_partitions
):
    # Synthetic malformed labels.
    labels = [
        'a","b',
        "c\\",
        "\\u0041",
        "[]",
        "null",
        "1",
        "line\nbreak\t",
        "\x00",
        "\ufeffcafé\u2028",
        "\U0001f600",
    ]
    labels += [ascii_letters, punctuation]
    input_dir = write_tables(
        tmp_path,
        video_docs=[make_document("1", "v", [*labels, " NULL ", None, "", " "])],
        engagement_events=[
            make_event(1, "impression"),
            make_event(2, "impression"),
            make_event(3, "click"),
        ],
    )
    expected = [(label.lower(), 2, 1, 0.5, 1.0) for label in labels]
    assert_same_rows(
        collect_sorted_tuples(queries.label_click_through(spark, input_dir)), expected
    )


def test_click_through_preserves_very_long_labels(spark, tmp_path):
    documents = [make_document("1", "v", ["x" * 21_000_000, "sky"])]
    input_dir = write_tables(
        tmp_path, video_docs=documents, engagement_events=[make_event(1, "impression")]
    )
    result = collect_sorted_tuples(
        queries.label_click_through(spark, input_dir), "label", "n_impressions", "lift"
    )
    assert [(len(label), *rest) for label, *rest in result] == [
        (3, 1, None),
        (21_000_000, 1, None),
    ]


def test_click_through_handles_null_keys_duplicate_ids_and_missing_labels(
    spark, tmp_path, many_partitions
):
    """Each of ten thumbnails has one impression, and the first two have a click."""
    document_specs = [
        ("1", "v", ["old"]),
        *[("2", "v", ["sky"])] * 2,
        ("3", None, ["lost"]),
        ("4", "", ["blank"]),
    ]
    document_specs += [
        ("5", "empty", ["old"]),
        ("6", "empty", [" ", None]),
        ("7", "pending", ["old"]),
        ("8", "pending", None),
    ]
    variant_specs = [
        (0, ["zero"]),
        (1, ["twice"]),
        (1, ["twice"]),
        (2, None),
        (None, ["keyless"]),
    ]
    thumbnail_keys = [
        ("v", None),
        ("unknown", None),
        ("", None),
        ("empty", None),
        ("pending", None),
        (None, None),
    ]
    thumbnail_keys += [("v", 0), (None, 1), ("v", 2), ("v", 3)]
    event_specs = [
        *(("impression", key) for key in thumbnail_keys),
        *(("click", key) for key in thumbnail_keys[:2]),
        (None, thumbnail_keys[0]),
    ]
    events = [
        make_event(i, event_type, video=video_id, variant=variant_id)
        for i, (event_type, (video_id, variant_id)) in enumerate(event_specs)
    ]
    input_dir = write_tables(
        tmp_path,
        video_docs=[make_document(*spec) for spec in document_specs],
        thumbnail_variants=[
            {"variant_id": variant_id, "analysis": analysis(labels)}
            for variant_id, labels in variant_specs
        ],
        engagement_events=events * 2,
    )
    expected = [("sky", 1, 1, 1.0, 5.0), ("twice", 2, 0, 0.0, 0.0)]
    expected += [(label, 1, 0, 0.0, 0.0) for label in ("blank", "zero", "keyless")]
    assert_same_rows(
        collect_sorted_tuples(queries.label_click_through(spark, input_dir)), expected
    )
