"""Thumbnail label normalization and lexicon-based sentiment scoring."""

from __future__ import annotations

import operator
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from mediaperf.functions.binding import let

WORD_CHARACTER = r"[\p{L}\p{Nd}]"


@dataclass(frozen=True)
class Lexicon:
    """Case-insensitive terms that mark a label as positive or negative.

    Terms match as substrings, so 'red' matches 'Infrared', unless ``whole_words`` is set.
    """

    positive: Sequence[str]
    negative: Sequence[str]
    whole_words: bool = False

    def matches(self, lower_label: Column, terms: Sequence[str]) -> Column:
        contains = (
            contains_word
            if self.whole_words
            else lambda label, term: label.contains(term)
        )
        return reduce(
            operator.or_,
            (contains(lower_label, term.lower()) for term in terms),
            F.lit(False),
        )


# Default sentiment terms: lively subjects and colors are positive; technical, low-affect subjects are negative.
DEFAULT_LEXICON = Lexicon(
    positive=("happiness", "active", "toy", "red", "orange", "smile", "beautiful"),
    negative=("electronic device", "mobile phone", "technology", "screenshot"),
)


def contains_word(text: Column, term: str) -> Column:
    """Check whether the term occurs as a whole word, with no adjacent letter or digit."""
    return text.rlike(f"(?<!{WORD_CHARACTER}){re.escape(term)}(?!{WORD_CHARACTER})")


def clean_labels(labels: Column | str) -> Column:
    """Trim, lowercase and deduplicate labels, dropping null and empty ones."""
    normalized = F.transform(labels, lambda label: F.lower(F.trim(label)))
    return F.array_except(normalized, F.array(F.lit(""), F.lit(None)))


def polarity(n_positive: Column, n_negative: Column) -> Column:
    """Compute polarity in [-1, 1] from positive and negative match counts, or 0 if there are no matches."""
    return F.coalesce(
        F.try_divide(n_positive - n_negative, n_positive + n_negative), F.lit(0.0)
    )


def is_scorable(labels: Column | str) -> Column:
    """Check that a label array has no null elements and can therefore be scored."""
    return F.forall(labels, lambda label: label.isNotNull())


def count_label_matches(
    labels: Column | str, lexicon: Lexicon = DEFAULT_LEXICON
) -> Column:
    """Count the labels matching the lexicon, as a struct of ``n_positive`` and ``n_negative``.

    A label counts at most once per polarity and may count toward both. An array that is null or
    contains a null label is treated as invalid and has no matches.
    """

    def count_matches(lower_labels: Column, terms: Sequence[str]) -> Column:
        return F.size(
            F.filter(lower_labels, lambda label: lexicon.matches(label, terms))
        )

    def count_by_polarity(lower_labels: Column) -> Column:
        return F.struct(
            count_matches(lower_labels, lexicon.positive).alias("n_positive"),
            count_matches(lower_labels, lexicon.negative).alias("n_negative"),
        )

    valid_labels = F.when(
        is_scorable(labels), F.transform(labels, lambda label: F.lower(label))
    ).otherwise(F.array())
    return let(valid_labels, count_by_polarity)


def sentiment_score(labels: Column | str, lexicon: Lexicon = DEFAULT_LEXICON) -> Column:
    """Return the polarity of a label array's lexicon matches. Never null."""
    return let(
        count_label_matches(labels, lexicon),
        lambda counts: polarity(counts["n_positive"], counts["n_negative"]),
    )


def score_group(score: Column) -> Column:
    """Bucket a sentiment score into 'high', 'neutral' or 'low' by its sign."""
    return F.when(score > 0, "high").when(score < 0, "low").otherwise("neutral")


def sentiment_group(labels: Column | str, lexicon: Lexicon = DEFAULT_LEXICON) -> Column:
    """Return the sentiment score bucket for a label array."""
    return let(sentiment_score(labels, lexicon), score_group)
