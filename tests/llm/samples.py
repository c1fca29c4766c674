"""Small synthetic corpora for the tests."""

import random
import re

from pyspark.sql import functions as F

from mediaperf.session import create_local_dataframe

CONFLICTING_COLUMN_NAMES = "row rank text_hash block spans kept site stratum fingerprint length score ids a.b".split()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed, n_words, n_kinds=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(n_kinds)}" for _ in range(n_words))


def documents(spark, rows, schema="doc_id long, text string"):
    """Create a multi-partition DataFrame with extra columns whose names collide with operator-generated columns."""
    return (
        create_local_dataframe(spark, rows, schema)
        .repartition(3)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra")))
    )


def make_overlapping_corpus():
    """Build a corpus with exact and near duplicates.

    Also includes a passage shared by about a third of the texts, periodic texts, unusual whitespace
    and a very long text.
    """
    rng = random.Random(7)
    passage = prose("passage", 60)
    original = prose("original", 300)
    texts = [
        None,
        "",
        " \t\n",
        "short",
        original,
        original,
        "la " * 21,
        "la la di " * 40,
        "\0" * 120,
        "\0" * 60 + "x",
    ]
    texts += [
        original.replace(" ", " \t\r\n"),
        "é語😀 " * 30,
        "è語😀 " * 30,
        "a\u00a0b\x1cc " * 25,
    ]
    texts += [
        f"{prose('long', 40_000)} {passage} {prose('long', 35_000)}",
        prose("long", 36_000),
    ]
    for i in range(90):
        edited_words = [
            word if rng.random() > 0.02 else "edit" for word in split_words(original)
        ]
        text_with_passage = f"{prose(i, rng.randrange(30), 3)} {passage} {prose(-i, rng.randrange(30), 3)}"
        texts.append(
            [" ".join(edited_words), text_with_passage, prose(i, 80, 2)][i % 3]
        )
    return list(zip(rng.sample(range(-50, 10_000), len(texts)), texts))
