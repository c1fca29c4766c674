"""Random draws, splits and folds as hashes of a key.

Unlike ``rand`` and ``randomSplit``, a hash does not depend on partitioning or row order, so a row
keeps its draw when a task is retried or the table is rewritten.
"""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

# The evaluation protocol: an 80/20 split from seed 42, and three folds within the training rows.
SEED = 42
TRAIN_PERCENT = 80
N_FOLDS = 3

# Poisson(1) exceeds this count about once in a hundred million draws.
_POISSON_RANGE = 10


def uniform(*keys: Column | str, seed: int = SEED) -> Column:
    """A number in [0, 1) that the keys and the seed determine."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / float(2**53)


def uniform_to_poisson(draw: Column) -> Column:
    """Turn a uniform draw into a Poisson count with mean 1."""
    cumulative = list(
        accumulate(1 / (math.e * math.factorial(k)) for k in range(_POISSON_RANGE))
    )
    count = F.when(draw < cumulative[0], 0)
    for k in range(1, _POISSON_RANGE):
        count = count.when(draw < cumulative[k], k)
    return count.otherwise(_POISSON_RANGE)


def random_fold(key: Column | str, seed: int = SEED) -> Column:
    """A random fold for a training row, and null for a test row."""
    is_training = uniform(key, seed=seed) * 100 < TRAIN_PERCENT
    return F.when(
        is_training,
        F.floor(uniform(key, F.lit("fold"), seed=seed) * N_FOLDS).cast("int"),
    )


def video_key() -> Column:
    """What all loads of a video share: its id, or the document's own if it has none."""
    return F.coalesce("id", "_id")


def portable_hash(key: Column | str) -> Column:
    """The first 32 bits of the key's MD5, which other tools can reproduce."""
    return F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("bigint")


def grouped_fold(key: Column | str) -> Column:
    """The fold that all training rows with this key share, and null for test rows."""
    hashed = portable_hash(key)
    return F.when(hashed % 100 < TRAIN_PERCENT, (hashed % N_FOLDS).cast("int"))


def split_name(fold: Column) -> Column:
    """'train' for rows with a fold, 'test' for the others."""
    return F.when(fold.isNull(), "test").otherwise("train")
