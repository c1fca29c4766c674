"""Join helpers that handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mediaperf.session import materialize

BROADCAST_THRESHOLD_BYTES = 32 * 2**20


class JoinTable(NamedTuple):
    """A materialized table. Use ``rows`` in joins: it is ``stored`` with the join hint applied."""

    stored: DataFrame
    rows: DataFrame
    n_rows: int


def prepare_join_table(
    table: DataFrame, threshold_bytes: int = BROADCAST_THRESHOLD_BYTES
) -> JoinTable:
    """Materialize a join table, and mark it for broadcast only if its measured size is within the threshold.

    Adaptive query execution (AQE) detects a small join side only after it starts shuffling the large one.
    Measuring first avoids that shuffle; tables above the threshold use a sort-merge join.
    """
    df = materialize(table)
    n_rows, n_bytes = df.agg(
        F.count("*"), F.zeroifnull(F.sum(F.octet_length(F.to_json(F.struct("*")))))
    ).first()
    return JoinTable(
        df, F.broadcast(df) if n_bytes <= threshold_bytes else df.hint("merge"), n_rows
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with few rows per key, using null-safe equality.

    AQE broadcasts the lookup table if its measured size allows, and otherwise splits the skewed
    partitions of ``df``. Splitting requires a dedicated shuffle on both sides of the join, but a plain
    equi-join to an aggregate on the same key reuses the aggregate's shuffle. Null-safe equality
    partitions by expressions derived from the key, which prevents that reuse and allows the split.
    """
    keys = [on] if isinstance(on, str) else on
    key_aliases = {key: f"_table_{key}" for key in keys}
    condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def repartition_for_lookup(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by string or numeric keys to match ``lookup_join``, so other uses in a query reuse the shuffle.

    AQE does not split these partitions, so use this only for data without key skew, such as an aggregate.
    """
    dtypes, partition_exprs = dict(df.dtypes), []
    for key in keys:
        # A null-safe join hashes the key coalesced to its type's default value, plus an is-null flag.
        default = F.lit("" if dtypes[key] == "string" else 0).cast(dtypes[key])
        partition_exprs += [F.coalesce(key, default), F.isnull(key)]
    return df.repartition(*partition_exprs)
