"""Label co-occurrence and frequent itemsets. Input rows have a unique ``_id`` and an array of distinct ``labels``."""

from __future__ import annotations

from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mediaperf.operators.joins import lookup_join, prepare_join_table
from mediaperf.session import materialize


def count_labels(df: DataFrame) -> DataFrame:
    """Count the rows containing each ``label``, as ``n_docs``."""
    return _explode_labels(df).groupBy("label").agg(F.count("*").alias("n_docs"))


def sort_labels_by_frequency(df: DataFrame, counts: DataFrame) -> DataFrame:
    """Replace ``labels`` with ascending (``n_docs``, ``label``) structs, dropping labels missing from ``counts``."""
    return (
        lookup_join(_explode_labels(df), prepare_join_table(counts).rows, "label")
        .groupBy(*df.drop("labels").columns)
        .agg(F.sort_array(F.collect_list(F.struct("n_docs", "label"))).alias("labels"))
    )


def find_cooccurring_labels(
    df: DataFrame, counts: DataFrame, min_support: int, min_jaccard: Fraction
) -> DataFrame:
    """Return label pairs found in at least ``min_support`` rows with a Jaccard similarity of at least ``min_jaccard``.

    The Jaccard similarity of two labels cannot exceed the ratio of their counts. Within a row, a label
    is therefore paired with a more frequent one only if that ratio meets the threshold, which prunes
    nearly all candidate pairs involving very frequent labels.
    """

    def meets_threshold(intersection_size: Column, union_size: Column) -> Column:
        return (
            intersection_size * min_jaccard.denominator
            >= union_size * min_jaccard.numerator
        )

    rare = F.col("rare")
    common = F.col("common")
    support = F.col("count")
    candidates = F.filter(
        _slice_after("labels", "position"),
        lambda x: meets_threshold(rare["n_docs"], x["n_docs"]),
    )
    return (
        sort_labels_by_frequency(df, counts.filter(F.col("n_docs") >= min_support))
        .select("labels", F.posexplode("labels").alias("position", "rare"))
        .select("rare", F.explode(candidates).alias("common"))
        .groupBy(
            rare["label"].alias("a"),
            common["label"].alias("b"),
            (rare["n_docs"] + common["n_docs"]).alias("sum"),
        )
        .count()
        .filter(
            (support >= min_support) & meets_threshold(support, F.col("sum") - support)
        )
        .select("a", "b")
    )


def find_frequent_itemsets(
    df: DataFrame, value_col: str, min_support: int
) -> DataFrame:
    """Return sets of two or more ``labels`` in at least ``min_support`` rows, with ``n_docs`` and the ``total`` value.

    Uses Apriori (Agrawal and Srikant, 1994): only frequent itemsets are extended, one label at a time.
    Each itemset size takes one pass over the distinct arrays of frequent labels and shuffles only partial
    aggregates. Unlike FP-growth, no task has to hold all the transactions for one label.
    """
    candidates = _extend_itemsets(
        materialize(
            sort_labels_by_frequency(
                df, count_labels(df).filter(F.col("n_docs") >= min_support)
            )
            .groupBy(F.col("labels.label").alias("rest"))
            .agg(F.count("*").alias("n_docs"), F.sum(value_col).alias("total"))
            .withColumn("labels", F.array().cast("array<string>"))
        )
    )
    levels = []
    while True:
        candidates = _extend_itemsets(candidates)
        counts = candidates.groupBy("labels").agg(
            F.sum("n_docs").alias("n_docs"), F.sum("total").alias("total")
        )
        frequent_itemsets = prepare_join_table(
            counts.filter(F.col("n_docs") >= min_support)
        )
        levels.append(frequent_itemsets.stored)
        # A frequent itemset of size k + 1 requires k + 1 frequent subsets of size k.
        if frequent_itemsets.n_rows < len(levels) + 2:
            return reduce(DataFrame.unionByName, levels)
        candidates = lookup_join(
            candidates, frequent_itemsets.rows.select("labels"), "labels", "left_semi"
        )


def _explode_labels(df: DataFrame) -> DataFrame:
    # A plain explode would make Spark evaluate the array twice more to filter out empty arrays.
    return (
        df.withColumn("label", F.explode_outer("labels"))
        .drop("labels")
        .filter(F.col("label").isNotNull())
    )


def _slice_after(array_col: str, position_col: str) -> Column:
    return F.slice(array_col, F.col(position_col) + 2, F.size(array_col))


def _extend_itemsets(itemsets: DataFrame) -> DataFrame:
    """Emit one row per label in ``rest``, appending it to ``labels`` and keeping only the later labels in ``rest``."""
    return itemsets.select("*", F.posexplode("rest").alias("position", "label")).select(
        F.array_append("labels", F.col("label")).alias("labels"),
        _slice_after("rest", "position").alias("rest"),
        "n_docs",
        "total",
    )
