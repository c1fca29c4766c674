"""Sparse ridge regression on sets of tokens, such as labels, using MLlib's L-BFGS solver.

Minimizes half the mean squared error plus ``penalty / 2`` times the sum of squared weights, with an unpenalized
intercept and no standardization. Each iteration is one pass over the data, regardless of vocabulary size.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mediaperf.operators.joins import lookup_join
from mediaperf.operators.ordering import with_rank
from mediaperf.session import materialize

_MAX_ITERATIONS = 1_000

# Feature magnitude in the synthetic penalty rows. It makes their sample weights too small to affect the intercept.
_PENALTY_SCALE = 1e6


class TokenWeights(NamedTuple):
    """The fitted intercept and a DataFrame of ``token``, ``n_rows`` and ``weight``."""

    intercept: float | None
    weights: DataFrame


def sparse_vector_sql(size: int, indices: str, values: str) -> str:
    """Return SQL that builds an MLlib sparse vector in the JVM from arrays of ascending indices and their values."""
    struct_sql = f"named_struct('type', 0, 'size', {size}, 'indices', {indices}, 'values', {values})"
    return f"from_json(to_json(named_struct('v', {struct_sql})), '{StructType().add('v', VectorUDT()).json()}').v"


def fit_ridge(df: DataFrame, penalty: float, tolerance: float) -> LinearRegressionModel:
    """Fit a ridge regression of ``label`` on ``features``, weighted by ``weight``. The label must not be constant."""
    if penalty:
        # MLlib divides the penalty by the label's standard deviation, so multiply by it first to compensate.
        mean, mean_square = df.selectExpr(
            *(f"sum(weight * pow(label, {k})) / sum(weight)" for k in (1, 2))
        ).first()
        penalty *= math.sqrt(max(mean_square - mean**2, 0.0))
    # Every task sends a full gradient on each iteration, so coalesce to at most one partition per core.
    df = df.coalesce(df.sparkSession.sparkContext.defaultParallelism)
    return LinearRegression(
        regParam=penalty,
        standardization=False,
        solver="l-bfgs",
        weightCol="weight",
        tol=tolerance,
        maxIter=_MAX_ITERATIONS,
        aggregationDepth=3,
    ).fit(df)


def fit_token_weights(df: DataFrame, penalty: float, min_rows: int) -> TokenWeights:
    """Fit a weight for each token in at least ``min_rows`` rows. Each row has distinct ``tokens`` and a ``label``.

    The penalty is applied as two synthetic rows per token. MLlib scales features by their standard deviation,
    which then includes the penalty, so it converges quickly even for rare tokens. It runs until rounding error
    stops the line search, which MLlib logs as a failure; the weights are then accurate to about seven decimals.
    The vocabulary is indexed and joined as a DataFrame, so only the coefficient vector is collected to the driver.
    """
    spark = df.sparkSession
    n_rows, mean, has_variance = df.agg(
        F.count("*"), F.avg("label"), F.min("label") < F.max("label")
    ).first()
    vocab = (
        df.select(F.explode("tokens").alias("token"))
        .groupBy("token")
        .agg(F.count("*").alias("n_rows"))
    )
    vocab = materialize(vocab.filter(F.col("n_rows") >= min_rows))
    n_tokens = vocab.count()
    if not (n_tokens and has_variance):
        return TokenWeights(mean, vocab.withColumn("weight", F.lit(0.0)))

    vocab = materialize(
        with_rank(vocab, [], ["token"], "index").withColumn("index", F.col("index") - 1)
    )
    penalty_df = spark.range(
        2 * n_tokens, numPartitions=1 + n_tokens // 1_000_000
    ).selectExpr(
        sparse_vector_sql(
            n_tokens, "array(id div 2)", f"array((id % 2 * 2 - 1) * {_PENALTY_SCALE}D)"
        ),
        f"{mean!r}D",
        f"{penalty * n_rows / (2 * _PENALTY_SCALE**2)!r}D",
    )
    training_df = materialize(_encode_tokens(df, vocab, n_tokens)).withColumn(
        "weight", F.lit(1.0)
    )
    model = fit_ridge(training_df.union(penalty_df), penalty=0.0, tolerance=0.0)
    weights = spark.createDataFrame(
        pa.table({"index": np.arange(n_tokens), "weight": model.coefficients.toArray()})
    )
    return TokenWeights(
        model.intercept, vocab.join(weights.hint("merge"), "index").drop("index")
    )


def _encode_tokens(df: DataFrame, vocab: DataFrame, n_tokens: int) -> DataFrame:
    """Return each row's multi-hot ``features`` vector and ``label``, ignoring out-of-vocabulary tokens."""
    # The generated IDs depend on row order, so materialize them before use.
    indexed_df = materialize(
        df.select("tokens", "label", F.monotonically_increasing_id().alias("row"))
    )
    exploded_df = indexed_df.select(
        "row", "label", F.explode_outer("tokens").alias("token")
    )
    return (
        lookup_join(
            exploded_df, vocab.select("token", "index").hint("merge"), "token", "left"
        )
        .groupBy("row", "label")
        .agg(F.sort_array(F.collect_list("index")).alias("indices"))
        .selectExpr(
            f"{sparse_vector_sql(n_tokens, 'indices', 'array_repeat(1D, size(indices))')} AS features",
            "label",
        )
    )
