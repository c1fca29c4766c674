"""Models that use only a thumbnail's analysis, so they can score it before publication."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mediaperf.functions.analysis import (
    brightness,
    primary_color,
    overlay_words,
    saturation,
)
from mediaperf.functions.labels import clean_labels
from mediaperf.models.ridge import fit_ridge, sparse_vector_sql
from mediaperf.models.saved import SavedModel, save_model
from mediaperf.models.scaling import sql_double
from mediaperf.operators.features import thumbnail_feature_columns
from mediaperf.session import cached

# Labels and overlay words are feature-hashed, with enough buckets per token to make collisions rare.
# The cap limits the model to 128 MB; beyond it collisions increase, but no token is dropped.
_WEIGHTS_PER_TOKEN, _MOST_WEIGHTS = 16, 2**24
_TOLERANCE = 1e-6

NUMERIC_INPUTS = (
    "sentiment",
    "has_faces",
    "log_faces",
    "has_text",
    "log_labels",
    "mean_brightness",
    "mean_saturation",
    "main_brightness",
    "main_saturation",
)
INPUTS = ("tokens", *NUMERIC_INPUTS)


class ThumbnailModel(NamedTuple):
    """A ridge regression on a thumbnail's labels, words, sentiment, faces and colors."""

    pipeline: PipelineModel

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        label: Column,
        prior_weight: float,
        weight: Column | None = None,
    ) -> ThumbnailModel:
        """Fit a model that predicts ``label`` from ``analysis``, clipped to the range of the training labels.

        A token with a total sample weight of ``prior_weight`` is shrunk to half its observed effect, so
        regularization weakens as the data grows. A model fitted on empty input predicts 0.
        """
        weight = F.lit(1.0) if weight is None else weight
        input_df = _with_inputs(df).select(
            *INPUTS, label.alias("label"), weight.alias("weight")
        )
        with cached(input_df) as training_df:
            total_weight, low, high = training_df.agg(
                F.sum("weight"), F.min("label"), F.max("label")
            ).first()
            if low == high:
                return cls(
                    PipelineModel([_build_estimate_stage(sql_double(low or 0.0))])
                )
            encoder = _build_feature_encoder(training_df)
            regression = fit_ridge(
                encoder.transform(training_df), prior_weight / total_weight, _TOLERANCE
            )
        clip_stage = _build_estimate_stage(
            f"least(greatest(unbounded, {sql_double(low)}), {sql_double(high)})"
        )
        return cls(
            PipelineModel(
                [encoder, regression.setPredictionCol("unbounded"), clip_stage]
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ThumbnailModel:
        return cls(SavedModel.load(spark, path).pipeline)

    def save(self, example_df: DataFrame, path: str) -> None:
        save_model(
            self.pipeline, _with_inputs(example_df.select("analysis")), INPUTS, path
        )

    def score(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add a finite prediction for each row, even if its ``analysis`` is null or contains unseen labels."""
        return self.pipeline.transform(_with_inputs(df)).select(
            *df.columns, F.col("estimate").alias(output_col)
        )


def _build_feature_encoder(training_df: DataFrame) -> SQLTransformer:
    """Build a stage that assembles ``features`` from the numeric inputs and hashed token indicators."""
    n_tokens = (
        training_df.select(F.explode("tokens").alias("token"))
        .agg(F.approx_count_distinct("token"))
        .first()[0]
    )
    n_buckets = min(_WEIGHTS_PER_TOKEN * n_tokens + 1, _MOST_WEIGHTS)
    n_numeric = len(NUMERIC_INPUTS)
    hash_sql = f"sort_array(array_distinct(transform(tokens, token -> {n_numeric} + pmod(hash(token), {n_buckets}))))"
    features_sql = sparse_vector_sql(
        n_numeric + n_buckets,
        f"concat(sequence(0, {n_numeric - 1}), _hashed)",
        f"concat(array({', '.join(NUMERIC_INPUTS)}), array_repeat(1D, size(_hashed)))",
    )
    return SQLTransformer(
        statement=f"SELECT *, {hash_sql} AS _hashed, {features_sql} AS features FROM __THIS__"
    )


def _build_estimate_stage(expression: str) -> SQLTransformer:
    return SQLTransformer(statement=f"SELECT *, {expression} AS estimate FROM __THIS__")


def _with_inputs(df: DataFrame) -> DataFrame:
    """Add the model's input columns. They are non-null and on similar scales, so no fitted scaler is needed."""

    def impute_fraction(value: Column) -> Column:
        return F.when(value.between(0, 1), value).otherwise(0.5)

    features = F.col("_traits")
    color = F.col("_color")
    word_tokens = F.transform(
        overlay_words(F.col("analysis.text")),
        lambda word: F.concat(F.lit("Word "), word),
    )
    features_df = df.withColumns(
        {
            "_traits": F.struct(
                *(
                    value.alias(name)
                    for name, value in thumbnail_feature_columns().items()
                )
            ),
            "_color": primary_color("analysis.dominant_colors"),
        }
    )
    return features_df.withColumns(
        {
            "tokens": F.concat(
                F.coalesce(clean_labels("analysis.labels"), F.array()), word_tokens
            ),
            "sentiment": features["sentiment_score"],
            "has_faces": (features["num_faces"] > 0).cast("double"),
            "log_faces": F.log1p(F.greatest(features["num_faces"], F.lit(0))),
            "has_text": (features["text_length"] > 0).cast("double"),
            "log_labels": F.log1p(features["n_labels"]),
            "mean_brightness": impute_fraction(features["brightness"]),
            "mean_saturation": impute_fraction(features["saturation"]),
            "main_brightness": impute_fraction(brightness(color)),
            "main_saturation": impute_fraction(
                F.when(color.isNotNull(), saturation(color))
            ),
        }
    ).drop("_traits", "_color")
