"""Error analysis of the stored hold-out predictions from past runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mediaperf.functions.metrics import mae, regression_metrics, rmse, varies
from mediaperf.functions.numbers import is_finite, placeholder_to_null
from mediaperf.functions.sampling import SEED, uniform_to_poisson, uniform
from mediaperf.operators.joins import lookup_join
from mediaperf.operators.ordering import top_k_per_group, with_decile
from mediaperf.schemas import RUN_KEY

_RESAMPLES_PER_BLOCK = 8


def evaluate_runs(predictions: DataFrame) -> DataFrame:
    """Compute each run's RMSE, MAE and R2 over rows with a finite label and prediction."""
    label = F.when(_is_valid_prediction(), F.col("view_count"))
    return (
        predictions.distinct()
        .groupBy(*RUN_KEY)
        .agg(
            F.count(label).alias("n_used"),
            F.count_if(label.isNull()).alias("n_skipped"),
            *regression_metrics(label, F.col("prediction")),
        )
    )


def get_worst_predictions(
    predictions: DataFrame, metadata: DataFrame, k: int = 5
) -> DataFrame:
    """Return the ``k`` documents with the largest absolute error in each run, with their titles."""
    errors = _get_valid_predictions(predictions).withColumn(
        "abs_error", F.abs(_prediction_error())
    )
    largest_errors = top_k_per_group(
        errors, RUN_KEY, [F.desc("abs_error"), "_id"], k, "error_rank"
    )
    return lookup_join(
        largest_errors, _select_document_field(metadata, "title"), "_id", "left"
    ).select(
        *RUN_KEY, "error_rank", "_id", "title", "view_count", "prediction", "abs_error"
    )


def compute_error_by_category(predictions: DataFrame, metadata: DataFrame) -> DataFrame:
    """Compute bias and error metrics per model and video category, pooled across runs."""
    error = _prediction_error()
    return (
        lookup_join(
            _get_valid_predictions(predictions),
            _select_document_field(metadata, "category_id"),
            "_id",
            "left",
        )
        .groupBy("model", "category_id")
        .agg(
            F.count("*").alias("n_predictions"),
            F.avg(error).alias("bias"),
            mae(error).alias("mae"),
            rmse(error).alias("rmse"),
            F.avg((error > 0).cast("double")).alias("over_share"),
        )
    )


def run_paired_t_tests(predictions: DataFrame) -> DataFrame:
    """Run a paired t-test on absolute errors for each pair of runs in a batch, using the documents both scored.

    The self-join key is batch and document, so fan-out is limited to the few runs that scored each document.
    """
    errors = _get_valid_predictions(predictions).select(
        "batch_id", "_id", "run_id", F.abs(_prediction_error())
    )
    errors_a = errors.toDF("batch_id", "_id", "run_a", "error_a")
    errors_b = errors.toDF("batch_id", "_id", "run_b", "error_b")
    error_diff = F.col("error_a") - F.col("error_b")
    t_value = F.try_divide(
        F.avg(error_diff) * F.sqrt(F.count("*")), F.stddev_samp(error_diff)
    )
    return (
        errors_a.join(errors_b, ["batch_id", "_id"])
        .filter(F.col("run_a") < F.col("run_b"))
        .groupBy("batch_id", "run_a", "run_b")
        .agg(
            F.count("*").alias("n_docs"),
            F.count_if(error_diff < 0).alias("wins_a"),
            F.count_if(error_diff > 0).alias("wins_b"),
            F.avg(error_diff).alias("mean_diff"),
            F.when(varies(error_diff), t_value).alias("t_value"),
        )
    )


def compute_calibration(predictions: DataFrame) -> DataFrame:
    """Compare predicted and actual views per run and prediction decile; tied predictions share a decile."""
    prediction_totals = (
        _get_valid_predictions(predictions)
        .groupBy(*RUN_KEY, "prediction")
        .agg(F.count("*").alias("n"), F.sum("view_count").alias("views"))
    )
    return (
        with_decile(prediction_totals, RUN_KEY, "prediction", "n")
        .groupBy(*RUN_KEY, "decile")
        .agg(
            F.sum("n").alias("n_docs"),
            F.min("prediction").alias("min_prediction"),
            F.max("prediction").alias("max_prediction"),
            (F.sum(F.col("prediction") * F.col("n")) / F.sum("n")).alias(
                "mean_prediction"
            ),
            (F.sum("views") / F.sum("n")).alias("mean_views"),
        )
    )


def bootstrap_mae(
    predictions: DataFrame, n_resamples: int = 200, seed: int = SEED
) -> DataFrame:
    """Compute each run's MAE, standard error and 95% confidence interval from at least ``n_resamples`` resamples.

    Uses the Poisson bootstrap: each row gets a hash-based Poisson weight per resample. Resamples
    are aggregated map-side, so only partial aggregates are shuffled. Generating them in blocks
    lets several resamples share one lookup of the grouping key.
    """
    error = F.col("error")
    offsets = range(_RESAMPLES_PER_BLOCK)
    weights = [F.col(f"weight_{offset}") for offset in offsets]

    def resampled_mae(weight: Column) -> Column:
        weighted_mean = F.sum(weight * error) / F.sum(weight)
        return F.when(
            F.sum(weight) > 0,
            F.least(F.greatest(weighted_mean, F.min(error)), F.max(error)),
        )

    return (
        _get_valid_predictions(predictions)
        .select(
            *RUN_KEY,
            F.abs(_prediction_error()).alias("error"),
            F.xxhash64("run_id", "_id").alias("row_seed"),
        )
        .withColumn(
            "block", F.explode(F.lit(list(range(0, n_resamples, _RESAMPLES_PER_BLOCK))))
        )
        .withColumns(
            {
                f"draw_{offset}": uniform(
                    "row_seed", F.col("block") + offset, seed=seed
                )
                for offset in offsets
            }
        )
        .withColumns(
            {
                f"weight_{offset}": uniform_to_poisson(F.col(f"draw_{offset}"))
                for offset in offsets
            }
        )
        .groupBy(*RUN_KEY, "block")
        .agg(
            F.count("*").alias("n_docs"),
            F.avg(error).alias("mae"),
            F.array(*map(resampled_mae, weights)).alias("resampled"),
        )
        .withColumn("resampled", F.explode("resampled"))
        .groupBy(*RUN_KEY)
        .agg(
            F.max("n_docs").alias("n_docs"),
            F.max("mae").alias("mae"),
            F.stddev_samp("resampled").alias("std_error"),
            F.percentile("resampled", 0.025).alias("mae_low"),
            F.percentile("resampled", 0.975).alias("mae_high"),
        )
    )


def _is_valid_prediction() -> Column:
    return is_finite(F.col("view_count")) & is_finite(F.col("prediction"))


def _get_valid_predictions(predictions: DataFrame) -> DataFrame:
    return predictions.filter(_is_valid_prediction()).distinct()


def _prediction_error() -> Column:
    return F.col("prediction") - F.col("view_count")


def _select_document_field(metadata: DataFrame, name: str) -> DataFrame:
    return metadata.select(
        "_id", placeholder_to_null(F.col(name)).alias(name)
    ).distinct()
