"""Training run reports built from a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from mediaperf.plans.runs import log, predictions
from mediaperf.session import materialize, new_run_dir
from mediaperf.sources.tables import read_table, read_tables


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the logged runs in each batch and flag the best one.

    Runs are ranked by their latest R2. Runs without a valid R2 are listed but never ranked or flagged as best.
    """
    return log.build_leaderboard(read_table(spark, data_dir, "run_log"))


def hyperparameter_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each hyperparameter value was selected and how well it scored.

    Use this to decide where to prune or extend the search grid. Returns one row per model, parameter
    and value.
    """
    return log.summarize_hyperparameters(read_table(spark, data_dir, "run_log"))


def worst_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five hold-out documents with the largest absolute error in each run.

    Inspecting these is the quickest way to find a model's failure modes.
    """
    return predictions.get_worst_predictions(
        *read_tables(spark, data_dir, "run_predictions", "flat_metadata")
    )


def error_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the categories in which each model overpredicts or underpredicts.

    Returns one row per model and category, pooled across runs. A positive ``bias`` indicates overprediction.
    """
    return predictions.compute_error_by_category(
        *read_tables(spark, data_dir, "run_predictions", "flat_metadata")
    )


def paired_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether one run significantly outperforms another in the same batch.

    Runs may have scored different documents, so their overall errors can be misleading. Each row compares two
    runs on the documents they share; a ``t_value`` below about -2 favors ``run_a``.
    """
    return predictions.run_paired_t_tests(
        read_table(spark, data_dir, "run_predictions")
    )


def prediction_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and actual views by prediction decile.

    In a well-calibrated run the two means agree in every decile. Tied predictions share a decile, so some
    deciles may be missing.
    """
    return predictions.compute_calibration(
        read_table(spark, data_dir, "run_predictions")
    )


def bootstrap_mae_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a bootstrap confidence interval for each run's mean absolute error.

    A few viral videos account for most of the error, so the point estimate is noisy. The 95% interval is
    based on 200 resamples.
    """
    return predictions.bootstrap_mae(read_table(spark, data_dir, "run_predictions"))
