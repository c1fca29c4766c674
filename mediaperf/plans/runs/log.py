"""Reports on the run log, where a run's later entries supersede earlier ones of the same kind and name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mediaperf.functions.metrics import METRICS
from mediaperf.functions.numbers import finite_decimal
from mediaperf.operators.joins import lookup_join
from mediaperf.operators.ordering import with_cumulative_counts, with_rank
from mediaperf.schemas import RUN_KEY
from mediaperf.sources.stored import StoredTable

# Floating-point sums are order-dependent, so a recomputed metric may differ in its last digits.
_METRIC_TOLERANCE = 1e-9


def get_latest_entries(run_log: DataFrame) -> DataFrame:
    """Return the latest value and first entry ID of each parameter and metric per run."""
    return run_log.groupBy(*RUN_KEY, "kind", "entry_name").agg(
        F.max_by("entry_value", "entry_id").alias("entry_value"),
        F.min("entry_id").alias("first_entry_id"),
    )


def build_leaderboard(run_log: DataFrame) -> DataFrame:
    """Rank the runs in each batch by R2, breaking ties by earliest log entry."""
    runs = (
        get_latest_entries(run_log)
        .groupBy(*RUN_KEY)
        .agg(
            *(F.max(_metric_value(name)).alias(name) for name in METRICS),
            F.count_if(F.col("kind") == "param").alias("n_params"),
            F.min("first_entry_id").alias("first_entry_id"),
        )
    )
    return (
        with_rank(
            runs, ["batch_id"], [F.desc_nulls_last("r2"), "first_entry_id"], "r2_rank"
        )
        .withColumn("r2_rank", F.when(F.col("r2").isNotNull(), F.col("r2_rank")))
        .withColumn("is_best", F.col("r2_rank").eqNullSafe(1))
        .drop("first_entry_id")
    )


def summarize_hyperparameters(run_log: DataFrame) -> DataFrame:
    """Summarize how often each hyperparameter value was selected and the R2 of the runs that used it."""
    params = get_latest_entries(run_log.filter(F.col("kind") == "param"))
    scores = get_latest_entries(run_log.filter(_is_metric("r2"))).select(
        *RUN_KEY, _metric_value("r2").alias("r2")
    )
    value_stats = (
        lookup_join(params, scores, RUN_KEY, "left")
        .groupBy(
            "model",
            F.col("entry_name").alias("param_name"),
            F.col("entry_value").alias("param_value"),
        )
        .agg(
            F.count("*").alias("n_runs"),
            F.count("r2").alias("n_scored"),
            F.avg("r2").alias("mean_r2"),
            F.max("r2").alias("best_r2"),
        )
    )
    totals = params.groupBy("model", F.col("entry_name").alias("param_name")).agg(
        F.count("*").alias("n_with_param")
    )
    return (
        lookup_join(value_stats, totals, ["model", "param_name"])
        .withColumn("run_share", F.col("n_runs") / F.col("n_with_param"))
        .select(
            "model",
            "param_name",
            "param_value",
            "n_runs",
            "run_share",
            "n_scored",
            "mean_r2",
            "best_r2",
        )
    )


def append_metrics(run_log: StoredTable, run_metrics: DataFrame) -> StoredTable:
    """Append new or changed non-null metrics to the run log, continuing its entry ID sequence."""
    entries = run_log.read()
    metric_key = [*RUN_KEY, "entry_name"]
    logged_metrics = get_latest_entries(
        entries.filter(F.col("kind") == "metric")
    ).select(*metric_key, F.col("entry_value").try_cast("double").alias("logged"))
    value, logged = F.col("value"), F.col("logged")
    is_unchanged = (value == logged) | (
        F.abs(value - logged)
        <= _METRIC_TOLERANCE * F.greatest(F.abs(value), F.lit(1.0))
    )
    metrics = run_metrics.unpivot(
        list(RUN_KEY), list(METRICS), "entry_name", "value"
    ).filter(value.isNotNull())
    new_metrics = metrics.join(logged_metrics, metric_key, "left").filter(
        ~is_unchanged.eqNullSafe(True)
    )
    last_id = F.zeroifnull(entries.agg(F.max("entry_id")).scalar())
    return run_log.append(
        with_cumulative_counts(
            new_metrics.withColumn("kind", F.lit("metric")), ["kind"], metric_key
        ).select(
            (last_id + F.col("n_before") + 1).alias("entry_id"),
            *RUN_KEY,
            "kind",
            "entry_name",
            value.cast("string").alias("entry_value"),
            F.current_timestamp().alias("logged_at"),
        )
    )


def _is_metric(name: str) -> Column:
    return (F.col("kind") == "metric") & (F.col("entry_name") == name)


def _metric_value(name: str) -> Column:
    return F.when(_is_metric(name), finite_decimal(F.col("entry_value")))
