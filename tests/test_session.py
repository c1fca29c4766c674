"""Tests for shared checkpoint storage and repartitioning of small scans."""

from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from mediaperf.session import materialize, run_concurrently, get_checkpoint_dir, spread


def make_mock_cluster_session(checkpoint_dir):
    """Return a mock SparkSession with a fake cluster master URL."""
    context = Mock(master="spark://cluster.example:7077", getCheckpointDir=lambda: None)
    return Mock(sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir})


def test_cluster_uses_configured_checkpoint_dir():
    assert (
        get_checkpoint_dir(make_mock_cluster_session("hdfs://shared.example/work/"))
        == "hdfs://shared.example/work"
    )


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_mock_cluster_session(None))


def test_materialized_dataframe_is_not_recomputed(spark):
    df = materialize(
        spark.range(3).select(F.reflect(F.lit("java.util.UUID"), F.lit("randomUUID")))
    )
    assert df.collect() == df.collect()


def test_run_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)


@pytest.mark.parametrize(
    "n_rows, n_files, is_shuffled",
    [(10, 1, False), (50_000, 1, True), (50_000, 256, False)],
)
def test_repartitions_only_sizable_scans_with_few_files(
    spark, output, n_rows, n_files, is_shuffled
):
    spark.range(0, n_rows, 1, n_files).withColumn(
        "text", F.sha2(F.col("id").cast("string"), 256)
    ).write.parquet(output)
    df = spark.read.parquet(output)
    assert (spread(df, "id") is not df) == is_shuffled
