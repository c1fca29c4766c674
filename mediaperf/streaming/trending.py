"""Top videos by view count over a 24-hour sliding window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mediaperf.functions.times import MICROS_PER_HOUR
from mediaperf.operators.ordering import top_k_per_group
from mediaperf.session import materialize, run_concurrently
from mediaperf.sources.stored import RollupTable
from mediaperf.streaming.engagement import EventRollup
from mediaperf.streaming.history import HistoryStore

SLIDE_MICROS = 6 * MICROS_PER_HOUR
SLIDES_PER_WINDOW = 4

_RANKING_SCHEMA = "window_start timestamp, view_rank int, video_id string, n_views bigint, view_share double"


class TrendingVideos(EventRollup):
    """Maintains the exact top-k videos by views per 24-hour sliding window, however late events arrive.

    Each batch stores its view counts per six-hour slot and video, and re-aggregates only the affected
    videos and windows. Counts never decrease, so the new top k come from the previous top k and those
    videos. Each window's total is stored as a sentinel row with a null ``video_id``, always at rank 0.
    """

    def __init__(self, spark: SparkSession, output: str, k: int = 10):
        super().__init__(spark, output)
        self.k = k
        self.counts = HistoryStore(
            spark,
            f"{output}/counts",
            "video_id string, n bigint, batch_id bigint",
            SLIDE_MICROS,
        )
        self.ranking = RollupTable(
            spark, f"{output}/ranking", _RANKING_SCHEMA, self._ranked
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        views = stream.filter(F.col("event_type") == "view")
        return views.select(
            "event_id", "event_time", "received_at", "video_id"
        ).dropna()

    def add_events(self, events: DataFrame, batch_id: int) -> None:
        batch_counts = materialize(
            events.withColumn("video_id", F.explode(F.array("video_id", F.lit(None))))
            .groupBy(self.counts.slot_of("event_time"), "video_id")
            .agg(
                F.count("*").alias("n"),
                F.lit(batch_id).cast("bigint").alias("batch_id"),
            )
        )
        stored_counts = self.counts.related_to(
            batch_counts, "video_id", reach=SLIDES_PER_WINDOW - 1
        )
        window_starts = F.array(
            *(
                F.timestamp_micros(F.col("slot") - i * SLIDE_MICROS)
                for i in range(SLIDES_PER_WINDOW)
            )
        )
        # Boundary windows unaffected by this batch are undercounted here, but the merge keeps their higher stored counts.
        window_counts = (
            batch_counts.unionByName(stored_counts)
            .distinct()
            .withColumn("window_start", F.explode(window_starts))
            .groupBy("window_start", "video_id")
            .agg(F.sum("n").alias("n_views"))
        )
        run_concurrently(
            self.spark,
            lambda: self.ranking.merge_batch(self._ranked(window_counts), batch_id),
            lambda: self.counts.append(batch_counts),
        )

    def result(self) -> DataFrame:
        return self.ranking.read().filter(F.col("view_rank") > 0)

    def _ranked(self, counts: DataFrame) -> DataFrame:
        latest_counts = counts.groupBy("window_start", "video_id").agg(
            F.max("n_views").alias("n_views")
        )
        sort_order = [F.desc("n_views"), F.asc_nulls_first("video_id")]
        window_total = F.max("n_views").over(Window.partitionBy("window_start"))
        return top_k_per_group(
            latest_counts, ["window_start"], sort_order, self.k + 1, "place"
        ).select(
            "window_start",
            (F.col("place") - 1).alias("view_rank"),
            "video_id",
            "n_views",
            (F.col("n_views") / window_total).alias("view_share"),
        )
