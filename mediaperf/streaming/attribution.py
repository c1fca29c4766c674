"""Last-touch attribution of clicks to impressions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mediaperf.functions.times import (
    MICROS_PER_SECOND,
    micros_between,
    truncated_micros,
)
from mediaperf.session import cached, run_concurrently
from mediaperf.sources.stored import MergedTable
from mediaperf.streaming.history import HistoryStore
from mediaperf.streaming.job import StreamJob

WINDOW_MICROS = 600 * MICROS_PER_SECOND

_ATTRIBUTION_KEY = ("viewer_id", "video_id")
_HISTORY_SCHEMA = """
    event_id bigint, event_type string, viewer_id bigint, video_id string, variant_id bigint, event_time timestamp"""
_ATTRIBUTION_SCHEMA = """
    click_id bigint, video_id string, viewer_id bigint, click_time timestamp,
    impression struct<event_time: timestamp, event_id: bigint, variant_id: bigint>"""


def attribute_clicks(events: DataFrame) -> DataFrame:
    """Match each click to the viewer's latest impression of the same video, at most ten minutes earlier.

    This is a sort-based as-of join, which avoids fan-out between clicks and impressions. Events are
    partitioned into ten-minute slots and each impression is replicated to the next slot, which spreads
    even a heavily skewed (viewer, video) key across many tasks.
    """
    is_click = F.col("event_type") == "click"
    slot = truncated_micros("event_time", WINDOW_MICROS)
    slots = F.when(is_click, F.array(slot)).otherwise(
        F.array(slot, slot + WINDOW_MICROS)
    )
    as_of_window = (
        Window.partitionBy(*_ATTRIBUTION_KEY, "slot")
        .orderBy("event_time", is_click, "event_id")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    impression = F.when(~is_click, F.struct("event_time", "event_id", "variant_id"))
    is_within_lookback = (
        micros_between("latest.event_time", "event_time") <= WINDOW_MICROS
    )
    return (
        events.withColumn("slot", F.explode(slots))
        .withColumn("latest", F.last(impression, ignorenulls=True).over(as_of_window))
        .filter(is_click)
        .select(
            F.col("event_id").alias("click_id"),
            "video_id",
            "viewer_id",
            F.col("event_time").alias("click_time"),
            F.when(is_within_lookback, F.col("latest")).alias("impression"),
        )
    )


class ClickAttribution(StreamJob):
    """Maintains click attributions, updating them when a more recent impression arrives late.

    Each batch looks up history only for its own viewers and videos, in the same or adjacent time slots.
    An attribution can only move to a later impression, so the merge keeps the maximum and is idempotent.
    """

    source = "engagement_events"

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.history = HistoryStore(
            spark, f"{output}/history", _HISTORY_SCHEMA, WINDOW_MICROS
        )
        self.credits = MergedTable(
            spark, f"{output}/credits", _ATTRIBUTION_SCHEMA, _get_latest_attribution
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        relevant_events = stream.filter(F.col("event_type").isin("impression", "click"))
        return relevant_events.dropna(subset=[*_ATTRIBUTION_KEY, "event_time"]).drop(
            "received_at", "watch_seconds"
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        with cached(
            batch.distinct().select("*", self.history.slot_of("event_time"))
        ) as new_events:
            related_events = self.history.related_to(
                new_events, *_ATTRIBUTION_KEY, reach=1
            )
            run_concurrently(
                self.spark,
                lambda: self.credits.merge_batch(
                    attribute_clicks(
                        new_events.unionByName(related_events).drop("slot")
                    ),
                    batch_id,
                ),
                lambda: self.history.append(new_events),
            )

    def result(self) -> DataFrame:
        return self.credits.read().select(
            "click_id",
            "video_id",
            "viewer_id",
            F.col("impression.event_id").alias("impression_id"),
            "impression.variant_id",
            (
                micros_between("impression.event_time", "click_time")
                / MICROS_PER_SECOND
            ).alias("delay_seconds"),
        )


def _get_latest_attribution(credits: DataFrame) -> DataFrame:
    grouped_by_click = credits.groupBy(
        "click_id", "video_id", "viewer_id", "click_time"
    )
    return grouped_by_click.agg(F.max("impression").alias("impression"))
