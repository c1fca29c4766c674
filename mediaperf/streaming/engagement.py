"""Streaming engagement rollups that aggregate each batch's new events and merge them into a stored table."""

from __future__ import annotations

from abc import abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mediaperf.functions.labels import sentiment_group
from mediaperf.functions.numbers import finite_non_negative
from mediaperf.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    micros_between,
    utc_date,
    utc_hour,
)
from mediaperf.operators.events import (
    THUMBNAIL_KEY,
    count_of,
    thumbnail_key_columns,
    thumbnails,
)
from mediaperf.operators.features import with_engagement_ratios
from mediaperf.operators.joins import lookup_join, prepare_join_table
from mediaperf.schemas import TABLE_SCHEMAS
from mediaperf.session import cached, run_concurrently
from mediaperf.sources.stored import (
    MergedTable,
    RollupTable,
    StoredTable,
    make_sum_combiner,
)
from mediaperf.streaming.history import HistoryStore
from mediaperf.streaming.job import StreamJob


class EventRollup(StreamJob):
    """Base class for jobs that count each event exactly once, however late or often it is redelivered.

    Redeliveries are exact copies, so deduplication only checks IDs in the same ``received_at`` minute.
    """

    source = "engagement_events"
    unused_columns: ClassVar[tuple[str, ...]] = ()

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.seen = HistoryStore(
            spark,
            f"{output}/seen",
            "event_id bigint, batch_id bigint",
            MICROS_PER_MINUTE,
        )

    @abstractmethod
    def add_events(self, events: DataFrame, batch_id: int) -> None:
        """Update the output tables with events not seen in any earlier batch."""

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        events = batch.drop(*self.unused_columns).select(
            "*", self.seen.slot_of("received_at")
        )
        with cached(self._unseen(events, batch_id)) as new_events:
            self._add_and_remember(new_events, batch_id)

    def _unseen(self, events: DataFrame, batch_id: int) -> DataFrame:
        """Deduplicate by ``event_id``, both within the batch and against earlier batches in the same ``slot``."""
        seen_ids = self.seen.related_to(events, "event_id").filter(
            F.col("batch_id") != batch_id
        )
        # Force a sort-merge join: IDs compress so well that Spark would underestimate their size and broadcast them.
        return events.dropDuplicates(["event_id"]).join(
            seen_ids.hint("merge"), "event_id", "left_anti"
        )

    def _add_and_remember(self, new_events: DataFrame, batch_id: int) -> None:
        run_concurrently(
            self.spark,
            lambda: self.add_events(new_events.drop("slot"), batch_id),
            lambda: self.seen.append(
                new_events.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            ),
        )


class HourlyEngagement(EventRollup):
    """Aggregates event counts, late arrivals and watch time by hour and event type.

    Events with a null ``event_time`` are quarantined in ``untimed_events``.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.rollup = RollupTable(
            spark,
            f"{output}/rollup",
            "hour_start timestamp, event_type string, n_events bigint, n_late bigint, watch_seconds double",
            make_sum_combiner("hour_start", "event_type"),
        )
        self.untimed_events = StoredTable(
            spark, f"{output}/untimed_events", TABLE_SCHEMAS[self.source]
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Cache the projection: each use of a batch rereads all its columns, and deduplication uses it three times.
        with cached(self._narrowed(batch)) as events, cached(
            self._unseen(events, batch_id)
        ) as new_events:
            # Run this write first to populate the cache; concurrent writes would each try to populate it.
            untimed_events = new_events.filter(F.col("hour_start").isNull()).select(
                "untimed_event.*"
            )
            self.untimed_events.append_batch(untimed_events.hint("rebalance"), batch_id)
            self._add_and_remember(new_events, batch_id)

    def add_events(self, events: DataFrame, batch_id: int) -> None:
        increments = events.filter(F.col("hour_start").isNotNull()).select(
            "hour_start",
            "event_type",
            F.lit(1).alias("n_events"),
            "n_late",
            F.zeroifnull(finite_non_negative(F.col("watch_seconds"))).alias(
                "watch_seconds"
            ),
        )
        self.rollup.merge_batch(increments, batch_id)

    def result(self) -> DataFrame:
        return self.rollup.read()

    def _narrowed(self, batch: DataFrame) -> DataFrame:
        """Select the columns the rollup needs, keeping the full row only for events to be quarantined."""
        return batch.select(
            "event_id",
            self.seen.slot_of("received_at"),
            utc_hour("event_time").alias("hour_start"),
            "event_type",
            (micros_between("event_time", "received_at") > MICROS_PER_HOUR)
            .cast("int")
            .alias("n_late"),
            "watch_seconds",
            F.when(F.col("event_time").isNull(), F.struct("*")).alias("untimed_event"),
        )


class VideoEngagement(EventRollup):
    """Tracks views, likes, comments and engagement ratios per video; each batch writes only the affected videos."""

    unused_columns = ("variant_id", "viewer_id", "watch_seconds")

    COUNTS = {"view_count": "view", "like_count": "like", "comment_count": "comment"}

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.videos = MergedTable(
            spark,
            f"{output}/videos",
            "video_id string, view_count bigint, like_count bigint, comment_count bigint, last_event_time timestamp",
            make_sum_combiner("video_id", last_event_time=F.max),
        )

    def add_events(self, events: DataFrame, batch_id: int) -> None:
        increments = events.filter(F.col("video_id").isNotNull()).select(
            "video_id",
            *(
                F.col("event_type").eqNullSafe(event_type).cast("int").alias(name)
                for name, event_type in self.COUNTS.items()
            ),
            F.col("event_time").alias("last_event_time"),
        )
        self.videos.merge_batch(increments, batch_id)

    def result(self) -> DataFrame:
        return with_engagement_ratios(self.videos.read()).select(
            "video_id",
            *self.COUNTS,
            "like_view_ratio",
            "comment_view_ratio",
            "last_event_time",
        )


class SentimentDashboard(EventRollup):
    """Aggregates daily traffic by thumbnail sentiment, using a snapshot of the thumbnails taken at job start."""

    unused_columns = ("viewer_id", "watch_seconds")

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        variants: DataFrame,
        documents: DataFrame,
    ):
        super().__init__(spark, output)
        self.dashboard = RollupTable(
            spark,
            f"{output}/dashboard",
            "event_date date, sentiment_group string, n_impressions bigint, n_clicks bigint, n_views bigint",
            make_sum_combiner("event_date", "sentiment_group"),
        )
        sentiment_col = sentiment_group("analysis.labels").alias("sentiment_group")
        self._groups = prepare_join_table(
            thumbnails(variants, documents, sentiment_col)
        ).rows

    def add_events(self, events: DataFrame, batch_id: int) -> None:
        thumbnail_counts = (
            events.filter(F.col("event_time").isNotNull())
            .groupBy(
                utc_date("event_time").alias("event_date"), *thumbnail_key_columns()
            )
            .agg(count_of("impression"), count_of("click"), count_of("view"))
        )
        counts_with_sentiment = lookup_join(
            thumbnail_counts, self._groups, THUMBNAIL_KEY, "left"
        ).drop(*THUMBNAIL_KEY)
        self.dashboard.merge_batch(
            counts_with_sentiment.fillna("unknown", "sentiment_group"), batch_id
        )

    def result(self) -> DataFrame:
        return self.dashboard.read().withColumn(
            "ctr", F.try_divide("n_clicks", "n_impressions")
        )
