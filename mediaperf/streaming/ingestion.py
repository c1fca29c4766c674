"""Streaming jobs that enrich, load and score files as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mediaperf.functions.analysis import array_size_or_zero
from mediaperf.functions.times import utc_date
from mediaperf.models.least_squares import LinearFit
from mediaperf.operators import enrichment, loading
from mediaperf.operators.features import LABEL, extract_upload_features
from mediaperf.operators.joins import prepare_join_table
from mediaperf.session import cached, run_concurrently
from mediaperf.sources.json_files import (
    JsonLinesTable,
    explode_envelope_items,
    explode_upload_records,
)
from mediaperf.sources.stored import (
    MergedTable,
    RollupTable,
    StoredTable,
    make_sum_combiner,
)
from mediaperf.streaming.job import StreamJob


class EnvelopeEnrichment(StreamJob):
    """Enriches listing files with the thumbnail downloads and annotation responses available at job start.

    Every item is written to ``records`` or ``dropped_items``; ``accounts`` holds per-file counts of both.
    """

    source = "api_envelopes"

    OUTCOMES = ("no_url", "not_fetched", "not_annotated", "enriched")
    ACCOUNTS = """
        file_id bigint, is_rejected boolean, n_no_url bigint, n_not_fetched bigint, n_not_annotated bigint,
        n_enriched bigint, n_labels bigint, n_faces bigint"""

    def __init__(
        self, spark: SparkSession, output: str, fetches: DataFrame, responses: DataFrame
    ):
        super().__init__(spark, output)
        self.records = JsonLinesTable(
            spark, f"{output}/records", enrichment.ENRICHED_LINE_SCHEMA
        )
        self.dropped_items = StoredTable(spark, f"{output}/dropped_items")
        self.rejected_files = StoredTable(spark, f"{output}/rejected_files")
        self.accounts = StoredTable(spark, f"{output}/accounts", self.ACCOUNTS)
        self._thumbnails = prepare_join_table(
            enrichment.get_downloaded_thumbnails(fetches, responses)
        ).rows

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        envelope_items = explode_envelope_items(batch, enrichment.ITEM_KEYS_SCHEMA)
        with cached(
            enrichment.join_analyses(envelope_items, self._thumbnails)
        ) as items:
            run_concurrently(
                self.spark,
                lambda: self.records.append_batch(
                    enrichment.serialize_enriched_items(items), batch_id
                ),
                lambda: self.dropped_items.append_batch(
                    enrichment.dropped_items(items), batch_id
                ),
                lambda: self.rejected_files.append_batch(
                    enrichment.rejected_files(items), batch_id
                ),
            )
            self.accounts.append_batch(self._accounts_of(items), batch_id)

    def result(self) -> DataFrame:
        return self.accounts.read()

    def _accounts_of(self, items: DataFrame) -> DataFrame:
        return items.groupBy("file_id").agg(
            (F.count("rejection") > 0).alias("is_rejected"),
            *(
                F.count_if(F.col("outcome") == outcome).alias(f"n_{outcome}")
                for outcome in self.OUTCOMES
            ),
            F.sum(array_size_or_zero(F.col("analysis.labels"))).alias("n_labels"),
            F.sum(F.zeroifnull("analysis.num_faces")).alias("n_faces"),
        )


class CollectionUpsert(StreamJob):
    """Upserts the latest uploaded record for each video; late-arriving files never overwrite newer records."""

    source = "upload_objects"

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.videos = MergedTable(
            spark,
            f"{output}/videos",
            f"{loading.STORED_DOCUMENT_SCHEMA}, n_records bigint, first_uploaded_at timestamp",
            lambda df: loading.get_latest_per_video(
                df,
                n_records=F.sum("n_records"),
                first_uploaded_at=F.min("first_uploaded_at"),
            ),
        )
        self.quarantine = loading.quarantine_table(spark, output)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        with cached(explode_upload_records(batch)) as records:
            updates = (
                loading.create_documents(records)
                .dropna(subset="id")
                .withColumns(
                    {"n_records": F.lit(1), "first_uploaded_at": F.col("uploaded_at")}
                )
            )
            run_concurrently(
                self.spark,
                lambda: self.videos.merge_batch(updates, batch_id),
                lambda: self.quarantine.merge_batch(
                    loading.get_rejected_records(records, require_id=True), batch_id
                ),
            )

    def result(self) -> DataFrame:
        aggregate_cols = ("n_records", "first_uploaded_at")
        return self.videos.read(
            "id",
            *loading.VERSION_ORDER,
            *aggregate_cols,
            "statistics.viewCount",
            "analysis.labels",
        ).select(
            F.col("id").alias("video_id"),
            "object_id",
            "uploaded_at",
            F.col("viewCount").alias("view_count"),
            "labels",
            *aggregate_cols,
        )


class UploadScoring(StreamJob):
    """Scores uploaded records with a saved linear model and tracks prediction error by upload date."""

    source = "upload_objects"

    def __init__(self, spark: SparkSession, output: str, model_path: str):
        super().__init__(spark, output)
        self.model = LinearFit.load(spark, model_path)
        self.predictions = StoredTable(spark, f"{output}/predictions")
        self.daily_totals = RollupTable(
            spark,
            f"{output}/daily_totals",
            "upload_date date, n bigint, view_count double, prediction double, absolute double, squared double",
            make_sum_combiner("upload_date"),
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        predictions = extract_upload_features(batch).select(
            "object_id",
            "record_index",
            "uploaded_at",
            "video_id",
            LABEL,
            self.model.prediction().alias("prediction"),
        )
        error = F.col("prediction") - F.col(LABEL)
        with cached(predictions):
            increments = predictions.select(
                utc_date("uploaded_at").alias("upload_date"),
                F.lit(1).alias("n"),
                LABEL,
                "prediction",
                F.abs(error).alias("absolute"),
                (error * error).alias("squared"),
            )
            run_concurrently(
                self.spark,
                lambda: self.predictions.append_batch(predictions, batch_id),
                lambda: self.daily_totals.merge_batch(increments, batch_id),
            )

    def result(self) -> DataFrame:
        return self.daily_totals.read().selectExpr(
            "upload_date",
            "n AS n_records",
            "view_count / n AS mean_views",
            "prediction / n AS mean_prediction",
            "absolute / n AS mae",
            "sqrt(squared / n) AS rmse",
        )
