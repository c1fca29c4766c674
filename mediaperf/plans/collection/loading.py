"""Load modes for uploaded records: append all, insert only new videos, or upsert by video id."""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mediaperf.operators.loading import (
    STORED_DOCUMENT_SCHEMA,
    UPLOAD_ORDER,
    conform_documents,
    create_documents,
    get_latest_per_video,
    quarantine_table,
    get_rejected_records,
)
from mediaperf.operators.ordering import first_per_group
from mediaperf.session import cached, run_concurrently, create_local_dataframe
from mediaperf.sources.json_files import explode_upload_records
from mediaperf.sources.stored import MergedTable, StoredTable

log = logging.getLogger(__name__)

_LOAD_LOG_SCHEMA = "loaded_at timestamp, n_read bigint, n_loaded bigint, n_skipped bigint, n_rejected bigint"
_LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}


class IncompleteLoadError(RuntimeError):
    """Raised when the data written to a collection does not reconcile with its source."""


class Collection:
    """A document collection stored in a directory in any Spark file format, with a quarantine table for rejects.

    Each load is a single atomic write: if it fails, the error propagates and the collection is unchanged.
    ``loads`` is an audit log with one row per load, in which a rejected file counts as one record read.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        store_format: str = "parquet",
        **options: str,
    ):
        self.spark = spark
        self.documents = StoredTable(
            spark,
            f"{folder}/documents",
            STORED_DOCUMENT_SCHEMA,
            store_format,
            **options,
        )
        self.quarantine = quarantine_table(spark, folder)
        self.loads = StoredTable(spark, f"{folder}/loads", _LOAD_LOG_SCHEMA)

    def start_from(self, documents: DataFrame) -> Collection:
        """Seed the collection with existing documents; subsequent calls are no-ops."""
        self.documents.append(conform_documents(documents), token="start")
        return self

    def migrate_from(self, documents: DataFrame) -> Collection:
        """Seed the collection, read the copy back with all its fields, and raise if it differs from the source."""
        table = self.start_from(documents).documents
        (folder,) = (folder for folder in table.folders() if folder.endswith(".start"))
        copied = self.spark.read.load(
            folder, table.store_format, documents.schema, **table.options
        )
        digest = F.unhex(
            F.sha2(F.to_json(F.struct("*"), _LOSSLESS_JSON_OPTIONS), 256)
        ).alias("digest")
        digests = documents.select(digest, F.lit(1).alias("sign")).union(
            copied.select(digest, F.lit(-1))
        )
        if (
            not digests.groupBy("digest")
            .agg(F.sum("sign").alias("surplus"))
            .filter("surplus != 0")
            .isEmpty()
        ):
            raise IncompleteLoadError(f"The copy in {folder} differs from its source")
        return self

    def load_all(self, uploads: DataFrame) -> Collection:
        """Append every uploaded record as a new document, without a shuffle or deduplication."""
        with cached(explode_upload_records(uploads)) as records:
            return self._store(
                records,
                create_documents(records),
                get_rejected_records(records, require_id=False),
                n_skipped=0,
            )

    def load_new(self, uploads: DataFrame) -> Collection:
        """Append the earliest record of each video not yet in the collection, so reruns add no documents."""
        existing_ids = self.documents.read().select("id").distinct()
        with cached(explode_upload_records(uploads)) as records:
            valid_documents = create_documents(records).dropna(subset="id")
            video_counts = (
                valid_documents.groupBy("id")
                .count()
                .join(existing_ids.withColumn("is_known", F.lit(True)), "id", "left")
            )
            n_skipped = video_counts.agg(
                F.zeroifnull(F.sum("count")) - F.count_if(F.isnull("is_known"))
            ).first()[0]
            new_documents = first_per_group(valid_documents, ["id"], UPLOAD_ORDER).join(
                existing_ids, "id", "left_anti"
            )
            return self._store(
                records,
                new_documents,
                get_rejected_records(records, require_id=True),
                n_skipped,
            )

    def loaded_documents(self) -> DataFrame:
        """Return the documents that came from a load rather than from the seed collection."""
        return self.documents.read().filter(F.col("object_id").isNotNull())

    def _store(
        self,
        records: DataFrame,
        documents: DataFrame,
        rejected: DataFrame,
        n_skipped: int,
    ) -> Collection:
        """Write a load and reconcile its counts. Quarantine is written first, as only that write is idempotent."""
        n_read, n_rejected, _ = run_concurrently(
            self.spark,
            records.count,
            rejected.count,
            lambda: self.quarantine.merge(rejected),
        )
        n_loaded = self.documents.append(documents).read_last_write().count()
        counts = (n_read, n_loaded, n_skipped, n_rejected)
        self.loads.append(
            create_local_dataframe(
                self.spark, [(datetime.now(timezone.utc), *counts)], _LOAD_LOG_SCHEMA
            )
        )
        summary = "Of {} records, {} were loaded, {} skipped and {} rejected".format(
            *counts
        )
        if n_read != n_loaded + n_skipped + n_rejected:
            raise IncompleteLoadError(summary)
        log.info(summary)
        return self


class CurrentVideos:
    """A table with the latest record for each video; ``is_original`` flags videos present in the seed data.

    The latest record wins whenever it arrives, so reordering, rebatching or replaying uploads is safe.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.videos = MergedTable(
            spark,
            f"{folder}/videos",
            f"{STORED_DOCUMENT_SCHEMA}, is_original boolean",
            lambda df: get_latest_per_video(df, is_original=F.bool_or("is_original")),
        )
        self.quarantine = quarantine_table(spark, folder)

    def start_from(self, documents: DataFrame) -> CurrentVideos:
        """Seed the table with each video's latest document from a collection; subsequent calls are no-ops."""
        seed_documents = (
            conform_documents(documents)
            .dropna(subset="id")
            .withColumn("is_original", F.lit(True))
        )
        self.videos.merge(seed_documents, token="start")
        return self

    def upsert(self, uploads: DataFrame) -> CurrentVideos:
        """Upsert uploaded records, writing only the changed videos."""
        with cached(explode_upload_records(uploads)) as records:
            changes = (
                create_documents(records)
                .dropna(subset="id")
                .withColumn("is_original", F.lit(False))
            )
            run_concurrently(
                self.spark,
                lambda: self.videos.merge(changes),
                lambda: self.quarantine.merge(
                    get_rejected_records(records, require_id=True)
                ),
            )
        return self
