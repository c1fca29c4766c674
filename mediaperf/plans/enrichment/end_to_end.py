"""End-to-end pipelines from raw listing files to a collection and the feature table."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mediaperf.operators.loading import STORED_DOCUMENT_SCHEMA, create_documents
from mediaperf.plans.collection.loading import Collection
from mediaperf.plans.enrichment.jobs import enrich_new_videos, enrich_videos
from mediaperf.plans.features.table import build_feature_table
from mediaperf.session import create_local_dataframe
from mediaperf.sources.json_files import read_upload_files, explode_upload_records
from mediaperf.sources.stored import StoredTable

log = logging.getLogger(__name__)

STAGE_REPORT_SCHEMA = "stage string, n_read bigint, n_written bigint, n_rejected bigint"


class StageCounts(NamedTuple):
    n_read: int
    n_written: int
    n_rejected: int


class EnvelopesToFeaturesPipeline:
    """A resumable pipeline of enrichment, load and feature stages, each reading the previous stage's output.

    A stage is complete once its row is in the ``report`` table. Rerunning the job with the same
    output directory skips completed stages.
    """

    def __init__(
        self,
        envelopes: DataFrame,
        fetches: DataFrame,
        responses: DataFrame,
        output: str,
    ):
        self.spark = envelopes.sparkSession
        self._inputs = (envelopes, fetches, responses)
        self._output = output
        self._enriched_folder = f"{output}/enriched"
        self.collection = StoredTable(
            self.spark, f"{output}/collection", STORED_DOCUMENT_SCHEMA
        )
        self.features = StoredTable(self.spark, f"{output}/features")
        self.report = StoredTable(self.spark, f"{output}/report", STAGE_REPORT_SCHEMA)

    def run(self) -> StoredTable:
        """Run the pending stages and return the feature table."""
        for name, stage in (
            ("enrich", self.enrich),
            ("load", self.load),
            ("features", self.build_features),
        ):
            if self.report.has(name):
                log.info("Stage %s finished earlier", name)
                continue
            counts = stage()
            self.report.append(
                create_local_dataframe(
                    self.spark, [(name, *counts)], STAGE_REPORT_SCHEMA
                ),
                token=name,
            )
            log.info("Stage %s read %d rows, wrote %d and rejected %d", name, *counts)
        return self.features

    def enrich(self) -> StageCounts:
        """Enrich the listed videos. A rejected file counts as one row read and one row rejected."""
        counts = dict(
            enrich_videos(*self._inputs, self._enriched_folder)
            .outcome_counts.read()
            .collect()
        )
        n_read = sum(counts.values())
        n_written = counts.get("enriched", 0)
        return StageCounts(n_read, n_written, n_read - n_written)

    def load(self) -> StageCounts:
        """Load the enriched records into the collection.

        The idempotency token prevents duplicates if the job stops after this write but before the report is updated.
        """
        records = explode_upload_records(
            read_upload_files(self.spark, self._enriched_folder)
        )
        n_read = (
            self.report.read().filter(F.col("stage") == "enrich").first()["n_written"]
        )
        n_written = (
            self.collection.append(create_documents(records), token="enriched")
            .read()
            .count()
        )
        return StageCounts(n_read, n_written, n_read - n_written)

    def build_features(self) -> StageCounts:
        lineage_aliases = {
            "object_id": "file_id",
            "record_index": "item_index",
            "id": "video_id",
        }
        passthrough_columns = [
            "_id",
            *(F.col(source).alias(name) for source, name in lineage_aliases.items()),
        ]
        result = build_feature_table(
            self.collection.read(), self._output, keep=passthrough_columns
        )
        n_written = result.table.read().count()
        return StageCounts(result.n_rows, n_written, result.n_rows - n_written)


def enrich_and_load(
    envelopes: DataFrame,
    fetches: DataFrame,
    responses: DataFrame,
    collection: Collection,
    output: str,
) -> Collection:
    """Enrich videos not yet in the collection, stage them in ``output`` and load them. Reruns add no documents."""
    enrich_new_videos(
        envelopes, fetches, responses, collection.documents.read(), output
    )
    return collection.load_new(read_upload_files(envelopes.sparkSession, output))
