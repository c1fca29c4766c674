"""Daily snapshots of each uploaded video's features and view growth."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mediaperf.functions.numbers import finite_decimal
from mediaperf.functions.times import MICROS_PER_DAY, utc_date
from mediaperf.operators.features import (
    COUNT_FIELDS,
    FEATURE_SOURCE_SCHEMA,
    LABEL,
    RATIO_NUMERATORS,
    extract_features,
)
from mediaperf.operators.loading import (
    UPLOAD_ORDER,
    quarantine_table,
    get_rejected_records,
)
from mediaperf.operators.ordering import first_per_group
from mediaperf.session import cached, materialize
from mediaperf.sources.json_files import explode_upload_records
from mediaperf.sources.stored import MergedTable

_KEY_COLUMNS = ("video_id", "snapshot_date")
_VALUE_COLUMNS = (*COUNT_FIELDS, "sentiment_score", *RATIO_NUMERATORS)
_SNAPSHOT_COLUMNS = (*_KEY_COLUMNS, *_VALUE_COLUMNS, "has_views")
_GROWTH_COLUMNS = ("previous_date", "views_per_day")
_HISTORY_SCHEMA = f"""
    video_id string, snapshot_date date, {", ".join(f"{name} double" for name in _VALUE_COLUMNS)}, has_views boolean,
    previous_date date, views_per_day double, revision bigint"""


class FeatureHistory:
    """One snapshot per video and UTC upload date. Dates can be backfilled or rerun in any order.

    Each run upserts only the changed snapshots in a single write, incrementing their ``revision``.
    A snapshot whose uploads no longer exist is deleted with a tombstone (a revision with null values).
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self.snapshots = MergedTable(
            spark,
            f"{output_dir}/snapshots",
            _HISTORY_SCHEMA,
            lambda df: first_per_group(df, _KEY_COLUMNS, [F.desc("revision")]),
        )
        self.quarantine = quarantine_table(spark, output_dir)

    def read(self) -> DataFrame:
        return (
            self.snapshots.read()
            .dropna(subset="has_views")
            .select(*_KEY_COLUMNS, *_VALUE_COLUMNS, *_GROWTH_COLUMNS)
        )

    def run(
        self, uploads: DataFrame, start_date: date = date.min, end_date: date = date.max
    ) -> FeatureHistory:
        """Replace the snapshots in the inclusive date range and recompute view growth for later ones."""
        uploads_in_range = uploads.filter(
            F.col("uploaded_at").between(
                _utc_timestamp(start_date, 0), _utc_timestamp(end_date, -1)
            )
        )
        with cached(
            explode_upload_records(uploads_in_range, FEATURE_SOURCE_SCHEMA)
        ) as records:
            self.quarantine.merge(get_rejected_records(records, require_id=True))
            new_snapshots = materialize(_get_latest_daily_snapshots(records))

        existing = self.snapshots.read()
        in_range = F.col("snapshot_date").between(str(start_date), str(end_date))
        affected_ids = new_snapshots.select("video_id").union(
            existing.filter(in_range).select("video_id")
        )
        before = materialize(existing.join(affected_ids, "video_id", "left_semi"))
        after = _with_view_growth(
            before.filter(~in_range)
            .dropna(subset="has_views")
            .select(*_SNAPSHOT_COLUMNS)
            .union(new_snapshots)
        )

        payload = F.struct(*_VALUE_COLUMNS, "has_views", *_GROWTH_COLUMNS)
        changes = (
            before.select(*_KEY_COLUMNS, "revision", payload.alias("before"))
            .join(
                after.select(*_KEY_COLUMNS, payload.alias("after")),
                list(_KEY_COLUMNS),
                "full",
            )
            .filter(~F.col("before").eqNullSafe(F.col("after")))
        )
        self.snapshots.merge(
            changes.select(
                *_KEY_COLUMNS,
                "after.*",
                (F.zeroifnull("revision") + 1).alias("revision"),
            )
        )
        return self


def _utc_timestamp(day: date, offset_micros: int) -> Column:
    """Return the timestamp at an offset into a UTC day; -1 gives the day's last microsecond."""
    return F.timestamp_micros(
        F.lit(
            (day - date(1970, 1, 1)).days * MICROS_PER_DAY
            + offset_micros % MICROS_PER_DAY
        )
    )


def _get_latest_daily_snapshots(records: DataFrame) -> DataFrame:
    passthrough_columns = [
        *UPLOAD_ORDER,
        F.col("id").alias("video_id"),
        utc_date("uploaded_at").alias("snapshot_date"),
        finite_decimal(F.col(COUNT_FIELDS[LABEL])).isNotNull().alias("has_views"),
    ]
    features = extract_features(
        records.select(*UPLOAD_ORDER, "record.*").dropna(subset="id"),
        passthrough_columns,
    )
    return first_per_group(
        features, _KEY_COLUMNS, [F.desc(name) for name in UPLOAD_ORDER]
    ).select(*_SNAPSHOT_COLUMNS)


def _with_view_growth(snapshots: DataFrame) -> DataFrame:
    """Add the previous snapshot date and the average daily change in views since then.

    A video has at most one row per day, so its window partition stays small however often it is uploaded.
    """
    video_window = Window.partitionBy("video_id").orderBy("snapshot_date")
    views = F.when(F.col("has_views"), F.col(LABEL))
    previous_date = F.lag("snapshot_date").over(video_window)
    growth = F.try_divide(
        views - F.lag(views).over(video_window),
        F.datediff("snapshot_date", previous_date),
    )
    return snapshots.withColumns(
        {"previous_date": previous_date, "views_per_day": growth}
    )
