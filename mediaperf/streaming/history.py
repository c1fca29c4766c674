"""Event history for streaming jobs, stored as a table organized by time slot.

A watermark would drop late events, and without one executor state grows unbounded. With a table,
each batch reads only the slots its events reference, regardless of their age, and there is no
state to restore after an executor failure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mediaperf.functions.times import MICROS_PER_DAY, truncated_micros
from mediaperf.session import create_local_dataframe
from mediaperf.sources.file_system import glob_paths

# Upper bound on the number of hash buckets broadcast per batch, regardless of batch size.
_N_BUCKETS = 2**22


class HistoryStore:
    """A Parquet table partitioned by UTC day and sorted by ``slot``, the time slot's start in microseconds.

    A replayed batch appends its rows again, so callers must tolerate duplicates.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, slot_micros: int):
        self.spark = spark
        self.path = path
        self.slot_micros = slot_micros
        self._no_rows = create_local_dataframe(spark, [], f"{schema}, slot bigint")

    def slot_of(self, timestamp: Column | str) -> Column:
        return truncated_micros(timestamp, self.slot_micros).alias("slot")

    def append(self, df: DataFrame) -> None:
        """Append rows in evenly sized files. ``df`` must have a ``slot`` column."""
        day = F.expr(
            f"(slot - pmod(slot, {MICROS_PER_DAY})) div {MICROS_PER_DAY}"
        ).alias("day")
        sorted_df = (
            df.select(*self._no_rows.columns, day)
            .hint("rebalance", "day")
            .sortWithinPartitions("day", "slot")
        )
        sorted_df.write.partitionBy("day").mode("append").parquet(self.path)

    def related_to(self, df: DataFrame, *keys: str, reach: int = 0) -> DataFrame:
        """Return stored rows that match a row of ``df`` on ``keys`` and are within ``reach`` slots of it.

        Other slots are pruned from the scan, and other keys are filtered by hash before any shuffle.
        Hash collisions may produce a few false positives.
        """
        slot_offset = F.explode(
            F.lit([step * self.slot_micros for step in range(-reach, reach + 1)])
        )
        lookup_keys = df.select(*keys, "slot", slot_offset.alias("shift")).withColumn(
            "slot", F.col("slot") + F.col("shift")
        )
        bucket = F.pmod(F.hash(*keys, "slot"), F.lit(_N_BUCKETS))
        buckets = F.broadcast(lookup_keys.select(bucket.alias("bucket")).distinct())
        return self.in_slots_of(lookup_keys).join(
            buckets, bucket == F.col("bucket"), "left_semi"
        )

    def in_slots_of(self, df: DataFrame) -> DataFrame:
        """Read the stored rows for the slots in ``df``, using partition pruning and Parquet statistics to skip the rest."""
        paths_by_day = {
            int(path.rpartition("=")[2]): path
            for path in glob_paths(self.spark, f"{self.path}/day=*")
        }
        requested_slots = (
            df.select("slot").distinct().toArrow()["slot"].to_pylist()
            if paths_by_day
            else []
        )
        slots = [
            slot for slot in requested_slots if slot // MICROS_PER_DAY in paths_by_day
        ]
        if not slots:
            return self._no_rows
        partition_paths = {paths_by_day[slot // MICROS_PER_DAY] for slot in slots}
        history_df = self.spark.read.schema(self._no_rows.schema).parquet(
            *partition_paths
        )
        return history_df.filter(f"slot IN ({', '.join(map(str, slots))})")
