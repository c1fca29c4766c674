from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from mediaperf.llm import blocks
from mediaperf.llm.arrays import mix64
from mediaperf.llm.blocks import (
    partition_into_blocks,
    aggregate_across_blocks,
    unpack_global_aggregates,
    cogroup_blocks,
)
from tests.llm.samples import documents


@pytest.mark.parametrize("team_size", [blocks.TEAM_SIZE, 3])
def test_blocks_receive_global_counts_at_any_aggregation_depth(
    spark, monkeypatch, team_size
):
    monkeypatch.setattr(blocks, "TEAM_SIZE", team_size)
    monkeypatch.setattr(blocks, "_TEXT_BYTES_PER_RANGE", 100)
    numbers = [0 if n % 3 == 0 else n % 170 for n in range(300)]
    partitioned = partition_into_blocks(
        documents(spark, enumerate(map(str, numbers))), F.col("text"), block_bytes=30
    )

    def count_keys(docs):
        return np.unique(
            mix64(docs["text"].cast(pa.uint64()).to_numpy()), return_counts=True
        )

    def build_counts_table(docs, global_aggregates):
        keys, local_counts = count_keys(docs)
        is_shared, global_counts = unpack_global_aggregates(
            global_aggregates, local_counts
        )
        return pa.table(
            {
                "key": keys.view(np.int64),
                "own": local_counts,
                "total": global_counts,
                "shared": is_shared,
            }
        )

    rows = cogroup_blocks(
        partitioned,
        aggregate_across_blocks(partitioned, count_keys, np.add),
        build_counts_table,
        "key long, own long, total long, shared boolean",
    )
    rows, expected = rows.collect(), Counter(
        mix64(np.array(numbers, np.uint64)).view(np.int64).tolist()
    )
    assert partitioned.n_blocks > 9 and {(row.key, row.total) for row in rows} == set(
        expected.items()
    )
    assert all(row.shared == (row.own < row.total) for row in rows)
