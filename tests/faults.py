"""Fault injection that simulates a node failure at a chosen write."""

from contextlib import contextmanager
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter


@contextmanager
def stopped_at(*path_parts, after_writing=False):
    """Inject a failure at the write whose path contains all ``path_parts``, and assert that the block raises."""
    original_save = DataFrameWriter.save

    def save_with_fault(writer, path=None, *args, **options):
        is_target = all(part in path for part in path_parts)
        if after_writing or not is_target:
            original_save(writer, path, *args, **options)
        if is_target:
            raise OSError("stopped by the test")

    with patch.object(DataFrameWriter, "save", save_with_fault), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield
