"""The pair of filters for hashes seen once and seen again."""

import numpy as np
import pytest

from postlytics.llm.seen import opened, seen_twice


@pytest.mark.parametrize("bits", [1 << 3, 1 << 8, 1 << 20])
def test_no_hash_is_missed(spark, bits):
    """Hashes may repeat within a task, between tasks, or not at all; only wide filters tell the last ones apart."""
    single, within, between = np.arange(0, 500), np.arange(1000, 1100), np.arange(2000, 2100)
    ids = np.concatenate([single, within, within, between, np.arange(3000, 3900), between])
    rows = spark.createDataFrame([(int(x),) for x in ids], "id long").coalesce(1).repartition(7)
    filters = opened(seen_twice(rows, lambda batch: [_hashes(np.asarray(batch.column("id")))], bits))
    assert filters.repeated(_hashes(within)).all() and filters.repeated(_hashes(between)).all()
    assert filters.seen(_hashes(ids)).all()
    if bits == 1 << 20:
        assert filters.repeated(_hashes(single)).sum() < 5
        assert filters.seen(_hashes(np.arange(9000, 9500))).sum() < 5


def test_no_rows(spark):
    filters = opened(seen_twice(spark.range(0), lambda batch: [_hashes(np.asarray(batch.column("id")))], 1 << 10))
    assert not filters.seen(_hashes(np.arange(50))).any()


def _hashes(ids: np.ndarray) -> np.ndarray:
    return (ids.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
