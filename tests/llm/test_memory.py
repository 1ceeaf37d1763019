"""Test the text operators' memory usage outside the JVM heap. All test texts are synthetic."""

from __future__ import annotations

import os
from pathlib import Path

import pyarrow as pa

from shelfshift.llm import memory, near_duplicates
from shelfshift.llm.text import map_texts
from tests.llm.support import numbered
from tests.support import assert_same_rows, settings

MEGABYTE = 1 << 20


def _max_batch_size(spark) -> int:
    def iter_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch({"size": [batch.nbytes]})

    texts_df = spark.range(0, 2000, 1, 1).selectExpr(
        "concat(id, repeat('kalo ', 2000)) AS text"
    )
    return max(
        size for (size,) in texts_df.mapInArrow(iter_batch_sizes, "size long").collect()
    )


def test_worker_releases_memory_between_batches(spark):
    retained_blocks = []

    def measure_rss_then_allocate(texts: list[str]) -> pa.Array:
        resident_pages = int(Path("/proc/self/statm").read_text().split()[1])
        # Retain some blocks so the allocator cannot release memory just by shrinking its heap.
        retained_blocks.extend([os.urandom(32_000) for _ in range(2000)][99::100])
        return pa.array([resident_pages * os.sysconf("SC_PAGE_SIZE")] * len(texts))

    texts_df = spark.range(0, 2, 1, 1).selectExpr("string(id) AS text")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        rss_before, rss_after = texts_df.select(
            map_texts("text", measure_rss_then_allocate, "long")
        ).collect()
    assert rss_after[0] - rss_before[0] < 32 * MEGABYTE


def test_near_duplicate_detection_uses_small_batches_and_restores_session_config(
    spark, monkeypatch
):
    max_batch_sizes = []
    original_sketch = near_duplicates._sketch

    def spy_sketch(*args):
        max_batch_sizes.append(_max_batch_size(spark))
        return original_sketch(*args)

    monkeypatch.setattr(near_duplicates, "_sketch", spy_sketch)
    groups_df = near_duplicates.near_duplicate_groups(
        numbered(spark, ["kalo mina", "Kalo mina"])
    )
    assert_same_rows(groups_df.select("kept"), [(True,), (False,)])
    assert 0 < max_batch_sizes[0] < 4 * MEGABYTE
    assert spark.conf.get(memory.ARROW_BATCH_SETTING, None) is None
