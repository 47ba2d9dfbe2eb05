"""Tests that the pipeline releases freed memory to the OS. All texts are synthetic."""

from __future__ import annotations

import mmap
import threading
import time
from unittest.mock import MagicMock

import pytest
from py4j.protocol import Py4JError

import corpus_pipeline
from tillhouse.memory import released_memory

BLOCK_BYTES = 2**16


@pytest.fixture
def freed_blocks(spark):
    """Yield a function that fills and frees off-heap JVM blocks and returns a resident-fraction probe."""
    platform = spark._jvm.org.apache.spark.unsafe.Platform
    allocate = platform.allocateMemory
    fill = platform.setMemory
    free = platform.freeMemory
    pid = spark._jvm.java.lang.ProcessHandle.current().pid()
    retained_blocks = []

    def get_resident_fraction(blocks: set[int]) -> float:
        with open(f"/proc/{pid}/pagemap", "rb", buffering=0) as pagemap:
            resident_count = 0
            for block in blocks:
                pagemap.seek((block + BLOCK_BYTES // 2) // mmap.PAGESIZE * 8)
                resident_count += int.from_bytes(pagemap.read(8), "little") >> 63
        return resident_count / len(blocks)

    def fill_and_free():
        blocks = [allocate(BLOCK_BYTES) for _ in range(2000)]
        for block in blocks:
            fill(block, 1, BLOCK_BYTES)
        # Keep some blocks allocated so that malloc cannot trim its arenas automatically.
        retained_blocks.extend(blocks[::-20])
        freed = set(blocks) - set(retained_blocks)
        for block in freed:
            free(block)
        return lambda: get_resident_fraction(freed)

    yield fill_and_free
    for block in retained_blocks:
        free(block)


@pytest.mark.parametrize("name", ["toxicity", "quality", "near_duplicates", "mixing"])
def test_stage_releases_freed_memory(spark, tmp_path, freed_blocks, name):
    ids_df = spark.range(0, 4, 1, 1).toDF("doc_id")
    docs_df = ids_df.selectExpr(
        "doc_id", "'web' AS source", "concat('a short note ', doc_id) AS text"
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    labels_df = ids_df.selectExpr("doc_id", "1 AS quality", "0 AS toxic")
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")

    get_resident_fraction = freed_blocks()
    assert get_resident_fraction() > 0.75
    dict(corpus_pipeline.STAGES)[name](spark, docs_df, str(tmp_path))
    assert get_resident_fraction() < 0.25


def test_memory_is_released_before_context_exits(spark, freed_blocks):
    with released_memory(spark):
        get_resident_fraction = freed_blocks()
        deadline = time.monotonic() + 30
        while get_resident_fraction() >= 0.25:
            assert time.monotonic() < deadline
            time.sleep(0.1)


def test_exception_propagates_without_leaking_thread(spark):
    with pytest.raises(ZeroDivisionError), released_memory(spark):
        raise ZeroDivisionError
    assert "tillhouse-memory" not in [thread.name for thread in threading.enumerate()]


def test_context_runs_when_jvm_cannot_release_memory():
    spark, method = MagicMock(), MagicMock()
    method.getName.return_value, method.invoke.side_effect = "invoke", Py4JError(
        "no such command"
    )
    spark._jvm.java.lang.Class.forName().getMethods.return_value = [method]
    with released_memory(spark):
        pass
    assert method.invoke.called
