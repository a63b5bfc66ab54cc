"""Python workers live on between tasks; what a task has freed must not stay with them."""

import os
import random
from collections import deque

import pyarrow as pa
import pytest

from shoplens.llm import jaccard, quality


def resident_mb() -> float:
    with open("/proc/self/statm") as file:
        return int(file.read().split()[1]) * os.sysconf("SC_PAGE_SIZE") / 1e6


def texts(rows: int) -> pa.RecordBatch:
    draw = random.Random(5)
    words = [f"word{i}" for i in range(5000)]
    made = [" ".join(draw.choices(words, k=300)).encode() for _ in range(rows)]
    return pa.RecordBatch.from_pydict({"doc_id": pa.array(range(rows), pa.int64()), "text": made})


@pytest.mark.parametrize("task", [quality._passed, jaccard._dealt_shingles(3)])
def test_tasks_give_their_memory_back(task):
    batch = texts(6000)
    deque(task(iter([batch.slice(0, 10)])), maxlen=0)
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
    before = resident_mb()
    deque(task(iter([batch])), maxlen=0)  # no result is held while the task ends
    after = resident_mb()
    assert after - before < 10
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
    assert after - resident_mb() < 0.5  # nothing was left to give back
