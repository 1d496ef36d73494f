"""Slices of Arrow batches, and the memory that a worker gives back after the last one."""

import os

import pyarrow as pa
import pytest

from purgeflow.llm.batches import slices


def resident_mb():
    with open("/proc/self/statm") as f:
        return int(f.read().split()[1]) * os.sysconf("SC_PAGE_SIZE") / 1e6


@pytest.mark.skipif(not os.path.exists("/proc/self/statm"), reason="reads memory use from /proc")
def test_freed_memory_goes_back_after_the_last_slice():
    batch = pa.RecordBatch.from_pydict({"text": ["a few words"]})
    for _ in slices(iter([batch])):
        objects = [bytes([i % 250 + 1]) * 2_000 for i in range(100_000)]
        last, full = objects[-1], resident_mb()
        del objects   # the last object still lies behind the freed ones
    assert full - resident_mb() > 150
    assert len(last) == 2_000
