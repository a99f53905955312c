from __future__ import annotations

from pathlib import Path

import numpy as np

from pricelens.llm.worker import kept


def _resident_mb() -> float:
    return int(Path("/proc/self/statm").read_text().split()[1]) * 4096 / 1e6


def test_memory_of_an_earlier_stage_goes_back_to_the_system():
    small = [np.ones(8_000, np.uint8) for _ in range(10_000)]
    last = np.ones(8_000, np.uint8)
    before = _resident_mb()
    del small
    kept("another stage", lambda: None)
    assert _resident_mb() < before - 50 and last.all()
