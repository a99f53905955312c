"""What bounds the memory of a Python worker, which outlives batches and tasks."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Hashable, Iterator
from typing import TypeVar

import pyarrow as pa

T = TypeVar("T")

_kept: dict[Hashable, object] = {}


def release() -> None:
    """Gives freed memory back to the system, which an idle worker would keep beside the busy ones and Spark itself."""
    pa.default_memory_pool().release_unused()
    # Only the GNU C library keeps much, and only it has this function.
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def kept(key: Hashable, build: Callable[[], T]) -> T:
    """What ``build`` returned when ``key`` was first asked for.

    Loading a vocabulary takes longer than encoding a batch, so it is kept. But a
    worker outlives the stage that started it, so asking for another key lets go of
    what was kept before: memory holds the largest stage, not the sum of all.
    """
    if key not in _kept:
        _kept.clear()
        release()
        _kept[key] = build()
    return _kept[key]


def chunks(texts: list[str], chars: int) -> Iterator[list[str]]:
    """``texts`` in lists, each of which ends with the text that takes it over ``chars`` characters."""
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text)
        if size > chars:
            yield part
            part, size = [], 0
    if part:
        yield part
