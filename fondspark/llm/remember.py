"""What a Python worker keeps from one task to the next.

Spark uses its workers again for later jobs.  What each job remembers would take memory from all that follow, so a worker
keeps one thing only, and jobs that need the memory themselves let go of it first.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable

import pyarrow as pa

_KEPT: dict[Hashable, object] = {}


def remembered[T](key: Hashable, make: Callable[[], T]) -> T:
    """What an earlier task of this worker made under ``key``, or else a new one in place of anything kept so far."""
    if key not in _KEPT:
        forget()
        _KEPT[key] = make()
    return _KEPT[key]


def forget() -> None:
    """Let go of what earlier tasks of this worker have kept."""
    _KEPT.clear()
    pa.default_memory_pool().release_unused()
