"""What a Python worker remembers from one task to the next.

Workers outlive stages.  So that their memories don't add up, a worker remembers one kind of work at a time: when another begins,
what the one before it had gathered is dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import TypeVar

import pyarrow as pa

T = TypeVar("T")
_HELD: dict[Hashable, object] = {}


def remembered(kind: Hashable, make: Callable[[], T]) -> T:
    """What ``make`` made in an earlier task of the same kind, or makes now."""
    if kind not in _HELD:
        forget()
        _HELD[kind] = make()
    return _HELD[kind]


def forget() -> None:
    """Drop everything, and give Arrow's free memory back; for work that needs no memory of this kind."""
    _HELD.clear()
    pa.default_memory_pool().release_unused()
