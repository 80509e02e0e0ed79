"""Bounded caches for work that repeats from text to text.

Spark reuses Python workers, so what one operator keeps between its tasks would
still fill memory when the next operator runs. Operators with large caches register how to
free them, and each operator says so when it starts to use a worker.
"""

from __future__ import annotations

import ctypes
import os
from collections.abc import Callable

import pyarrow as pa

_free: dict[str, Callable[[], None]] = {}
#: Returns freed memory to the system; only glibc has it, and needs it.
_trim = getattr(ctypes.CDLL(None), "malloc_trim", None) if os.name == "posix" else None


def keeps_between_tasks(operator: str, free: Callable[[], None]) -> None:
    """Have ``free`` called once another operator runs in this worker."""
    _free[operator] = free


def used_by(operator: str) -> None:
    """Free what all other operators keep in this worker, and return what earlier tasks have freed to the system."""
    for name in [x for x in _free if x != operator]:
        _free.pop(name)()
    pa.default_memory_pool().release_unused()
    if _trim:
        _trim(0)


class Memo(dict):
    """A cache filled by ``compute`` on first use; when it holds ``entries`` it starts anew.

    Text keys longer than ``longest`` hardly ever repeat and aren't kept.
    """

    def __init__(self, compute: Callable, entries: int = 800_000, longest: int = 40):
        super().__init__()
        self.compute, self.entries, self.longest = compute, entries, longest

    def __missing__(self, key):
        value = self.compute(key)
        if not isinstance(key, (str, bytes)) or len(key) <= self.longest:
            self.keep(key, value)
        return value

    def keep(self, key, value) -> None:
        if len(self) >= self.entries:
            self.clear()
        self[key] = value
