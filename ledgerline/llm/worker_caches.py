"""One operator at a time keeps caches in a Python worker.

Spark reuses its Python workers, so what an operator of an earlier stage remembered
would otherwise stay beside the caches of the current one. Operators that remember
nothing between batches call ``release``, the others ``take_over``.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa

_holder: list[Callable[[], None]] = []


def release() -> None:
    """Let go of what other operators kept here, and give the memory back."""
    if _holder:
        for clear in _holder:
            clear()
        _holder.clear()
        pa.default_memory_pool().release_unused()


def take_over(clear: Callable[[], None]) -> None:
    """Let go of what another operator kept here; ``clear`` empties the caller's own caches later."""
    if clear not in _holder:
        release()
        _holder.append(clear)
