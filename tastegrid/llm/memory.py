"""Release unused Python worker memory between tasks.

Spark reuses its workers, and their allocators retain memory that a task has freed. Idle workers
would otherwise hold their peak memory on the executor throughout later stages.
"""

from __future__ import annotations

import ctypes
import sys
import weakref
from collections.abc import Callable
from typing import TypeVar

import pyarrow as pa

from tastegrid.functions.batches import register_pickle_by_value

Step = TypeVar("Step", bound=Callable)


def release_memory() -> None:
    """Return unused memory held by Arrow and the C allocator to the operating system."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))


class _TaskMemoryGuard:
    """Releases unused memory when a task ends.

    Each task unpickles its own instance, which is finalized after the task's last batch.
    """

    def __reduce__(self) -> tuple[Callable[[], _TaskMemoryGuard], tuple[()]]:
        return _create_task_memory_guard, ()


def _create_task_memory_guard() -> _TaskMemoryGuard:
    guard = _TaskMemoryGuard()
    weakref.finalize(guard, release_memory).atexit = False
    return guard


def frees_memory(step: Step) -> Step:
    """Decorate `step` so that workers release unused memory after each task that runs it.

    `step` must be pickled by value: either a local function or one whose module is registered with
    `register_pickle_by_value`.
    """
    step.memory_lease = _TaskMemoryGuard()
    return step


register_pickle_by_value(__name__)
