"""What Python workers remember between batches: vocabularies, known words, automata.

Workers outlive a query. What no task of the running stage has asked for goes as
soon as one asks for something else, and Arrow's unused buffers with it, so
memory does not add up over a session.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark import TaskContext

#: By name: the stage that last asked for it, and the thing itself.
_kept: dict[str, tuple[int, object]] = {}


def forget(but: str | None = None) -> int:
    """Drop what earlier stages left, other than ``but``; return the number of the running stage."""
    context = TaskContext.get()
    stage = context.stageId() if context else -1
    old = [n for n, (last, _) in _kept.items() if last != stage and n != but]
    for name in old:
        del _kept[name]
    if old:
        pa.default_memory_pool().release_unused()
    return stage


def remember(name: str, build: Callable[[], object]) -> object:
    """What ``build`` returned when it was last asked for under ``name``."""
    stage = forget(name)
    found = _kept[name][1] if name in _kept else build()
    _kept[name] = stage, found
    return found
