"""Tables that Python workers keep from task to task, so that only one kind is held at a time.

Spark reuses its Python workers, and several operators remember words there.  A worker that
turns to another operator first drops what the last one remembered.
"""

from __future__ import annotations

from collections.abc import Callable

#: The kind in use and what drops its tables.
_held: list[tuple[str, Callable[[], None]]] = []


def hold(kind: str, drop: Callable[[], None]) -> None:
    """Say that this worker remembers tables of a kind from now on, and drop those of another."""
    if _held and _held[0][0] != kind:
        _held.pop()[1]()
    if not _held:
        _held.append((kind, drop))
