"""Fault injection for failing a job at a chosen point."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

import pytest

FAULT_MESSAGE = "simulated stop"


@contextmanager
def stopping_at(
    owner: object, name: str, call: int = 1, damage: Callable | None = None
) -> Iterator[None]:
    """Inject a failure into the ``call``-th call to ``owner.name`` and assert that the block raises it.

    If provided, ``damage`` is first invoked with that call's arguments to simulate partially completed work.
    """
    original = getattr(owner, name)
    call_counter = count(1)

    def inject_fault(*args: object, **kwargs: object) -> object:
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if damage:
            damage(*args, **kwargs)
        raise OSError(FAULT_MESSAGE)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=FAULT_MESSAGE
    ):
        patch.setattr(owner, name, inject_fault)
        yield
