"""Fault injection: interrupt a job after a batch is written but before it is committed."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest import mock

from forumlex.sources import paths


@contextmanager
def stop_before_commit(number: int) -> Iterator[None]:
    """Raise ``InterruptedError`` instead of performing commit ``number`` (1-based) in the block."""
    original_touch = paths.touch
    commit_counter = count(1)

    def touch_or_raise(*args) -> None:
        if next(commit_counter) == number:
            raise InterruptedError
        original_touch(*args)

    with mock.patch.object(paths, "touch", touch_or_raise):
        yield
