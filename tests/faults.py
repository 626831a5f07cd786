"""Helpers for injecting failures into jobs and inspecting the files left on disk."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException


class InjectedFailure(Exception):
    pass


@contextmanager
def crash_in(owner: object, function: str, calls_before: int = 0) -> Iterator[None]:
    """Patch `function` to fail after `calls_before` calls. The block must raise that failure."""
    original = getattr(owner, function)
    call_counter = count()

    def call_or_fail(*args, **kwargs):
        if next(call_counter) >= calls_before:
            raise InjectedFailure("planned crash")
        return original(*args, **kwargs)

    with (
        mock.patch.object(owner, function, call_or_fail),
        pytest.raises(
            (InjectedFailure, StreamingQueryException), match="planned crash"
        ),
    ):
        yield


def list_data_files(folder: str | Path) -> set[Path]:
    return set(Path(folder).rglob("part-*.parquet"))
