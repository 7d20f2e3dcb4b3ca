"""Fault injection helpers that simulate a node failure at a chosen point in a job."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest


class InjectedFailure(Exception):
    pass


@contextmanager
def stopping(
    owner: object,
    method: str,
    call: int = 1,
    after: bool = False,
    only_if: Callable[..., bool] | None = None,
) -> Iterator[None]:
    """Inject a failure just before, or just ``after``, the given call to a method and assert that the block raises."""
    original, calls = getattr(owner, method), []

    def failing_wrapper(*args, **kwargs):
        if only_if and not only_if(*args):
            return original(*args, **kwargs)
        calls.append(method)
        if len(calls) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise InjectedFailure("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(owner, method, failing_wrapper)
        yield


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    """Return the modification time of each data file under ``folder``, for detecting rewrites."""
    mtimes = {path: path.stat().st_mtime_ns for path in folder.rglob("part-*.parquet")}
    assert mtimes
    return mtimes
