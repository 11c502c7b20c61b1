"""Fault injection helpers that simulate a crash just before or after a table commit."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

from fxstrata.sources.files import Location


class Stopped(Exception):
    """Raised to simulate the application being killed."""


def stop_before_commit(table: str):
    """Simulate a crash after files for `table` are staged but before they are committed."""
    return _fail_at_commit(table, published=False)


def stop_after_commit(table: str):
    """Simulate a crash right after a commit to `table`, before the job can record it."""
    return _fail_at_commit(table, published=True)


@contextmanager
def _fail_at_commit(table: str, published: bool) -> Iterator[None]:
    original_rename = Location.rename

    def rename_with_fault(staging: Location, target: str) -> None:
        should_fail = f"/{table}/" in target
        if published or not should_fail:
            original_rename(staging, target)
        if should_fail:
            raise Stopped(table)

    with mock.patch.object(Location, "rename", rename_with_fault):
        yield
