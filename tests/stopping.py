"""Fault injection that interrupts a job at a chosen point to simulate a node failure."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from curbside.sources.files import HadoopFileSystem


@contextmanager
def stopped_before_publishing(table: str) -> Iterator[None]:
    """Interrupt the job in the `with` block after it writes a table's new files but before it commits them."""
    original_create = HadoopFileSystem.create

    def create_or_fail(fs: HadoopFileSystem, path: str, line: str) -> None:
        if f"/{table}/versions/" in path:
            raise InterruptedError("stopped by the test")
        original_create(fs, path, line)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(HadoopFileSystem, "create", create_or_fail)
        yield
