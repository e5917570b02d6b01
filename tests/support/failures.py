"""Fault injection for storage writes."""

import re
from contextlib import contextmanager

import pytest

from gaugeway.sources.filesystem import FileSystem


def failing_writes(table):
    """Expect the enclosed job to fail before any write to ``table`` is published."""
    return _inject_write_failure(table, publish_first=False)


def crash_after_writing(table):
    """Expect the enclosed job to fail right after a write to ``table`` is published."""
    return _inject_write_failure(table, publish_first=True)


@contextmanager
def _inject_write_failure(table, publish_first):
    original_rename = FileSystem.rename

    def rename_or_fail(self, source, target):
        should_fail = re.search(f"/{table}/(version|minutes|bucket)=", target)
        if publish_first or not should_fail:
            original_rename(self, source, target)
        if should_fail:
            raise OSError("injected failure")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="injected failure"
    ):
        patch.setattr(FileSystem, "rename", rename_or_fail)
        yield
