"""Fault injection for streaming query tests."""

from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException

from stockloom.folders import Folder


@contextmanager
def stopping_after(monkeypatch, commits):
    """Make a streaming query fail immediately after it has committed output ``commits`` times."""
    original_move_to, committed = Folder.move_to, []

    def move_and_maybe_fail(staged, target):
        original_move_to(staged, target)
        committed.append(target)
        if len(committed) == commits:
            raise RuntimeError("stopped on purpose")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="on purpose"
    ):
        patch.setattr(Folder, "move_to", move_and_maybe_fail)
        yield
