"""Fault injection for failing a job at a chosen point."""

from contextlib import contextmanager
from unittest.mock import patch

import pytest

from tickertone.sources.location import Location


@contextmanager
def stopped_before_commit(folder_name: str, passing: int = 0):
    """Allow ``passing`` commits to ``folder_name``, then fail between write and commit and expect the job to raise."""
    original_commit = Location.commit
    allowed_commits = iter(range(passing))

    def commit_or_fail(location, record, after):
        if location.root.endswith(folder_name) and next(allowed_commits, None) is None:
            raise OSError("stopped by the test")
        original_commit(location, record, after)

    with patch.object(Location, "commit", commit_or_fail), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield
