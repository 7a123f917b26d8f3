"""Fault injection helpers that fail a job just before or after it publishes a release."""

from contextlib import contextmanager

import pytest

from cytotally.sources import releases


@contextmanager
def _inject_publish_failure(publish_first: bool, within: str):
    original_create_marker = releases.create_marker

    def failing_create_marker(spark, path):
        if publish_first or within not in path:
            original_create_marker(spark, path)
        if within in path:
            raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(releases, "create_marker", failing_create_marker)
        yield


def fail_before_publishing(within: str = ""):
    """Fail the job after it writes a release whose path contains ``within``, but before it marks it complete."""
    return _inject_publish_failure(False, within)


def fail_after_publishing():
    """Fail the job just after it marks a release complete, before a streaming query can commit the batch."""
    return _inject_publish_failure(True, "")
