"""Shared storage for job outputs comes from the session's checkpoint folder."""

from __future__ import annotations

from vitrine.session import checkpoint_root, work_area


def test_work_areas_live_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    assert root
    first, second = work_area(spark, "job"), work_area(spark, "job")
    assert first != second
    assert first.startswith(root.rstrip("/") + "/vitrine/job-")
