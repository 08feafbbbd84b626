"""Storage jobs against their SQL statements over the stored tables."""

from __future__ import annotations

import pytest

from tests.helpers import assert_same, duck
from vitrine.plans import storage

CASES = [
    "read_history",
    "format_batch_time",
    "serving_projection",
    "union_history",
    "history_batch_audit",
    "write_snapshot",
    "append_csv_log",
    "publish_serving_table",
    "replay_history_appends",
    "dedupe_history",
    "rebuild_history_from_landing",
    "reprocess_landed_batch",
    "publish_batch",
    "latest_run",
]


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("which", ["tables_dir", "odd_dir"])
def test_matches_sql(spark, request, which, name):
    folder = request.getfixturevalue(which)
    job = getattr(storage, name)
    sql = getattr(storage, name.upper() + "_SQL")
    assert_same(job(spark, folder), duck(folder), sql)
