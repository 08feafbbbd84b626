"""The command line lists the jobs and runs one into an output folder."""

from __future__ import annotations

from vitrine.__main__ import jobs, main


def test_runs_a_job(spark, tables_dir, tmp_path):
    out = str(tmp_path / "out")
    assert main(["run", "headline_kpis", tables_dir, out]) == 0
    rows = spark.read.parquet(out).collect()
    assert len(rows) == 1 and rows[0]["offer_count"] > 0
