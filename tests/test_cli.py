"""The command-line runner finds jobs by name."""

import pytest

from stockledger.__main__ import find_job, main
from stockledger.plans import drift, reports


def test_find_job_by_name():
    assert find_job("fiscal_summary") is reports.fiscal_summary_job
    assert find_job("batch_drift") is drift.batch_drift_job
    with pytest.raises(SystemExit):
        find_job("no_such_job")


def test_main_writes_result(spark, small_dir, tmp_path):
    out = str(tmp_path / "summary")
    main(["quality_report", small_dir, "--out", out])
    assert spark.read.parquet(out).count() == 3
