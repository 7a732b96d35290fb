"""A whole study run writes every output and summarises each study."""

from __future__ import annotations

import os

import pytest

from launchlift import jobs
from launchlift.sources import sinks

OUTPUTS = (
    "issues", "valid_panel", "backtest", "backtest_csv", "horizon_summary", "backtest_gates", "impact_table",
    "impact_csv", "windows",
)
REPORTS = (
    "report_lift", "report_attribution", "report_fit_quality", "report_backtest_fit", "report_mape",
    "report_coverage", "report_fold_r2",
)


def test_run_study_writes_outputs_and_summary(spark, small, scratch):
    out = os.path.join(scratch, "run")
    summary = jobs.run_study(spark, small, out).collect()
    folder = sinks.current_version(spark, out)
    studies = spark.read.parquet(os.path.join(small, "studies.parquet")).count()
    assert len(summary) == studies
    for name in OUTPUTS:
        assert os.path.isdir(os.path.join(folder, name)), name
    for name in REPORTS:
        assert os.path.isdir(os.path.join(folder, "reports", name)), name
    for row in summary:
        if not row["panel_ok"]:
            assert row["windows_fitted"] == 0 and row["months_of_lift"] == 0
    fitted = sum(r["windows_fitted"] for r in summary)
    impact = spark.read.parquet(os.path.join(folder, "impact_table")).count()
    assert fitted > 0 and impact == sum(r["months_of_lift"] for r in summary)
    csv_studies = {d for d in os.listdir(os.path.join(folder, "backtest_csv")) if d.startswith("study_id=")}
    bt_studies = {f"study_id={r['study_id']}" for r in summary if r["gates_failed"] is not None}
    assert csv_studies == bt_studies
