"""Physical plans: no Cartesian products, no row-at-a-time Python, one fit stage."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from launchlift import jobs
from launchlift.operators import scaling as SC
from launchlift.plans.context import StudyContext
from launchlift.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [jobs.prepare_panel, jobs.panel_issues, jobs.build_member_panel, jobs.dedupe_member_sales,
     jobs.deterministic_lift, jobs.rolling_training_rows, jobs.latest_portfolio_totals],
)
def test_no_cartesian_or_python_rows(spark, small, job):
    plan = _plan(job(spark, small))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan


def test_scan_prunes_columns(spark, small):
    plan = _plan(read_table(spark, small, "member_sales").groupBy("market_id").agg(F.sum("volume_hl")))
    read = plan[plan.index("ReadSchema: struct<") :].split(">")[0]
    assert sorted(c.split(":")[0] for c in read.removeprefix("ReadSchema: struct<").split(",")) == ["market_id", "volume_hl"]


def test_window_statistics_join_each_series_once(spark, small):
    ctx = StudyContext(read_table(spark, small, "monthly_panel"), read_table(spark, small, "studies"))
    plan = _plan(SC.window_facts(ctx.windows, ctx.valid))
    assert plan.count("Join") == 1 and "Generate" not in plan
