"""Jobs that take a model as an argument, restated lift and panels from CSV files."""

from __future__ import annotations

import datetime as dt

import pytest

from launchlift import jobs
from launchlift.operators import panel as P
from launchlift.sources.tables import PANEL_CSV_OPTIONS, SchemaError, read_table
from launchlift.sources import sinks


def test_nothing_is_restated_after_the_last_delivery(spark, small):
    rows = jobs.restated_lift(spark, small, before=dt.datetime(2100, 1, 1)).collect()
    assert all(r["change_hl"] == 0 for r in rows)


def test_panel_from_csv_files_with_different_column_orders(spark, small, scratch):
    panel = read_table(spark, small, "monthly_panel")
    for name, columns, rows in (("a", panel.columns, "series_id % 2 = 0"), ("b", panel.columns[::-1], "series_id % 2 = 1")):
        panel.where(rows).select(*columns).write.options(header=True, **PANEL_CSV_OPTIONS).csv(f"{scratch}/{name}")
    got = jobs.panel_from_csv(spark, f"{scratch}/*", out=f"{scratch}/out")
    want = jobs.prepare_panel(spark, small).select(got.columns)
    assert got.count() == want.count() and got.exceptAll(want).count() == 0
    rejected = P.rejected_series(spark.read.parquet(f"{sinks.current_version(spark, f'{scratch}/out')}/issues")).first()
    if rejected:
        with pytest.raises(ValueError, match="series"):
            jobs.panel_from_csv(spark, f"{scratch}/[ab]", out=f"{scratch}/strict", strict=True)
    panel.drop("control_market").limit(5).write.option("header", True).csv(f"{scratch}/c")
    with pytest.raises(SchemaError):
        jobs.panel_from_csv(spark, f"{scratch}/[abc]", out=f"{scratch}/bad")
