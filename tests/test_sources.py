"""Readers apply declared schemas; a CSV delivery validates like the parquet one."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from launchlift.operators import panel as P
from launchlift.sources.tables import SchemaError, read_panel_csv, read_table


def test_csv_panel_validates_like_parquet(spark, small, scratch):
    panel = read_table(spark, small, "monthly_panel")
    panel.write.option("header", "true").csv(f"{scratch}/panel")
    from_csv = P.prepare_panel(P.parse_panel(read_panel_csv(spark, f"{scratch}/panel")))
    from_parquet = P.prepare_panel(P.parse_panel(panel))
    assert from_csv.count() == from_parquet.count()
    assert from_csv.exceptAll(from_parquet).count() == 0


def test_missing_required_column_fails_whole_input(spark, small, scratch):
    panel = read_table(spark, small, "monthly_panel").drop("control_market")
    panel.write.option("header", "true").csv(f"{scratch}/bad")
    with pytest.raises(SchemaError):
        read_panel_csv(spark, f"{scratch}/bad")


def test_declared_types(spark, small):
    s = read_table(spark, small, "studies")
    assert dict(s.dtypes)["proxy_cols"] == "array<string>"
    assert read_table(spark, small, "member_sales").where(F.col("line_id").isNull()).count() == 0
