"""Lift of areas: sums of their markets' draws of the same training month."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from launchlift import jobs
from launchlift import settings as S
from launchlift.operators import controls as CT
from launchlift.operators import markets as MK
from launchlift.sources.tables import MARKETS_SCHEMA


def test_area_draws_are_sums_by_training_month(spark):
    draw = np.random.default_rng(1)
    places = [(1, "DE", "north", 35), (2, "DE", None, 23), (3, "DE", None, 35), (4, "FR", "north", 11)]
    month = dt.date(2024, 1, 1)
    lifts = {m: draw.normal(m, 5, n) for m, _, _, n in places}
    lift = spark.createDataFrame([(m, month, v.tolist()) for m, v in lifts.items()], "market_id long, month date, lift array<double>")
    markets = spark.createDataFrame([(m, "x", c, r, "exposed", None, month) for m, c, r, _ in places], MARKETS_SCHEMA)
    found = {(r["level"], r["country_code"], r["region"]): r for r in MK.area_lift(lift, markets).collect()}
    expected = {
        ("all", None, None): [1, 2, 3, 4], ("country", "DE", None): [1, 2, 3], ("country", "FR", None): [4],
        ("region", "DE", "north"): [1], ("region", "DE", None): [2, 3], ("region", "FR", "north"): [4],
    }
    assert found.keys() == expected.keys()
    for area, members in expected.items():
        shared = min(len(lifts[m]) for m in members)
        total = sum(lifts[m][-shared:] for m in members)
        row = found[area]
        assert row["n_markets"] == len(members)
        assert row["delta_mean"] == pytest.approx(sum(lifts[m].mean() for m in members))
        assert [row["delta_lower"], row["delta_upper"]] == pytest.approx(np.quantile(total, [0.1, 0.9]).tolist())
        assert row["prob_positive"] == pytest.approx((total > 0).mean())


def test_areas_of_one_market_have_its_values(spark, medium):
    areas = jobs.lift_by_area(spark, medium).toPandas()
    markets = jobs.market_lift_from_members(spark, medium).toPandas()
    for level in ("country", "region", "all"):
        own = areas[areas["level"] == level]
        assert own["n_markets"].sum() == len(markets) and own["delta_mean"].sum() == pytest.approx(markets["delta_mean"].sum())
    single = areas[(areas["level"] == "region") & (areas["n_markets"] == 1)]
    for column in ("delta_lower", "delta_upper", "prob_positive"):
        assert set(single[column].round(6)) <= set(markets[column].round(6))


def test_controls_match_by_rank_correlation(spark, monkeypatch):
    """Against pandas' own correlation of ranks, with blocks of a few markets."""
    monkeypatch.setattr(CT, "BLOCK_MARKETS", 3)
    draw = np.random.default_rng(2)
    season = 20 * np.sin(np.arange(36) / 2)
    volumes = {m: np.round(100 + draw.uniform(0, 2) * season + draw.normal(0, 9, 36)) for m in range(20)}
    volumes[3], volumes[11], volumes[15], volumes[6] = np.full(36, 5.0), volumes[10] * 3, volumes[10], np.full(36, 7.0)
    month = dt.date(2020, 1, 1)
    assigned = {0: 12, 1: 99, 2: None, 3: 12, 4: 6}
    markets = [(m, "x", "DE", None, "exposed" if m < 6 else "control", assigned.get(m, 10), month) for m in range(20)]
    rows = spark.createDataFrame([(m, v.tolist()) for m, v in volumes.items()], "market_id long, volumes array<double>")
    found = {r["market_id"]: r for r in CT.match_controls(rows, spark.createDataFrame(markets, MARKETS_SCHEMA)).collect()}
    assert found.keys() == set(range(6))
    r = pd.DataFrame(volumes).rank().corr().round(6)
    for m, row in found.items():
        own = r.loc[m, 6:].dropna()
        best = own.idxmax() if len(own) else None
        present = r.loc[m].get(assigned.get(m, 10), np.nan)
        assert row["best_control_id"] == best and row["r_best"] == (None if best is None else pytest.approx(own[best], abs=1e-9))
        assert row["r_assigned"] == (None if np.isnan(present) else pytest.approx(present, abs=1e-9))
        assert row["n_better"] == (None if np.isnan(present) else (own > present).sum())


def test_the_checks_of_a_panel_do_not_compute_it_again(spark, capsys):
    month = F.expr("add_months(date'2020-01-01', cast(id AS int))")
    rows = spark.range(40).select(F.lit(1).cast("long").alias("series_id"), month.alias("date"), (F.col("id") * 7 % 11).cast("double").alias("v"))
    panel = rows.groupBy("series_id", "date").agg(*[F.max("v").alias(c) for c in S.MEASURES])
    ctx = jobs.panel_context(spark, panel, S.StudySettings())
    ctx.parsed.explain()
    assert "Aggregate" not in capsys.readouterr().out
    assert ctx.valid.count() == 40
