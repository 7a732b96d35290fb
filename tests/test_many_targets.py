"""Studies with any number of targets: against the two-target jobs, plain formulas, and a known baseline."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from launchlift import jobs
from launchlift import settings as S
from launchlift.operators import targets as TG
from launchlift.operators.attribution import shrunk_matrix, split_weights
from launchlift.operators.panel import parse_panel
from launchlift.plans import many_targets as MT
from launchlift.sources import sinks
from launchlift.sources.tables import read_table


@pytest.mark.parametrize("p", [2, 3, 5])
def test_weights_follow_the_papers_formulas(p):
    x = np.random.default_rng(p).normal(size=(35, p)) @ np.random.default_rng(p + 9).normal(size=(p, p))
    c = x - x.mean(axis=0)
    sample, identity = sum(np.outer(r, r) for r in c) / 35, np.eye(p)
    dot = lambda a, b: np.trace(a @ b.T) / p
    mean = dot(sample, identity)
    away = dot(sample - mean * identity, sample - mean * identity)
    noise = min(sum(dot(np.outer(r, r) - sample, np.outer(r, r) - sample) for r in c) / 35**2, away)
    expected = noise / away * mean * identity + (away - noise) / away * sample
    np.testing.assert_allclose(shrunk_matrix(x), expected)
    weights = split_weights(expected)
    np.testing.assert_allclose(weights, np.linalg.inv(expected).sum(axis=1) / np.linalg.inv(expected).sum())


def test_weights_of_residuals_without_an_inverse():
    np.testing.assert_allclose(split_weights(np.zeros((3, 3))), np.full(3, 1 / 3))
    np.testing.assert_allclose(split_weights(np.array([[4.0]])), [1])
    assert np.isfinite(split_weights(np.full((2, 2), 1e12))).all()


def _long(panel):
    """A wide panel with one row per series, month and measure."""
    measures = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in S.MEASURES]))
    return parse_panel(panel).select("series_id", F.col("date").alias("month"), measures.alias("m")).select("series_id", "month", "m.*")


def test_two_targets_give_the_results_of_the_two_target_jobs(spark, large):
    draws, fitted, studies = (read_table(spark, large, t) for t in ("sampler_draws", "sampler_fitted", "studies"))
    panel = _long(read_table(spark, large, "monthly_panel"))
    found = MT.from_delivered_draws(panel, studies, draws, fitted).toPandas()
    wide = jobs.impact_wide(spark, large).toPandas()
    assert len(found) == 2 * len(wide) > 50
    both = found.merge(wide, on=["study_id", "month"], suffixes=("", "_wide"))
    assert len(both) == len(found)
    for column in ("delta_mean", "delta_lower", "delta_upper", "prob_positive"):
        np.testing.assert_allclose(both[column], both[f"{column}_wide"], rtol=1e-9, atol=1e-9)
    for pos in (1, 2):
        own = both[both["sku_pos"] == pos]
        np.testing.assert_allclose(own["delta"], own[f"delta_sku_{pos}"], rtol=1e-6, atol=1e-6)
        np.testing.assert_allclose(own["share"], own[f"share_sku_{pos}"], rtol=1e-6, atol=1e-6)
        r2 = np.where(own["target"] == "proxy_A", own["r2_proxy_A"], own["r2_proxy_B"])
        np.testing.assert_allclose(own["r2"], r2, rtol=1e-9, atol=1e-9)
    turned = studies.withColumns({c: F.reverse(c) for c in ("proxy_cols", "sku_names")})
    both = found.merge(MT.from_delivered_draws(panel, turned, draws, fitted).toPandas(), on=["study_id", "month", "target", "sku"])
    assert len(both) == len(found) and (both["sku_pos_x"] + both["sku_pos_y"] == 3).all()
    np.testing.assert_allclose(both["delta_x"], both["delta_y"], rtol=1e-6, atol=1e-6)


def _made_up(spark, n_studies=3, targets=("total_wine", "proxy_B", "cider"), months=70, niter=300):
    """Long panel and studies of made-up series whose total is the sum of the targets plus 50 from 2023-03 on."""
    rows, draw = [], np.random.default_rng(5)
    for series in range(n_studies):
        for t in range(months):
            month = dt.date(2019 + t // 12, t % 12 + 1, 1)
            values = {m: 500 + 3 * t + 80 * np.sin(np.pi * t / 6 + k) + draw.normal(0, 10) for k, m in enumerate(targets)}
            values[S.CONTROL_COLUMN] = 900 + 2 * t + draw.normal(0, 20)
            values[S.ACTUAL_COLUMN] = sum(values[m] for m in targets) + (50 if t >= 50 else 0)
            rows += [(series, month, m, float(v)) for m, v in values.items()]
    panel = spark.createDataFrame(rows, "series_id long, month date, measure string, value double")
    settings = S.StudySettings(niter=niter, burnin=100, proxy_cols=targets, sku_names=tuple(f"new {t}" for t in targets),
                               latest_analysis_month=dt.date(2024, 12, 1))
    return panel, jobs.default_studies(spark, panel.select("series_id").distinct(), settings)


def test_bayesian_lift_of_three_targets(spark):
    panel, studies = _made_up(spark)
    found = MT.from_bayesian_fit(panel, studies)
    rows = found.table.toPandas()
    assert len(rows) == 3 * 14 * 3 and set(rows["target"]) == {"total_wine", "proxy_B", "cider"}
    parts = rows.groupby(["study_id", "month"]).agg({"delta": "sum", "weight": "sum", "delta_mean": "first"})
    np.testing.assert_allclose(parts["delta"], parts["delta_mean"])
    np.testing.assert_allclose(parts["weight"], 1)
    assert abs(parts["delta_mean"].mean() - 50) < 15
    report = found.windows.groupBy("outcome").count().collect()
    assert {r["outcome"]: r["count"] for r in report} == {"fitted": 42, "missing_forecast_rows": 6}


def test_studies_with_a_faulty_series_are_set_aside(spark):
    panel, studies = _made_up(spark, n_studies=7, months=40)
    here = lambda series, t: (F.col("series_id") == series) & (F.col("month") == dt.date(2019 + t // 12, t % 12 + 1, 1))
    cider = F.col("measure") == "cider"
    panel = panel.where(~(here(1, 5) & cider)).where(~here(2, 6))
    value = F.when(here(3, 7) & cider, None).when(here(4, 8), float("nan")).when((F.col("series_id") == 5) & cider, 1.0)
    panel = panel.withColumn("value", value.otherwise(F.col("value"))).unionByName(panel.where("series_id in (0, 6)"))
    other = studies.withColumn("sku_names", F.when(F.col("study_id") == 6, F.array(F.lit("one"))).otherwise(F.col("sku_names")))
    assert [r["study_id"] for r in TG.study_series(panel, other).collect()] == [0]
    without_cider = studies.withColumns({c: F.slice(c, 1, 2) for c in ("proxy_cols", "sku_names")})
    assert sorted(r["study_id"] for r in TG.study_series(panel, without_cider).collect()) == [0, 1, 3, 5, 6]


def test_a_stopped_job_leaves_the_earlier_version_current(spark, scratch):
    panel, studies = _made_up(spark, n_studies=1, months=60, niter=120)
    panel.withColumn("value", F.col("value")).write.parquet(f"{scratch}/target_panel.parquet")
    studies.withColumn("created_at", F.lit(None).cast("timestamp")).write.parquet(f"{scratch}/target_studies.parquet")
    out = f"{scratch}/out"
    first = jobs.many_target_lift(spark, scratch, out)
    version = sinks.current_version(spark, out)
    assert first.count() == 4 * 3 and spark.read.parquet(f"{version}/lift").count() == first.count()
    late = studies.withColumn("first_analysis_month", F.lit(dt.date(2024, 6, 1))).withColumn("created_at", F.lit(None).cast("timestamp"))
    late.write.mode("overwrite").parquet(f"{scratch}/target_studies.parquet")
    with pytest.raises(ValueError, match="without any month of lift"):
        jobs.many_target_lift(spark, scratch, out, strict=True)
    assert sinks.current_version(spark, out) == version
    jobs.many_target_lift(spark, scratch, out)
    assert sinks.current_version(spark, out) != version


def test_lift_since_launch_accumulates(spark):
    """The made-up total exceeds the targets by 50 a month from the launch in 2023-03 on."""
    targets = S.PROXY_COLUMNS
    panel, studies = _made_up(spark, n_studies=3, targets=targets, months=66)
    wide = panel.groupBy("series_id", F.col("month").alias("date")).pivot("measure", list(S.MEASURES)).agg(F.first("value"))
    studies = studies.withColumn("launch_date", F.when(F.col("study_id") == 2, F.lit(dt.date(2020, 1, 1))).otherwise(F.col("launch_date")))
    found = MT.cumulative_lift(wide, studies)
    assert {r["study_id"]: r["outcome"] for r in found.windows.collect()} == {0: "fitted", 1: "fitted", 2: "too_few_rows"}
    rows = found.table.toPandas().sort_values(["study_id", "month"])
    totals = panel.where("measure = 'total_portfolio'").toPandas().set_index(["series_id", "month"])["value"]
    assert len(rows) == 2 * 16
    for series, own in rows.groupby("study_id"):
        since = totals.loc[series].sort_index().loc[dt.date(2023, 3, 1) :].cumsum()
        np.testing.assert_allclose(own["actual_mean"], since)
        true = 50 * np.arange(1, 17)
        assert ((own["delta_lower"] <= true) & (true <= own["delta_upper"])).mean() > 0.5
        assert (np.diff(own["delta_upper"] - own["delta_lower"]) > 0).mean() > 0.8
