"""Properties of the column functions and the study plans, on many generated cases at once."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from launchlift import jobs
from launchlift.functions.columns import array_quantile
from launchlift.operators import attribution as AT
from launchlift.sources.tables import read_table


@settings(max_examples=3, deadline=None)
@given(st.integers(min_value=0, max_value=10_000))
def test_array_quantile_matches_numpy(spark, seed):
    rng = np.random.default_rng(seed)
    cases = [(i, rng.normal(size=int(rng.integers(1, 60))).tolist(), float(rng.uniform())) for i in range(200)]
    df = spark.createDataFrame(cases, "id int, v array<double>, q double")
    got = dict(df.select("id", array_quantile(F.array_sort("v"), F.col("q")).alias("x")).collect())
    for i, v, q in cases:
        assert np.isclose(got[i], np.quantile(v, q), rtol=1e-12, atol=1e-12)


def _weights_numpy(e):
    """Ledoit-Wolf shrinkage of centred residuals and minimum-variance weights, in matrix form."""
    x = e - e.mean(axis=0)
    n, p = x.shape
    c = x.T @ x / n
    m = np.trace(c) / p
    d2 = np.sum((c - m * np.eye(p)) ** 2) / p
    b2 = (np.mean(np.sum(x * x, axis=1) ** 2) - np.sum(c * c)) / (n * p)
    lam = 0.0 if min(b2, d2) <= 0 else min(b2, d2) / d2
    w = (1 - lam) * c + lam * m * np.eye(p)
    if np.linalg.eigvalsh(w).min() <= 0:
        w = w + 1e-6 * np.eye(p)
    inv = np.linalg.inv(w)
    return (inv @ np.ones(p)) / (np.ones(p) @ inv @ np.ones(p))


def test_attribution_weights_match_matrix_form(spark):
    rng = np.random.default_rng(3)
    rows, want = [], {}
    for k in range(60):
        n = int(rng.integers(3, 40))
        cov = np.array([[1.0, rng.uniform(-0.9, 0.9)], [0, 1.0]])
        cov[1, 0] = cov[0, 1]
        e = rng.multivariate_normal([0, 0], cov * rng.uniform(0.1, 50), size=n)
        want[k] = _weights_numpy(e)
        rows += [(k, j, float(a), float(b)) for j, (a, b) in enumerate(e)]
    res = spark.createDataFrame(rows, "study_id long, window_end int, e_A double, e_B double")
    got = {r["study_id"]: (r["weight_A"], r["weight_B"]) for r in AT.attribution_weights(AT.shrunk_covariance(
        res.withColumn("window_end", F.lit(0)))).collect()}
    for k, w in want.items():
        assert np.allclose(got[k], w, rtol=1e-9, atol=1e-9)
        assert abs(sum(got[k]) - 1) < 1e-12


def test_zscore_round_trips_and_folds_stay_before_launch(spark, small):
    z = jobs.zscore(spark, small)
    stats = jobs.training_stats(spark, small)
    j = z.join(stats, ["study_id", "phase", "window_end", "variable"]).where(F.col("z").isNotNull())
    assert j.where(F.abs(F.col("z") * F.col("sigma") + F.col("mu") - F.col("value")) > 1e-6 * (1 + F.abs("value"))).count() == 0
    folds = jobs.backtest_folds(spark, small).join(read_table(spark, small, "studies"), "study_id")
    assert folds.where(F.exists("forecast_dates", lambda d: d >= F.col("launch_date"))).count() == 0
