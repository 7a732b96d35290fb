"""Window counts and lift recovery on made-up series with a known lift.

Each series has 84 months from 2019-01 with trend 1000 + 5t and season
100 sin(2 pi t / 12); the proxies and the control carry Gaussian noise, and the total
is the sum of both proxies plus a lift of 200 (t - 50) / 33 from 2023-03 on.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from launchlift import jobs
from launchlift import settings as S
from launchlift.operators import windows as W
from launchlift.plans.context import StudyContext

N_SERIES = 4


def _series_rows(n_series=N_SERIES):
    rows = []
    for sid in range(1, n_series + 1):
        rng = np.random.default_rng(100 + sid)
        for t in range(84):
            month = dt.date(2019 + t // 12, t % 12 + 1, 1)
            trend, season = 1000 + 5 * t, 100 * math.sin(2 * math.pi * t / 12)
            a = trend + season + rng.normal(0, 50)
            b = 0.8 * trend + 0.7 * season + rng.normal(0, 40)
            c = 1.2 * trend + 0.5 * season + rng.normal(0, 60)
            lift = 0.0 if t < 50 else 200 * (t - 50) / 33
            rows.append((sid, f"series {sid}", month.isoformat(), a, b, c, a + b + lift))
    return rows


@pytest.fixture(scope="module")
def known(spark):
    cols = ["series_id", "series_label", "date", "proxy_A", "proxy_B", "control_market", "total_portfolio"]
    panel = spark.createDataFrame(_series_rows(), cols)
    ctx = StudyContext(panel, None)
    settings = S.StudySettings(niter=300, burnin=100)
    ctx.studies = jobs.default_studies(spark, ctx.valid.select("series_id").distinct(), settings)
    return ctx


def test_folds_and_windows_follow_the_defaults(known):
    folds = W.backtest_folds(known.studies, known.valid).where("study_id = 1").orderBy("fold_id").collect()
    assert len(folds) == 36
    assert folds[11]["train_end"] == dt.date(2020, 11, 1)
    assert folds[35]["n_raw"] == 47
    assert folds[35]["forecast_dates"] == [dt.date(2022, 12, 1), dt.date(2023, 1, 1), dt.date(2023, 2, 1)]
    f = known.facts.where("study_id = 1")
    trims = {r["fold_id"]: (r["n_train"], r["status"]) for r in f.where("phase = 'backtest'").collect()}
    assert all(trims[k] == (11, "too_few_trimmed") for k in range(1, 12))
    assert all(trims[k][0] == 23 for k in range(12, 24))
    assert all(trims[k][0] == 35 for k in range(24, 36))
    assert trims[36][0] == 47
    sep = f.where("phase = 'impact' AND month = DATE'2023-09-01'").first()
    assert (sep["train_start"], sep["train_end"], sep["n_raw"], sep["n_train"], sep["fit_start"]) == (
        dt.date(2020, 8, 1), dt.date(2023, 8, 1), 37, 35, dt.date(2020, 10, 1)
    )
    assert f.where("phase = 'impact'").count() == 28
