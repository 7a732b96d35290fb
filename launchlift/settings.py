"""Fixed thresholds and default study settings.

The numeric thresholds below define the semantics of the checks (variance floors,
grading bands, advisory gates); changing them changes results.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Variance floor for proxies, the control and the fallback control.
MIN_STD = 1e-6
# Minimum raw rows of a rolling window and minimum kept rows after the seasonal trim.
MIN_WINDOW_ROWS = 18
# Below this absolute actual, MAPE is +Infinity.
MAPE_ZERO_ACTUAL = 1e-6
# Out-of-sample R2 is -Infinity when the total sum of squares is at most this.
OOS_R2_MIN_SSTOT = 1e-10
# In-sample R2 grading bands: below 0 critical, below 0.70 warning, below 0.85 acceptable.
R2_CRITICAL = 0.0
R2_WARNING = 0.70
R2_GOOD = 0.85
# Below this absolute mean lift, a product's share is its weight.
SHARE_ZERO_LIFT = 1e-6
# Product lifts must add up to the mean lift within this tolerance.
COHERENCE_TOL = 0.01
# Ridge added to the diagonal of a non-positive-definite shrunk covariance.
RIDGE = 1e-6
# Advisory backtest gates.
GATE_MAX_MAPE = 15.0
GATE_MIN_COVERAGE = 0.70
GATE_MIN_MEDIAN_R2 = 0.70
GATE_MIN_PCT_ABOVE = 60.0
# Deterministic forecaster: the control is dropped when the normal equations are this close to singular.
COLLINEAR_TOL = 1e-9

PROXY_COLUMNS = ("proxy_A", "proxy_B")
CONTROL_COLUMN = "control_market"
ACTUAL_COLUMN = "total_portfolio"
MEASURES = ("proxy_A", "proxy_B", "control_market", "total_portfolio")
SCREENED = ("proxy_A", "proxy_B", "control_market")


@dataclass(frozen=True)
class StudySettings:
    """Settings of a study when they are not read from a studies table."""

    launch_date: dt.date = dt.date(2023, 3, 1)
    first_analysis_month: dt.date = dt.date(2023, 9, 1)
    latest_analysis_month: dt.date = dt.date(2025, 12, 1)
    training_years: int = 3
    n_seasons: int = 12
    niter: int = 1000
    burnin: int = 200
    ci_level: float = 0.80
    backtest_min_train: int = 12
    backtest_horizon: int = 3
    backtest_step: int = 1
    proxy_cols: tuple = PROXY_COLUMNS
    sku_names: tuple = field(default=("sku_1", "sku_2"))
