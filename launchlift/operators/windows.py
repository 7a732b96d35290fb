"""Training windows of every study: expanding backtest folds and rolling impact windows.

Windows are rows, not loops. A valid series has no missing month, so a window's
months follow from the series' first and last month alone: folds and rolling windows
are generated from one row per study, and only the per-window training rows touch the
panel, through a join on ``series_id`` with a date range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchlift.functions.columns import month_span, months_between_int
from launchlift.operators.panel import with_valid_panel
from launchlift.operators.studies import pre_launch_counts, series_spans

WINDOW_KEY = ["study_id", "phase", "window_end"]

_CARRIED = ["ci_level", "n_seasons", "niter", "burnin", "proxy_cols", "sku_names"]


def _study_spans(studies: DataFrame, valid: DataFrame) -> DataFrame:
    return studies.join(series_spans(valid), "series_id")


def backtest_folds(studies: DataFrame, valid: DataFrame) -> DataFrame:
    """Expanding walk-forward folds before launch.

    With N pre-launch months d1..dN, fold k trains on the first
    ``n = min_train + (k - 1) step`` months for every ``n <= N - horizon`` and forecasts
    the ``horizon`` months after dn. No fold reaches launch or runs past the data.
    """
    c = pre_launch_counts(studies, valid).select("study_id", "n_pre_launch", "first_month")
    s = studies.join(c, "study_id")
    last_n = F.col("n_pre_launch") - F.col("backtest_horizon")
    sizes = F.when(
        (last_n >= F.col("backtest_min_train")) & (F.col("backtest_step") > 0),
        F.sequence(F.col("backtest_min_train"), last_n, F.col("backtest_step")),
    ).otherwise(F.array().cast("array<int>"))
    folds = s.select("*", F.posexplode(sizes).alias("k0", "n_raw"))
    train_end = F.add_months(F.col("first_month"), F.col("n_raw") - 1)
    return folds.select(
        "study_id",
        (F.col("k0") + 1).cast("int").alias("fold_id"),
        F.col("first_month").alias("train_start"),
        train_end.alias("train_end"),
        F.col("n_raw").cast("int").alias("n_raw"),
        F.sequence(
            F.add_months(train_end, 1),
            F.add_months(train_end, F.col("backtest_horizon")),
            F.expr("INTERVAL 1 MONTH"),
        ).alias("forecast_dates"),
    )


def incomplete_folds(studies: DataFrame, valid: DataFrame) -> DataFrame:
    """Candidate folds whose forecast months are not all pre-launch panel months."""
    c = pre_launch_counts(studies, valid).select("study_id", "n_pre_launch", "first_month", "last_month")
    s = studies.join(c, "study_id")
    top = F.col("n_pre_launch") - 1
    sizes = F.when(
        (top >= F.col("backtest_min_train")) & (F.col("backtest_step") > 0),
        F.sequence(F.col("backtest_min_train"), top, F.col("backtest_step")),
    ).otherwise(F.array().cast("array<int>"))
    cand = s.select("study_id", "first_month", "last_month", "backtest_horizon", F.explode(sizes).alias("n_raw"))
    cand = cand.select(
        "study_id", "n_raw", "last_month",
        F.explode(
            F.sequence(F.lit(1), F.col("backtest_horizon"))
        ).alias("ahead"),
        F.add_months(F.col("first_month"), F.col("n_raw") - 1).alias("dn"),
    )
    month = F.add_months(F.col("dn"), F.col("ahead"))
    return cand.where(month > F.col("last_month")).select(
        "study_id", F.col("n_raw").cast("int").alias("n_raw"), month.alias("missing_month")
    )


def rolling_windows(studies: DataFrame, valid: DataFrame) -> DataFrame:
    """Rolling training window of every analysis month.

    ``train_end`` is the month before the analysis month and ``train_start`` lies
    ``training_years`` years before it; both bounds are included. Months after the data
    still get a window.
    """
    s = _study_spans(studies, valid)
    months = s.select(
        "*",
        F.explode(month_span(F.col("first_analysis_month"), F.col("latest_analysis_month"))).alias("month"),
    )
    train_end = F.add_months(F.col("month"), -1)
    train_start = F.add_months(train_end, -12 * F.col("training_years"))
    lo = F.greatest(train_start, F.col("series_first"))
    hi = F.least(train_end, F.col("series_last"))
    n_raw = F.when(hi >= lo, months_between_int(hi, lo) + 1).otherwise(0)
    return months.select(
        "study_id",
        "month",
        train_start.alias("train_start"),
        train_end.alias("train_end"),
        n_raw.cast("int").alias("n_raw"),
        F.col("month").between(F.col("series_first"), F.col("series_last")).alias("has_actual"),
    )


def trimmed_count(n_raw, n_seasons):
    """Kept months after the seasonal trim: a whole number of seasons minus one."""
    return (F.floor((n_raw + 1) / n_seasons) * n_seasons - 1).cast("int")


def study_windows(studies: DataFrame, valid: DataFrame) -> DataFrame:
    """All windows of all studies, one row each, with what the later stages need.

    Columns: the window key ``study_id, phase, window_end``; ``series_id``; ``fold_id``
    (backtest) or ``month`` (impact); training bounds; ``n_raw``, ``n_train`` and
    ``fit_start`` of the seasonal trim; the forecast months; and the study settings.
    """
    s = _study_spans(studies, valid)
    folds = backtest_folds(studies, valid).join(
        s.select("study_id", "series_id", "series_first", "series_last", *_CARRIED), "study_id"
    ).select(
        "study_id",
        "series_id",
        F.lit("backtest").alias("phase"),
        F.col("train_end").alias("window_end"),
        "fold_id",
        F.lit(None).cast("date").alias("month"),
        "train_start",
        "train_end",
        "n_raw",
        "forecast_dates",
        "series_last",
        *_CARRIED,
    )
    rolling = rolling_windows(studies, valid).join(
        s.select("study_id", "series_id", "series_first", "series_last", *_CARRIED), "study_id"
    ).select(
        "study_id",
        "series_id",
        F.lit("impact").alias("phase"),
        F.col("train_end").alias("window_end"),
        F.lit(None).cast("int").alias("fold_id"),
        "month",
        "train_start",
        "train_end",
        "n_raw",
        F.array(F.col("month")).alias("forecast_dates"),
        "series_last",
        *_CARRIED,
    )
    w = folds.unionByName(rolling)
    n_train = trimmed_count(F.col("n_raw"), F.col("n_seasons"))
    fit_end = F.least(F.col("train_end"), F.col("series_last"))
    return w.select(
        *[c for c in w.columns if c != "series_last"],
        n_train.alias("n_train"),
        F.when(n_train > 0, F.add_months(fit_end, -(n_train - 1))).alias("fit_start"),
        F.size("forecast_dates").alias("n_forecast"),
        F.add_months(F.col("train_end"), F.size("forecast_dates")).alias("forecast_end"),
    )


def seasonal_trim(windows: DataFrame) -> DataFrame:
    return windows.select(*WINDOW_KEY, "n_raw", "n_train", "fit_start")


def window_rows(windows: DataFrame, valid: DataFrame) -> DataFrame:
    """Panel rows of every window: training months and forecast months.

    Joined on ``series_id`` with a date range, so only one row per window and the panel
    are shuffled; the expansion to window rows happens after the exchange. ``role`` is
    ``train`` or ``forecast``; ``in_fit`` marks the training months kept by the trim;
    ``step`` is a forecast month's 1-based position.
    """
    w = windows.select(
        *WINDOW_KEY, "series_id", "fold_id", "month", "train_start", "train_end",
        "forecast_end", "fit_start",
    )
    p = valid.select(
        F.col("series_id").alias("p_series_id"), "date", "row_index",
        "proxy_A", "proxy_B", "control_market", "total_portfolio",
    )
    cond = (
        (F.col("series_id") == F.col("p_series_id"))
        & (F.col("date") >= F.col("train_start"))
        & (F.col("date") <= F.col("forecast_end"))
    )
    j = w.join(p, cond)
    train = F.col("date") <= F.col("train_end")
    return j.select(
        *WINDOW_KEY,
        "series_id",
        "fold_id",
        "month",
        "date",
        "row_index",
        F.when(train, F.lit("train")).otherwise(F.lit("forecast")).alias("role"),
        (train & (F.col("date") >= F.col("fit_start"))).alias("in_fit"),
        F.when(~train, months_between_int(F.col("date"), F.col("train_end"))).cast("int").alias("step"),
        "proxy_A",
        "proxy_B",
        "control_market",
        "total_portfolio",
    )


def rolling_training_rows(windows: DataFrame, valid: DataFrame) -> DataFrame:
    rows = window_rows(windows.where(F.col("phase") == "impact"), valid)
    return rows.where(F.col("role") == "train").select(
        "study_id", "month", "date", F.coalesce("in_fit", F.lit(False)).alias("in_fit"),
        "proxy_A", "proxy_B", "control_market",
    )


def fold_training_rows(windows: DataFrame, valid: DataFrame) -> DataFrame:
    rows = window_rows(windows.where(F.col("phase") == "backtest"), valid)
    return rows.where(F.col("role") == "train").select(
        "study_id", "fold_id", "date", F.coalesce("in_fit", F.lit(False)).alias("in_fit"),
        "proxy_A", "proxy_B", "control_market",
    )


# Reference SQL (DuckDB, over the delivered tables as views) stating the windows by
# counting panel months rather than by month arithmetic; the test suite compares the
# Spark results with it.
PRE_LAUNCH_SQL = with_valid_panel("""
pre AS (
    SELECT s.study_id, count(v.date) AS n, min(v.date) AS first_month, max(v.date) AS last_month,
           any_value(s.backtest_min_train + s.backtest_horizon) AS needed
    FROM studies s JOIN valid_series USING (series_id)
    LEFT JOIN valid v ON v.series_id = s.series_id AND v.date < s.launch_date
    GROUP BY s.study_id
)
SELECT study_id, CAST(n AS INTEGER) AS n_pre_launch, first_month, last_month, n >= needed AS enough FROM pre
""")

PRE_LAUNCH_ROWS_SQL = """
pre AS (
    SELECT s.study_id, s.backtest_min_train AS min_train, s.backtest_horizon AS horizon, s.backtest_step AS step,
           v.date, row_number() OVER (PARTITION BY s.study_id ORDER BY v.date) AS rn,
           count(*) OVER (PARTITION BY s.study_id) AS n_pre
    FROM studies s JOIN valid v ON v.series_id = s.series_id AND v.date < s.launch_date
),
sizes AS (SELECT DISTINCT study_id, min_train, horizon, step, n_pre FROM pre),
folds AS (
    SELECT study_id, horizon, unnest(generate_series(min_train, n_pre - horizon, step)) AS n
    FROM sizes WHERE n_pre - horizon >= min_train AND step > 0
),
fold_rows AS (
    SELECT f.study_id, CAST(row_number() OVER (PARTITION BY f.study_id ORDER BY f.n) AS INTEGER) AS fold_id,
           (SELECT p.date FROM pre p WHERE p.study_id = f.study_id AND p.rn = 1) AS train_start,
           (SELECT p.date FROM pre p WHERE p.study_id = f.study_id AND p.rn = f.n) AS train_end,
           CAST(f.n AS INTEGER) AS n_raw,
           (SELECT list(p.date ORDER BY p.date) FROM pre p
            WHERE p.study_id = f.study_id AND p.rn > f.n AND p.rn <= f.n + f.horizon) AS forecast_dates
    FROM folds f
)"""

BACKTEST_FOLDS_SQL = with_valid_panel(PRE_LAUNCH_ROWS_SQL + """
SELECT study_id, fold_id, train_start, train_end, n_raw, forecast_dates FROM fold_rows
""")

ROLLING_ROWS_SQL = """
analysis_months AS (
    SELECT s.study_id, s.series_id, s.training_years, s.n_seasons,
           CAST(unnest(generate_series(s.first_analysis_month, s.latest_analysis_month, INTERVAL 1 MONTH)) AS DATE) AS month
    FROM studies s JOIN valid_series USING (series_id)
    WHERE s.latest_analysis_month >= s.first_analysis_month
),
bounds AS (
    SELECT *, CAST(month - INTERVAL 1 MONTH AS DATE) AS train_end,
           CAST(month - INTERVAL 1 MONTH - to_years(training_years) AS DATE) AS train_start
    FROM analysis_months
),
rolling_rows AS (
    SELECT b.*,
           CAST((SELECT count(*) FROM valid v WHERE v.series_id = b.series_id
                 AND v.date BETWEEN b.train_start AND b.train_end) AS INTEGER) AS n_raw,
           EXISTS (SELECT 1 FROM valid v WHERE v.series_id = b.series_id AND v.date = b.month) AS has_actual
    FROM bounds b
)"""

ROLLING_WINDOWS_SQL = with_valid_panel(ROLLING_ROWS_SQL + """
SELECT study_id, month, train_start, train_end, n_raw, has_actual FROM rolling_rows
""")

TRIMMED_WINDOWS_SQL = PRE_LAUNCH_ROWS_SQL + "," + ROLLING_ROWS_SQL + """,
windows AS (
    SELECT f.study_id, s.series_id, 'backtest' AS phase, f.train_start, f.train_end, f.n_raw, s.n_seasons,
           f.forecast_dates, f.fold_id, CAST(NULL AS DATE) AS month
    FROM fold_rows f JOIN studies s USING (study_id)
    UNION ALL
    SELECT study_id, series_id, 'impact', train_start, train_end, n_raw, n_seasons, [month], CAST(NULL AS INTEGER), month
    FROM rolling_rows
),
trimmed AS (
    SELECT *, CAST(floor((n_raw + 1) / n_seasons) * n_seasons - 1 AS INTEGER) AS n_train FROM windows
)"""

SEASONAL_TRIM_SQL = with_valid_panel(TRIMMED_WINDOWS_SQL + """,
ranked AS (
    SELECT t.study_id, t.phase, t.train_end, v.date,
           row_number() OVER (PARTITION BY t.study_id, t.phase, t.train_end ORDER BY v.date DESC) AS k
    FROM trimmed t JOIN valid v ON v.series_id = t.series_id AND v.date BETWEEN t.train_start AND t.train_end
)
SELECT t.study_id, t.phase, t.train_end AS window_end, t.n_raw, t.n_train,
       CASE WHEN t.n_train > 0 THEN r.date END AS fit_start
FROM trimmed t LEFT JOIN ranked r
  ON r.study_id = t.study_id AND r.phase = t.phase AND r.train_end = t.train_end AND r.k = t.n_train
""")

WINDOW_STATS_SQL = TRIMMED_WINDOWS_SQL + """,
stats AS (
    SELECT t.study_id, t.phase, t.train_end AS window_end, any_value(t.n_raw) AS n_raw,
           any_value(t.n_train) AS n_train, any_value(t.forecast_dates) AS forecast_dates,
           any_value(t.series_id) AS series_id,
           avg(v.proxy_A) AS mu_a, stddev_samp(v.proxy_A) AS sd_a,
           avg(v.proxy_B) AS mu_b, stddev_samp(v.proxy_B) AS sd_b,
           avg(v.control_market) AS mu_c, stddev_samp(v.control_market) AS sd_c,
           avg((v.proxy_A + v.proxy_B) / 2) AS mu_f, stddev_samp((v.proxy_A + v.proxy_B) / 2) AS sd_f
    FROM trimmed t LEFT JOIN valid v
      ON v.series_id = t.series_id AND v.date BETWEEN t.train_start AND t.train_end
    GROUP BY t.study_id, t.phase, t.train_end
),
facts AS (SELECT *, coalesce(sd_c < 1e-6, true) AS fallback FROM stats)"""

TRAINING_STATS_SELECT = """
SELECT study_id, phase, window_end, 'proxy_A' AS variable, mu_a AS mu, sd_a AS sigma, false AS is_fallback FROM facts
UNION ALL
SELECT study_id, phase, window_end, 'proxy_B', mu_b, sd_b, false FROM facts
UNION ALL
SELECT study_id, phase, window_end, 'control_market',
       CASE WHEN fallback THEN mu_f ELSE mu_c END, CASE WHEN fallback THEN sd_f ELSE sd_c END, fallback
FROM facts
"""

TRAINING_STATS_SQL = with_valid_panel(WINDOW_STATS_SQL + TRAINING_STATS_SELECT)

WINDOW_STATUS_SELECT = """
SELECT study_id, phase, window_end, n_raw, n_train,
    CASE
        WHEN phase = 'impact' AND n_raw < 18 THEN 'too_few_rows'
        WHEN coalesce(sd_a < 1e-6, true) OR coalesce(sd_b < 1e-6, true) THEN 'constant_target'
        WHEN fallback AND coalesce(sd_f < 1e-6, true) THEN 'constant_fallback'
        WHEN n_train < 18 THEN 'too_few_trimmed'
        WHEN EXISTS (
            SELECT 1 FROM (SELECT unnest(f.forecast_dates) AS d) x
            WHERE NOT EXISTS (SELECT 1 FROM valid v WHERE v.series_id = f.series_id AND v.date = x.d)
        ) THEN 'missing_forecast_rows'
        ELSE 'ok'
    END AS status
FROM facts f
"""

WINDOW_STATUS_SQL = with_valid_panel(WINDOW_STATS_SQL + WINDOW_STATUS_SELECT)

INCOMPLETE_FOLDS_SQL = with_valid_panel(PRE_LAUNCH_ROWS_SQL + """,
candidates AS (
    SELECT study_id, horizon, n_pre, unnest(generate_series(min_train, n_pre - 1, step)) AS n
    FROM sizes WHERE n_pre - 1 >= min_train AND step > 0
),
ahead AS (
    SELECT c.study_id, c.n, c.n_pre,
           CAST((SELECT p.date FROM pre p WHERE p.study_id = c.study_id AND p.rn = c.n)
                + to_months(unnest(generate_series(1, c.horizon))) AS DATE) AS month
    FROM candidates c
)
SELECT a.study_id, CAST(a.n AS INTEGER) AS n_raw, a.month AS missing_month FROM ahead a
WHERE NOT EXISTS (SELECT 1 FROM pre p WHERE p.study_id = a.study_id AND p.date = a.month)
""")

_TRAINING_ROWS_SQL = TRIMMED_WINDOWS_SQL + """,
training AS (
    SELECT t.study_id, t.phase, t.fold_id, t.month, v.date,
           row_number() OVER (PARTITION BY t.study_id, t.phase, t.train_end ORDER BY v.date DESC) <= t.n_train AS in_fit,
           v.proxy_A, v.proxy_B, v.control_market
    FROM trimmed t JOIN valid v ON v.series_id = t.series_id AND v.date BETWEEN t.train_start AND t.train_end
)"""

ROLLING_TRAINING_ROWS_SQL = with_valid_panel(_TRAINING_ROWS_SQL + """
SELECT study_id, month, date, in_fit, proxy_A, proxy_B, control_market FROM training WHERE phase = 'impact'
""")

FOLD_TRAINING_ROWS_SQL = with_valid_panel(_TRAINING_ROWS_SQL + """
SELECT study_id, fold_id, date, in_fit, proxy_A, proxy_B, control_market FROM training WHERE phase = 'backtest'
""")
