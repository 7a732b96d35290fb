"""Scoring of walk-forward backtests from predictive draws of any forecaster.

The draws input has one row per window, horizon step and target with an array
``draws_hl`` in hectolitres, whether it comes from delivered sampler runs or from a
forecaster run here. Infinite MAPE and R2 values are kept, never turned into NULL, so
a failed check cannot hide behind a skipped value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchlift import settings as S
from launchlift.functions.columns import (
    NEG_INF,
    POS_INF,
    array_mean,
    array_median,
    array_quantile,
    r2_grade,
)


def backtest_actuals(windows: DataFrame, valid: DataFrame) -> DataFrame:
    """Observed value of each configured target in each forecast month of each fold."""
    f = windows.where(F.col("phase") == "backtest").select(
        "study_id", "series_id", "fold_id", "window_end", "proxy_cols",
        F.posexplode("forecast_dates").alias("k", "forecast_month"),
    ).select(
        "study_id", "series_id", "fold_id", "window_end", "forecast_month",
        (F.col("k") + 1).cast("int").alias("horizon_step"),
        F.explode(F.array_distinct("proxy_cols")).alias("grp"),
    ).where(F.col("grp").isin(*S.PROXY_COLUMNS))
    p = valid.select("series_id", F.col("date").alias("forecast_month"), "proxy_A", "proxy_B")
    j = f.join(p, ["series_id", "forecast_month"])
    actual = F.when(F.col("grp") == "proxy_A", F.col("proxy_A")).otherwise(F.col("proxy_B"))
    return j.select("study_id", "fold_id", "window_end", "horizon_step", "forecast_month", "grp", actual.alias("actual"))


def predictive_summary(draws_hl: DataFrame, studies: DataFrame) -> DataFrame:
    """Mean and equal-tailed interval at the study's ``ci_level`` of every draw set."""
    j = draws_hl.join(studies.select("study_id", "ci_level"), "study_id").withColumn(
        "sorted", F.array_sort("draws_hl")
    )
    return j.select(
        "study_id", "phase", "window_end", "horizon_step", "forecast_month", "grp",
        array_mean(F.col("draws_hl")).alias("pred_mean"),
        array_quantile(F.col("sorted"), (1 - F.col("ci_level")) / 2).alias("pred_lower"),
        array_quantile(F.col("sorted"), (1 + F.col("ci_level")) / 2).alias("pred_upper"),
    )


def scored_rows(summary: DataFrame, actuals: DataFrame) -> DataFrame:
    """Backtest forecasts joined to actuals with errors and coverage."""
    s = summary.where(F.col("phase") == "backtest").drop("phase", "forecast_month")
    j = s.join(actuals, ["study_id", "window_end", "horizon_step", "grp"])
    mae = F.abs(F.col("actual") - F.col("pred_mean"))
    mape = F.when(F.abs(F.col("actual")) <= S.MAPE_ZERO_ACTUAL, F.lit(POS_INF)).otherwise(
        100 * mae / F.abs(F.col("actual"))
    )
    cover = F.col("actual").between(F.col("pred_lower"), F.col("pred_upper")).cast("int")
    return j.select(
        "study_id", "fold_id", "window_end", "horizon_step", "forecast_month", "grp", "actual",
        "pred_mean", "pred_lower", "pred_upper",
        mae.alias("mae"), mape.alias("mape"), F.sqrt(mae * mae).alias("rmse"),
        F.coalesce(cover, F.lit(0)).alias("coverage"),
    )


def forecast_errors(scored: DataFrame) -> DataFrame:
    return scored.select("study_id", "fold_id", "horizon_step", "grp", "mae", "mape", "rmse")


def interval_coverage(scored: DataFrame) -> DataFrame:
    return scored.select("study_id", "fold_id", "horizon_step", "grp", "coverage")


def out_of_sample_r2(scored: DataFrame, windows: DataFrame) -> DataFrame:
    """R2 over a fold's forecast steps, centred on their own mean; -Infinity when flat.

    Only folds and targets with every horizon step present are scored.
    """
    n_steps = windows.where(F.col("phase") == "backtest").select("study_id", "fold_id", "n_forecast")
    agg = scored.groupBy("study_id", "fold_id", "grp").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum((F.col("actual") - F.col("pred_mean")) ** 2).alias("ss_res"),
        (F.var_pop("actual") * F.count(F.lit(1))).alias("ss_tot"),
    ).join(n_steps, ["study_id", "fold_id"]).where(F.col("n") == F.col("n_forecast"))
    r2 = F.when(F.col("ss_tot") <= S.OOS_R2_MIN_SSTOT, F.lit(NEG_INF)).otherwise(
        1 - F.col("ss_res") / F.col("ss_tot")
    )
    return agg.select("study_id", "fold_id", "grp", r2.alias("r2"))


BACKTEST_COLUMNS = [
    "study_id", "fold_id", "train_end", "n_train", "horizon_step", "forecast_month", "grp",
    "actual", "pred_mean", "pred_lower", "pred_upper", "mae", "mape", "rmse", "coverage",
    "r2_A", "r2_B",
]


def backtest_table(scored: DataFrame, r2: DataFrame, windows: DataFrame) -> DataFrame:
    """Scored rows with fold metadata and both fold R2 values on every row."""
    r = r2.groupBy("study_id", "fold_id").agg(
        F.first(F.when(F.col("grp") == "proxy_A", F.col("r2")), ignorenulls=True).alias("r2_A"),
        F.first(F.when(F.col("grp") == "proxy_B", F.col("r2")), ignorenulls=True).alias("r2_B"),
    )
    meta = windows.where(F.col("phase") == "backtest").select(
        "study_id", "fold_id", F.col("train_end"), "n_train"
    )
    return scored.join(meta, ["study_id", "fold_id"]).join(r, ["study_id", "fold_id"], "left").select(*BACKTEST_COLUMNS)


def most_accurate(folds: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Mean error and coverage of every model per study, and the model with the least error.

    ``folds`` has a row per fold, ``tables`` the backtest rows of each model by name. Ties go
    to the model named first; a model without rows has NULLs and can't be the best.
    """
    scores = folds.groupBy("study_id").agg(F.count(F.lit(1)).cast("int").alias("n_folds"))
    ranked = []
    for place, (name, table) in enumerate(tables.items()):
        mape = F.col(f"mape_{name}")
        means = table.groupBy("study_id").agg(
            F.avg("mape").alias(f"mape_{name}"), F.avg("coverage").alias(f"coverage_{name}")
        )
        scores = scores.join(means, "study_id", "left")
        rank = F.struct(mape.alias("mape"), F.lit(place).alias("place"), F.lit(name).alias("name"))
        ranked.append(F.when(mape.isNotNull(), rank))
    return scores.withColumn("best", F.array_min(F.array(*ranked))["name"])


def horizon_summary(table: DataFrame) -> DataFrame:
    return table.groupBy("study_id", "horizon_step", "grp").agg(
        F.count(F.lit(1)).alias("n_folds"),
        F.avg("mae").alias("mean_mae"),
        F.avg("mape").alias("mean_mape"),
        F.avg("rmse").alias("mean_rmse"),
        F.sqrt(F.avg(F.col("mae") * F.col("mae"))).alias("pooled_rmse"),
        F.avg("coverage").alias("mean_coverage"),
    )


def horizon_summary_wide(summary: DataFrame) -> DataFrame:
    """One row per study and step, metrics of ``proxy_A`` suffixed ``_A`` and ``proxy_B`` ``_B``."""
    metrics = ["mean_mae", "mean_mape", "mean_rmse", "mean_coverage"]
    aggs = []
    for g, suffix in (("proxy_A", "A"), ("proxy_B", "B")):
        for m in metrics:
            aggs.append(F.first(F.when(F.col("grp") == g, F.col(m)), ignorenulls=True).alias(f"{m}_{suffix}"))
    return summary.groupBy("study_id", "horizon_step").agg(*aggs)


def fold_r2(table: DataFrame) -> DataFrame:
    r2 = F.when(F.col("grp") == "proxy_A", F.col("r2_A")).otherwise(F.col("r2_B"))
    return table.select("study_id", "fold_id", "grp", "train_end", r2.alias("r2")).dropDuplicates(
        ["study_id", "fold_id", "grp"]
    )


def fold_r2_summary(table: DataFrame) -> DataFrame:
    """Median fold R2 and percentage of folds strictly above 0.70, per study and target.

    NaN counts as failing and as the lowest value; -Infinity counts as lowest too.
    """
    f = fold_r2(table).withColumn(
        "r2o", F.when(F.isnan("r2"), F.lit(NEG_INF)).otherwise(F.col("r2"))
    )
    agg = f.groupBy("study_id", "grp").agg(
        F.count(F.lit(1)).alias("n_folds"),
        F.array_sort(F.collect_list("r2o")).alias("vals"),
        F.avg(F.coalesce(~F.isnan("r2") & (F.col("r2") > S.R2_WARNING), F.lit(False)).cast("double")).alias("share"),
    )
    return agg.select(
        "study_id", "grp", "n_folds", array_median(F.col("vals")).alias("median_r2"),
        (100 * F.col("share")).alias("pct_above"),
    )


def backtest_gates(summary: DataFrame, r2_summary: DataFrame) -> DataFrame:
    """Five advisory checks per study with backtest rows, one row per check."""
    h = summary.groupBy("study_id").agg(
        F.max("mean_mape").alias("max_mape"), F.min("mean_coverage").alias("min_cov")
    )
    r = r2_summary.groupBy("study_id").agg(
        F.min("median_r2").alias("min_median"), F.min("pct_above").alias("min_pct")
    )
    j = h.join(r, "study_id", "left")

    def check(name, severity, observed, failed):
        return F.struct(
            F.lit(name).alias("check"), F.lit(severity).alias("severity"),
            observed.alias("observed"), (~F.coalesce(failed, F.lit(True))).alias("passed"),
        )

    checks = F.array(
        check("mape", "warning", F.col("max_mape"), F.col("max_mape") > S.GATE_MAX_MAPE),
        check("coverage", "warning", F.col("min_cov"), F.col("min_cov") < S.GATE_MIN_COVERAGE),
        check("median_r2_low", "warning", F.col("min_median"), F.col("min_median") < S.GATE_MIN_MEDIAN_R2),
        check("median_r2_negative", "critical", F.col("min_median"), F.col("min_median") < 0),
        check("stability", "warning", F.col("min_pct"), F.col("min_pct") < S.GATE_MIN_PCT_ABOVE),
    )
    return j.select("study_id", F.explode(checks).alias("c")).select(
        "study_id", "c.check", "c.severity", "c.observed", "c.passed"
    )


def report_fold_r2(table: DataFrame) -> DataFrame:
    f = fold_r2(table)
    return f.select("study_id", "fold_id", "grp", "train_end", "r2", r2_grade(F.col("r2")).alias("grade"))


ACTUAL_ROWS_SQL = """
steps AS (
    SELECT f.study_id, f.fold_id, f.train_end, s.series_id, s.proxy_cols, f.forecast_dates,
           unnest(generate_series(1, len(f.forecast_dates))) AS k
    FROM fold_rows f JOIN studies s USING (study_id)
),
targets AS (SELECT *, unnest(list_distinct(proxy_cols)) AS grp FROM steps),
actual_rows AS (
    SELECT t.study_id, t.fold_id, t.train_end, CAST(t.k AS INTEGER) AS horizon_step,
           t.forecast_dates[t.k] AS forecast_month, t.grp, len(t.forecast_dates) AS n_steps,
           CASE t.grp WHEN 'proxy_A' THEN v.proxy_A ELSE v.proxy_B END AS actual
    FROM targets t JOIN valid v ON v.series_id = t.series_id AND v.date = t.forecast_dates[t.k]
    WHERE t.grp IN ('proxy_A', 'proxy_B')
)"""


def _backtest_actuals_sql() -> str:
    from launchlift.operators.panel import with_valid_panel
    from launchlift.operators.windows import PRE_LAUNCH_ROWS_SQL

    return with_valid_panel(PRE_LAUNCH_ROWS_SQL + "," + ACTUAL_ROWS_SQL + """
SELECT study_id, fold_id, horizon_step, forecast_month, grp, actual FROM actual_rows
""")


# Reference SQL (DuckDB, over the delivered tables as views) of the observed target
# values of every fold's forecast months; the test suite compares the Spark result with it.
BACKTEST_ACTUALS_SQL = _backtest_actuals_sql()


def _pred_cte(source: str = "draws_hl", name: str = "pred") -> str:
    from launchlift.operators.sampler_runs import quantile_sql

    lo = quantile_sql("sorted", "(1 - ci_level) / 2")
    hi = quantile_sql("sorted", "(1 + ci_level) / 2")
    return f"""
{name} AS (
    SELECT study_id, phase, window_end, horizon_step, forecast_month, grp, list_avg(draws_hl) AS pred_mean,
           {lo} AS pred_lower, {hi} AS pred_upper
    FROM (SELECT d.*, list_sort(d.draws_hl) AS sorted, s.ci_level FROM {source} d JOIN studies s USING (study_id))
)"""


def _predictive_summary_sql() -> str:
    from launchlift.operators.sampler_runs import draws_sql

    return draws_sql(_pred_cte() + """
SELECT study_id, phase, window_end, horizon_step, grp, pred_mean, pred_lower, pred_upper FROM pred
""")


def _scored_sql(select: str) -> str:
    from launchlift.operators.sampler_runs import draws_sql

    return draws_sql(_pred_cte() + "," + ACTUAL_ROWS_SQL + """,
scored AS (
    SELECT a.study_id, a.fold_id, a.horizon_step, a.grp, a.actual, a.n_steps,
           p.pred_mean, p.pred_lower, p.pred_upper, abs(a.actual - p.pred_mean) AS mae
    FROM pred p JOIN actual_rows a
      ON a.study_id = p.study_id AND a.train_end = p.window_end AND a.horizon_step = p.horizon_step AND a.grp = p.grp
    WHERE p.phase = 'backtest'
)
""" + select)


# Reference SQL (DuckDB, over the delivered tables as views) of the mean and interval
# of every unscaled draw set and of the backtest scores; the test suite compares the
# Spark results with it. Infinite MAPE and R2 are kept.
PREDICTIVE_SUMMARY_SQL = _predictive_summary_sql()

FORECAST_ERRORS_SQL = _scored_sql("""
SELECT study_id, fold_id, horizon_step, grp, mae,
       CASE WHEN abs(actual) <= 1e-6 THEN CAST('Infinity' AS DOUBLE) ELSE 100 * mae / abs(actual) END AS mape,
       sqrt(mae * mae) AS rmse
FROM scored
""")

INTERVAL_COVERAGE_SQL = _scored_sql("""
SELECT study_id, fold_id, horizon_step, grp,
       CAST(coalesce(actual BETWEEN pred_lower AND pred_upper, false) AS INTEGER) AS coverage
FROM scored
""")

OUT_OF_SAMPLE_R2_SQL = _scored_sql("""
, centred AS (
    SELECT *, actual - avg(actual) OVER (PARTITION BY study_id, fold_id, grp) AS dev,
           count(*) OVER (PARTITION BY study_id, fold_id, grp) AS n
    FROM scored
)
SELECT study_id, fold_id, grp,
       CASE WHEN sum(dev * dev) <= 1e-10 THEN CAST('-Infinity' AS DOUBLE)
            ELSE 1 - sum((actual - pred_mean) * (actual - pred_mean)) / sum(dev * dev) END AS r2
FROM centred WHERE n = n_steps
GROUP BY study_id, fold_id, grp
""")


def _backtest_table_sql(select: str) -> str:
    from launchlift.operators.sampler_runs import draws_sql

    return draws_sql("""
usable_runs AS (
    SELECT study_id, phase, window_end FROM latest_runs GROUP BY study_id, phase, window_end HAVING bool_and(usable)
),
bt_draws AS (
    SELECT d.* FROM draws_hl d
    JOIN usable_runs u USING (study_id, phase, window_end)
    JOIN status st ON st.study_id = d.study_id AND st.phase = d.phase AND st.window_end = d.window_end
    WHERE d.phase = 'backtest' AND st.status = 'ok'
),""" + backtest_chain_sql() + select)


def backtest_chain_sql() -> str:
    """CTEs that score the draws of ``bt_draws`` into ``bt_table``, ``horizon`` and ``fold_summary``."""
    return _pred_cte("bt_draws", "bt_pred") + "," + ACTUAL_ROWS_SQL + """,
bt_scored AS (
    SELECT a.study_id, a.fold_id, a.train_end, a.horizon_step, a.forecast_month, a.grp, a.actual, a.n_steps,
           p.pred_mean, p.pred_lower, p.pred_upper, abs(a.actual - p.pred_mean) AS mae
    FROM bt_pred p JOIN actual_rows a
      ON a.study_id = p.study_id AND a.train_end = p.window_end AND a.horizon_step = p.horizon_step AND a.grp = p.grp
),
fold_r2 AS (
    SELECT study_id, fold_id, grp,
           CASE WHEN sum(dev * dev) <= 1e-10 THEN CAST('-Infinity' AS DOUBLE)
                ELSE 1 - sum((actual - pred_mean) * (actual - pred_mean)) / sum(dev * dev) END AS r2
    FROM (
        SELECT *, actual - avg(actual) OVER (PARTITION BY study_id, fold_id, grp) AS dev,
               count(*) OVER (PARTITION BY study_id, fold_id, grp) AS n
        FROM bt_scored
    ) WHERE n = n_steps
    GROUP BY study_id, fold_id, grp
),
bt_table AS (
    SELECT b.study_id, b.fold_id, b.train_end, st.n_train, b.horizon_step, b.forecast_month, b.grp, b.actual,
           b.pred_mean, b.pred_lower, b.pred_upper, b.mae,
           CASE WHEN abs(b.actual) <= 1e-6 THEN CAST('Infinity' AS DOUBLE) ELSE 100 * b.mae / abs(b.actual) END AS mape,
           sqrt(b.mae * b.mae) AS rmse,
           CAST(coalesce(b.actual BETWEEN b.pred_lower AND b.pred_upper, false) AS INTEGER) AS coverage,
           ra.r2 AS r2_A, rb.r2 AS r2_B
    FROM bt_scored b
    JOIN status st ON st.study_id = b.study_id AND st.phase = 'backtest' AND st.window_end = b.train_end
    LEFT JOIN fold_r2 ra ON ra.study_id = b.study_id AND ra.fold_id = b.fold_id AND ra.grp = 'proxy_A'
    LEFT JOIN fold_r2 rb ON rb.study_id = b.study_id AND rb.fold_id = b.fold_id AND rb.grp = 'proxy_B'
),
horizon AS (
    SELECT study_id, horizon_step, grp, count(*) AS n_folds, avg(mae) AS mean_mae, avg(mape) AS mean_mape,
           avg(rmse) AS mean_rmse, sqrt(avg(mae * mae)) AS pooled_rmse, avg(coverage) AS mean_coverage
    FROM bt_table GROUP BY study_id, horizon_step, grp
),
fold_summary AS (
    SELECT study_id, grp, count(*) AS n_folds,
           median(CASE WHEN isnan(r2) THEN CAST('-Infinity' AS DOUBLE) ELSE r2 END) AS median_r2,
           100 * avg(CAST(coalesce(r2 > 0.70 AND NOT isnan(r2), false) AS DOUBLE)) AS pct_above
    FROM (SELECT DISTINCT study_id, fold_id, grp, CASE grp WHEN 'proxy_A' THEN r2_A ELSE r2_B END AS r2 FROM bt_table)
    GROUP BY study_id, grp
)
"""


# Reference SQL (DuckDB, over the delivered tables as views) of the scored backtest of
# delivered draws and its summaries; the test suite compares the Spark results with it.
BACKTEST_TABLE_SQL = _backtest_table_sql("""
SELECT study_id, fold_id, train_end, n_train, horizon_step, forecast_month, grp, actual, pred_mean, pred_lower,
       pred_upper, mae, mape, rmse, coverage, r2_A, r2_B
FROM bt_table
""")

HORIZON_SUMMARY_SQL = _backtest_table_sql("""
SELECT study_id, horizon_step, grp, n_folds, mean_mae, mean_mape, mean_rmse, pooled_rmse, mean_coverage FROM horizon
""")

FOLD_R2_SUMMARY_SQL = _backtest_table_sql("""
SELECT study_id, grp, n_folds, median_r2, pct_above FROM fold_summary
""")

HORIZON_SUMMARY_WIDE_SQL = _backtest_table_sql("""
SELECT study_id, horizon_step,
       any_value(mean_mae) FILTER (WHERE grp = 'proxy_A') AS mean_mae_A,
       any_value(mean_mape) FILTER (WHERE grp = 'proxy_A') AS mean_mape_A,
       any_value(mean_rmse) FILTER (WHERE grp = 'proxy_A') AS mean_rmse_A,
       any_value(mean_coverage) FILTER (WHERE grp = 'proxy_A') AS mean_coverage_A,
       any_value(mean_mae) FILTER (WHERE grp = 'proxy_B') AS mean_mae_B,
       any_value(mean_mape) FILTER (WHERE grp = 'proxy_B') AS mean_mape_B,
       any_value(mean_rmse) FILTER (WHERE grp = 'proxy_B') AS mean_rmse_B,
       any_value(mean_coverage) FILTER (WHERE grp = 'proxy_B') AS mean_coverage_B
FROM horizon GROUP BY study_id, horizon_step
""")

BACKTEST_GATES_SQL = _backtest_table_sql("""
, worst AS (
    SELECT h.study_id, h.max_mape, h.min_cov, r.min_median, r.min_pct
    FROM (SELECT study_id, max(mean_mape) AS max_mape, min(mean_coverage) AS min_cov FROM horizon GROUP BY 1) h
    LEFT JOIN (SELECT study_id, min(median_r2) AS min_median, min(pct_above) AS min_pct FROM fold_summary GROUP BY 1) r
      USING (study_id)
)
SELECT study_id, 'mape' AS "check", 'warning' AS severity, max_mape AS observed, NOT coalesce(max_mape > 15, true) AS passed FROM worst
UNION ALL SELECT study_id, 'coverage', 'warning', min_cov, NOT coalesce(min_cov < 0.70, true) FROM worst
UNION ALL SELECT study_id, 'median_r2_low', 'warning', min_median, NOT coalesce(min_median < 0.70, true) FROM worst
UNION ALL SELECT study_id, 'median_r2_negative', 'critical', min_median, NOT coalesce(min_median < 0, true) FROM worst
UNION ALL SELECT study_id, 'stability', 'warning', min_pct, NOT coalesce(min_pct < 60, true) FROM worst
""")
