"""Delivered forecast-sampler output: choosing the run that counts and unscaling it.

A run is every draw row of one window and ``run_at``; a retried window keeps only its
latest run. Draws stay arrays (one per window, step and target) so their joint pairing
across targets is never lost, and they are unscaled with array transforms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from launchlift.operators.windows import WINDOW_KEY

RUN_KEY = WINDOW_KEY + ["run_at"]


def _row_ok() -> Column:
    finite = ~F.exists("draws", lambda d: F.isnan(d) | d.isNull())
    return F.coalesce((F.col("status") == "ok") & F.col("draws").isNotNull() & finite, F.lit(False))


def run_summary(draws: DataFrame) -> DataFrame:
    """One row per window: its latest run, whether it can be used, and its failure message.

    ``shared`` is true if all rows of the run have the same number of draws, ``run_usable`` if
    they moreover have status ok and no NaN, ``run_finite`` if no draw is infinite. The draws
    themselves aren't shuffled for it.
    """
    n = F.when(F.col("draws").isNotNull(), F.size("draws"))
    finite = F.forall("draws", lambda d: d.isNotNull() & ~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))))
    runs = draws.groupBy(*RUN_KEY).agg(
        F.coalesce((F.min(n) == F.max(n)) & (F.count(n) == F.count(F.lit(1))), F.lit(False)).alias("shared"),
        F.bool_and(_row_ok()).alias("rows_ok"),
        F.bool_and(F.coalesce(finite, F.lit(False))).alias("run_finite"),
        F.max_by("message", F.when(F.col("message").isNotNull(), F.col("draw_set_id"))).alias("message"),
    )
    facts = F.struct("run_at", "shared", (F.col("shared") & F.col("rows_ok")).alias("run_usable"), "run_finite", "message")
    return runs.groupBy(*WINDOW_KEY).agg(F.max_by(facts, "run_at").alias("run")).select(*WINDOW_KEY, "run.*")


def latest_runs(draws: DataFrame, runs: DataFrame | None = None) -> DataFrame:
    """Rows of the latest run of every window, with ``n_draws`` and ``usable``.

    ``usable``: status ok, draws present without NaN, and one draw count shared by all rows of
    the run. ``runs`` is :func:`run_summary` where it's known already.
    """
    runs = (run_summary(draws) if runs is None else runs).select(*RUN_KEY, "shared")
    n = F.when(F.col("draws").isNotNull(), F.size("draws")).cast("int")
    rows = draws.join(runs, RUN_KEY)
    return rows.select(*draws.columns, n.alias("n_draws"), (_row_ok() & F.col("shared")).alias("usable"))


def latest_sampler_runs(draws: DataFrame) -> DataFrame:
    return latest_runs(draws).select(
        "draw_set_id", "study_id", "phase", "window_end", "horizon_step", "forecast_month",
        "grp", "run_at", "n_draws", "usable",
    )


def denormalize_draws(latest: DataFrame, stats: DataFrame) -> DataFrame:
    """Usable draws back in hectolitres: ``draw * sigma + mu`` of the row's target."""
    s = stats.select(*WINDOW_KEY, F.col("variable").alias("grp"), "mu", "sigma")
    u = latest.where("usable").join(s, WINDOW_KEY + ["grp"])
    return u.select(
        *WINDOW_KEY,
        "horizon_step",
        "forecast_month",
        "grp",
        F.transform("draws", lambda d: d * F.col("sigma") + F.col("mu")).alias("draws_hl"),
    )


def counted_fitted(fitted: DataFrame, runs: DataFrame) -> DataFrame:
    """Fitted rows of the run that counts, for runs whose draws are all usable."""
    r = runs.where("run_usable").select(*RUN_KEY)
    f = fitted.dropDuplicates(["study_id", "phase", "window_end", "run_at", "month", "grp"])
    return f.join(r, RUN_KEY, "left_semi")


def denormalize_fitted(fitted: DataFrame, runs: DataFrame, stats: DataFrame) -> DataFrame:
    s = stats.select(*WINDOW_KEY, F.col("variable").alias("grp"), "mu", "sigma")
    f = counted_fitted(fitted, runs).join(s, WINDOW_KEY + ["grp"])
    return f.select(
        *WINDOW_KEY,
        F.col("month").alias("date"),
        "grp",
        (F.col("fitted_norm") * F.col("sigma") + F.col("mu")).alias("fitted"),
    )


# Reference SQL (DuckDB, over the delivered tables as views) of the run that counts
# for every sampled window; the test suite compares the Spark result with it.
LATEST_SAMPLER_RUNS_SQL = """
WITH latest AS (
    SELECT d.*, len(draws) AS n_draws
    FROM sampler_draws d
    WHERE run_at = (SELECT max(run_at) FROM sampler_draws x
                    WHERE x.study_id = d.study_id AND x.phase = d.phase AND x.window_end = d.window_end)
),
runs AS (
    SELECT study_id, phase, window_end, run_at,
           min(n_draws) = max(n_draws) AND count(n_draws) = count(*) AS shared
    FROM latest GROUP BY study_id, phase, window_end, run_at
)
SELECT l.draw_set_id, l.study_id, l.phase, l.window_end, l.horizon_step, l.forecast_month, l.grp, l.run_at,
       CAST(l.n_draws AS INTEGER) AS n_draws,
       coalesce(l.status = 'ok' AND l.draws IS NOT NULL
                AND NOT coalesce(list_bool_or(list_transform(l.draws, lambda v: v IS NULL OR isnan(v))), false)
                AND r.shared, false) AS usable
FROM latest l JOIN runs r USING (study_id, phase, window_end, run_at)
"""


def quantile_sql(sorted_list: str, q: str) -> str:
    """SQL of the interpolated quantile of a sorted list: h = (n - 1) q,
    a[floor h] + (h - floor h) (a[ceil h] - a[floor h]), with 0-based positions."""
    h = f"((len({sorted_list}) - 1) * ({q}))"
    lo = f"{sorted_list}[CAST(floor({h}) AS BIGINT) + 1]"
    hi = f"{sorted_list}[CAST(ceil({h}) AS BIGINT) + 1]"
    return f"({lo} + ({h} - floor({h})) * ({hi} - {lo}))"


def draws_sql(body: str, clean: bool = False) -> str:
    """A query over ``draws_hl``: usable latest draws unscaled with the window statistics.

    With ``clean``, only windows whose status is ok and whose whole latest run is usable
    with finite draws count, and ``fitted_hl`` (see :func:`fitted_sql`) keeps ok windows.
    """
    from launchlift.operators.panel import with_valid_panel
    from launchlift.operators.windows import TRAINING_STATS_SELECT, WINDOW_STATS_SQL, WINDOW_STATUS_SELECT

    keep = "l.usable"
    if clean:
        keep += """ AND (l.study_id, l.phase, l.window_end) IN (SELECT study_id, phase, window_end FROM clean_runs)"""
    return with_valid_panel(WINDOW_STATS_SQL + f""",
stats_long AS ({TRAINING_STATS_SELECT}),
status AS ({WINDOW_STATUS_SELECT}),
latest_runs AS ({LATEST_SAMPLER_RUNS_SQL}),
clean_runs AS (
    SELECT l.study_id, l.phase, l.window_end FROM latest_runs l
    JOIN sampler_draws d USING (draw_set_id)
    JOIN status st ON st.study_id = l.study_id AND st.phase = l.phase AND st.window_end = l.window_end
    WHERE st.status = 'ok'
    GROUP BY l.study_id, l.phase, l.window_end
    HAVING bool_and(l.usable AND coalesce(list_bool_and(list_transform(d.draws, lambda v: isfinite(v))), true))
),
draws_hl AS (
    SELECT l.study_id, l.phase, l.window_end, l.horizon_step, l.forecast_month, l.grp,
           list_transform(d.draws, lambda v: v * s.sigma + s.mu) AS draws_hl
    FROM latest_runs l
    JOIN sampler_draws d USING (draw_set_id)
    JOIN stats_long s ON s.study_id = l.study_id AND s.phase = l.phase AND s.window_end = l.window_end
                     AND s.variable = l.grp
    WHERE {keep}
),
{body}""")


# Reference SQL (DuckDB, over the delivered tables as views) of delivered draws in
# hectolitres; the test suite compares the Spark result with it.
DENORMALIZE_DRAWS_SQL = draws_sql("""
unscaled AS (SELECT * FROM draws_hl)
SELECT study_id, phase, window_end, horizon_step, forecast_month, grp, draws_hl FROM unscaled
""")


FITTED_ROWS_SQL = """
run_ok AS (
    SELECT study_id, phase, window_end, run_at FROM latest_runs
    GROUP BY study_id, phase, window_end, run_at HAVING bool_and(usable)
),
fitted_rows AS (
    SELECT DISTINCT f.study_id, f.phase, f.window_end, f.month AS date, f.grp, f.fitted_norm
    FROM sampler_fitted f JOIN run_ok r USING (study_id, phase, window_end, run_at)
),
fitted_hl AS (
    SELECT r.study_id, r.phase, r.window_end, r.date, r.grp, r.fitted_norm * s.sigma + s.mu AS fitted
    FROM fitted_rows r JOIN stats_long s
      ON s.study_id = r.study_id AND s.phase = r.phase AND s.window_end = r.window_end AND s.variable = r.grp
)"""


def fitted_sql(body: str, clean: bool = False) -> str:
    """A query over ``fitted_hl``: fitted values of usable latest runs in hectolitres."""
    fitted = FITTED_ROWS_SQL
    if clean:
        fitted = fitted.replace(
            "FROM sampler_fitted f JOIN run_ok r USING (study_id, phase, window_end, run_at)",
            "FROM sampler_fitted f JOIN run_ok r USING (study_id, phase, window_end, run_at)\n"
            "    JOIN status st ON st.study_id = f.study_id AND st.phase = f.phase AND st.window_end = f.window_end\n"
            "    WHERE st.status = 'ok' AND f.phase = 'impact'",
        )
    return draws_sql(fitted + "," + body, clean)


DENORMALIZE_FITTED_SQL = fitted_sql("""
unscaled_fits AS (SELECT * FROM fitted_hl)
SELECT study_id, phase, window_end, date, grp, fitted FROM unscaled_fits
""")

RUN_STATUS_SQL = draws_sql("""
run_summary AS (
    SELECT l.study_id, l.phase, l.window_end, bool_and(l.usable) AS all_usable,
           arg_max(d.message, d.draw_set_id) FILTER (WHERE d.message IS NOT NULL) AS message
    FROM latest_runs l JOIN sampler_draws d USING (draw_set_id)
    GROUP BY l.study_id, l.phase, l.window_end
),
outcomes AS (
    SELECT st.study_id, st.phase, st.window_end, r.message,
           CASE WHEN st.status <> 'ok' THEN st.status WHEN r.study_id IS NULL THEN 'not_run'
                WHEN NOT r.all_usable THEN 'failed' ELSE 'fitted' END AS outcome
    FROM status st LEFT JOIN run_summary r
      ON r.study_id = st.study_id AND r.phase = st.phase AND r.window_end = st.window_end
)
SELECT study_id, phase, window_end, outcome, CASE WHEN outcome = 'failed' THEN message END AS message FROM outcomes
""")
