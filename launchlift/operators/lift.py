"""Monthly lift from predictive draws: counterfactual total, lift interval, probability.

Draws of the two targets are summed position by position, so each sum is one joint
draw of the counterfactual total; they are never sorted before summing. Quantiles are
exact, by linear interpolation on the sorted lift draws.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchlift.functions.columns import array_mean, array_quantile, share_above


def portfolio_actuals(windows: DataFrame, valid: DataFrame) -> DataFrame:
    """Observed total of every analysis month that the valid panel holds."""
    w = windows.where(F.col("phase") == "impact").select("study_id", "series_id", "window_end", "month")
    p = valid.select("series_id", F.col("date").alias("month"), F.col("total_portfolio").alias("actual"))
    return w.join(p, ["series_id", "month"]).select("study_id", "window_end", "month", "actual")


def counterfactual_total(draws_hl: DataFrame) -> DataFrame:
    """Per impact window with both targets at step 1: ``vcf[i] = A[i] + B[i]`` and its mean."""
    d = draws_hl.where((F.col("phase") == "impact") & (F.col("horizon_step") == 1))
    pair = d.groupBy("study_id", "window_end", "forecast_month").agg(
        F.first(F.when(F.col("grp") == "proxy_A", F.col("draws_hl")), ignorenulls=True).alias("a"),
        F.first(F.when(F.col("grp") == "proxy_B", F.col("draws_hl")), ignorenulls=True).alias("b"),
    )
    pair = pair.where(F.col("a").isNotNull() & F.col("b").isNotNull() & (F.size("a") == F.size("b")) & (F.size("a") > 0))
    vcf = F.zip_with("a", "b", lambda x, y: x + y)
    return pair.select(
        "study_id", "window_end", F.col("forecast_month").alias("month"), vcf.alias("vcf")
    ).withColumn("vcf_mean", array_mean(F.col("vcf")))


def lift_draws(cf: DataFrame, actuals: DataFrame) -> DataFrame:
    """``cf`` with ``actual`` and ``lift``, the actual minus the counterfactual of each draw, order kept."""
    j = cf.join(actuals.select("study_id", "month", "actual"), ["study_id", "month"])
    return j.withColumn("lift", F.transform("vcf", lambda v: F.col("actual") - v))


def lift_summary(cf: DataFrame, actuals: DataFrame, studies: DataFrame) -> DataFrame:
    """Lift per draw is the actual minus the counterfactual; mean, interval and P(lift > 0).

    The interval is equal-tailed at the study's ``ci_level``.
    """
    j = lift_draws(cf, actuals).join(studies.select("study_id", "ci_level"), "study_id")
    j = j.withColumn("lift", F.array_sort("lift"))
    lo = (1 - F.col("ci_level")) / 2
    hi = (1 + F.col("ci_level")) / 2
    return j.select(
        "study_id",
        "window_end",
        "month",
        F.size("lift").alias("n_draws"),
        array_mean(F.col("lift")).alias("delta_mean"),
        array_quantile(F.col("lift"), lo).alias("delta_lower"),
        array_quantile(F.col("lift"), hi).alias("delta_upper"),
        share_above(F.col("lift"), 0.0).alias("prob_positive"),
        "vcf_mean",
        F.col("actual").alias("actual_mean"),
    )


def placebo_summary(placebo: DataFrame, lift: DataFrame) -> DataFrame:
    """Lift of months before launch, where the true one is zero, beside the mean lift after it.

    ``false_alarm_rate`` is the share of placebo months whose interval excludes zero, and
    ``share_at_least_lift`` that of those with at least the mean lift measured after launch.
    """
    measured = lift.groupBy("study_id").agg(F.avg("delta_mean").alias("measured"))
    alarm = (F.col("delta_lower") > 0) | (F.col("delta_upper") < 0)
    return placebo.join(measured, "study_id", "left").groupBy("study_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_placebo"),
        F.avg("delta_mean").alias("placebo_mean"),
        F.avg(alarm.cast("double")).alias("false_alarm_rate"),
        F.max("measured").alias("lift_mean"),
        F.avg((F.col("delta_mean") >= F.col("measured")).cast("double")).alias("share_at_least_lift"),
    )


def _portfolio_actuals_sql() -> str:
    from launchlift.operators.windows import ROLLING_ROWS_SQL, with_valid_panel

    return with_valid_panel(ROLLING_ROWS_SQL + """
SELECT r.study_id, r.month, v.total_portfolio AS actual
FROM rolling_rows r JOIN valid v ON v.series_id = r.series_id AND v.date = r.month
""")


# Reference SQL (DuckDB, over the delivered tables as views) of the observed total of
# every analysis month; the test suite compares the Spark result with it.
PORTFOLIO_ACTUALS_SQL = _portfolio_actuals_sql()


_COUNTERFACTUAL_CTES = """
pairs AS (
    SELECT study_id, window_end, forecast_month AS month,
           any_value(draws_hl) FILTER (WHERE grp = 'proxy_A') AS a,
           any_value(draws_hl) FILTER (WHERE grp = 'proxy_B') AS b
    FROM draws_hl WHERE phase = 'impact' AND horizon_step = 1
    GROUP BY study_id, window_end, forecast_month
),
cf AS (
    SELECT study_id, window_end, month, list_transform(generate_series(1, len(a)), lambda i: a[i] + b[i]) AS vcf
    FROM pairs WHERE a IS NOT NULL AND b IS NOT NULL AND len(a) = len(b) AND len(a) > 0
)"""


def _counterfactual_sql() -> str:
    from launchlift.operators.sampler_runs import draws_sql

    return draws_sql(_COUNTERFACTUAL_CTES + """
SELECT study_id, month, vcf, list_avg(vcf) AS vcf_mean FROM cf
""")


def _lift_rows_sql() -> str:
    from launchlift.operators.sampler_runs import quantile_sql

    lo = quantile_sql("sorted", "(1 - ci_level) / 2")
    hi = quantile_sql("sorted", "(1 + ci_level) / 2")
    return _COUNTERFACTUAL_CTES + f""",
actuals AS (
    SELECT r.study_id, r.month, v.total_portfolio AS actual
    FROM rolling_rows r JOIN valid v ON v.series_id = r.series_id AND v.date = r.month
),
lifted AS (
    SELECT c.study_id, c.window_end, c.month, c.vcf, a.actual, s.ci_level,
           list_transform(c.vcf, lambda v: a.actual - v) AS lift
    FROM cf c JOIN actuals a USING (study_id, month) JOIN studies s USING (study_id)
),
lift_rows AS (
    SELECT study_id, window_end, month, list_avg(lift) AS delta_mean, {lo} AS delta_lower, {hi} AS delta_upper,
           len(list_filter(lift, lambda x: x > 0)) / len(lift) AS prob_positive,
           list_avg(vcf) AS vcf_mean, actual AS actual_mean
    FROM (SELECT *, list_sort(lift) AS sorted FROM lifted)
)"""


LIFT_ROWS_SQL = _lift_rows_sql()


def _lift_summary_sql() -> str:
    from launchlift.operators.sampler_runs import draws_sql

    return draws_sql(LIFT_ROWS_SQL + """
SELECT study_id, month, delta_mean, delta_lower, delta_upper, prob_positive, vcf_mean, actual_mean FROM lift_rows
""")


# Reference SQL (DuckDB, over the delivered tables as views) of the counterfactual
# total and the monthly lift from delivered draws; the test suite compares the Spark
# results with it.
COUNTERFACTUAL_TOTAL_SQL = _counterfactual_sql()
LIFT_SUMMARY_SQL = _lift_summary_sql()
