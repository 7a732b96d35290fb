"""Monthly lift of studies with any number of targets, from delivered draws or the Bayesian fit."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchlift.functions.columns import chains_rhat
from launchlift.operators import bayes_fit as BF
from launchlift.operators import lift as LF
from launchlift.operators import sampler_runs as SR
from launchlift.operators import targets as TG
from launchlift.operators.mixing import MAX_RHAT
from launchlift.operators.windows import WINDOW_KEY
from launchlift.session import materialize


def impact_windows(panel: DataFrame, studies: DataFrame) -> DataFrame:
    return materialize(TG.impact_windows(TG.study_series(panel, studies)))


def lift_draws(windows: DataFrame, draws: DataFrame) -> DataFrame:
    return LF.lift_draws(TG.counterfactual(windows, draws), TG.actuals(windows))


def lift_by_product(windows: DataFrame, studies: DataFrame, draws: DataFrame, fitted: DataFrame) -> DataFrame:
    """One row per study, month and product; ``draws`` and ``fitted`` are standardised."""
    lift = LF.lift_summary(TG.counterfactual(windows, draws), TG.actuals(windows), studies)
    return TG.product_lift(lift, TG.attribute(windows, fitted), studies)


def from_delivered_draws(panel: DataFrame, studies: DataFrame, draws: DataFrame, fitted: DataFrame) -> DataFrame:
    """Lift from the latest impact run of every window, where all its draws are finite."""
    draws, fitted = draws.where("phase = 'impact'"), fitted.where("phase = 'impact'")
    runs = materialize(SR.run_summary(draws))
    good = runs.where("run_usable AND run_finite")
    own = SR.latest_runs(draws, good).where("horizon_step = 1")
    fits = SR.counted_fitted(fitted, good).withColumnsRenamed({"month": "date", "fitted_norm": "value"})
    return lift_by_product(impact_windows(panel, studies), studies, own, fits)


@dataclass
class FittedLift:
    """Lift by product from the Bayesian fit, and what became of every window."""

    table: DataFrame
    windows: DataFrame


def bayesian_fit(windows: DataFrame, seed: int = 0) -> DataFrame:
    """Joint fit of all targets of every ok window of :func:`launchlift.operators.targets.fit_ready`."""
    rows = BF.with_seed(TG.model_rows(windows), seed)
    parallelism = windows.sparkSession.sparkContext.defaultParallelism
    return materialize(BF.fit_windows(rows, windows.where("status = 'ok'"), parallelism))


def outcomes(windows: DataFrame, fit: DataFrame) -> DataFrame:
    """What became of every window: the reason it was skipped, ``failed`` with its message, or ``fitted``."""
    status = fit.where("kind = 'status'").select(*WINDOW_KEY, "message")
    outcome = F.when(F.col("status") != "ok", F.col("status")).when(F.col("message") == "ok", "fitted").otherwise("failed")
    found = windows.select(*WINDOW_KEY, "month", "status").join(status, WINDOW_KEY, "left")
    return found.select("study_id", "window_end", "month", outcome.alias("outcome"), F.when(outcome == "failed", F.col("message")).alias("message"))


def from_bayesian_fit(panel: DataFrame, studies: DataFrame, seed: int = 0) -> FittedLift:
    """Fit all targets of each window jointly. R-hat compares the chains' draws of the month's lift."""
    windows = impact_windows(panel, studies)
    fit = bayesian_fit(windows, seed)
    draws = fit.where("kind = 'draws'")
    rhat = lift_draws(windows, draws).select("study_id", "window_end", chains_rhat(F.col("lift"), BF.CHAINS).alias("rhat"))
    rhat = materialize(rhat.withColumn("converged", ~F.isnan("rhat") & (F.col("rhat") <= MAX_RHAT)))
    table = lift_by_product(windows, studies, draws, fit.where("kind = 'fitted'")).join(rhat, ["study_id", "window_end"])
    report = outcomes(windows, fit).join(rhat, ["study_id", "window_end"], "left").drop("window_end")
    return FittedLift(table, report)


def cumulative_lift(valid: DataFrame, studies: DataFrame, seed: int = 0) -> FittedLift:
    """Total added since each launch, by month, against a baseline fitted to the months before it alone."""
    windows = materialize(TG.launch_windows(TG.wide_series(valid, studies)))
    fit = bayesian_fit(windows, seed)
    totals = TG.accumulated(TG.counterfactual(windows, fit.where("kind = 'draws'")))
    so_far = TG.actuals(windows).select("study_id", "month", F.col("actual_so_far").alias("actual"))
    return FittedLift(LF.lift_summary(totals, so_far, studies), outcomes(windows, fit).drop("window_end", "month"))
