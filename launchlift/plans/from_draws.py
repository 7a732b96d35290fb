"""Lift and backtest results from predictive draws.

The same plans serve delivered sampler runs, the deterministic forecaster and the
Bayesian fit: each produces draws in hectolitres per window, horizon step and target
(and, for attribution and diagnostics, fitted values per window, month and target).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchlift.operators import attribution as AT
from launchlift.operators import backtest as BT
from launchlift.operators import fit_quality as FQ
from launchlift.operators import impact as IM
from launchlift.operators import lift as LF
from launchlift.operators import sampler_runs as SR
from launchlift.operators.windows import WINDOW_KEY
from launchlift.plans.context import StudyContext
from launchlift.session import materialize


@dataclass
class ImpactResults:
    lift: DataFrame
    r2: DataFrame
    grades: DataFrame
    residuals: DataFrame
    covariance: DataFrame
    weights: DataFrame
    allocation: DataFrame
    coherence: DataFrame
    table: DataFrame

    @property
    def wide(self) -> DataFrame:
        return IM.impact_wide(self.table)


@dataclass
class BacktestResults:
    summary_draws: DataFrame
    actuals: DataFrame
    scored: DataFrame
    r2: DataFrame
    table: DataFrame

    @property
    def horizon(self) -> DataFrame:
        return BT.horizon_summary(self.table)

    @property
    def horizon_wide(self) -> DataFrame:
        return BT.horizon_summary_wide(self.horizon)

    @property
    def fold_r2(self) -> DataFrame:
        return BT.fold_r2_summary(self.table)

    @property
    def gates(self) -> DataFrame:
        return BT.backtest_gates(self.horizon, self.fold_r2)


def monthly_lift_draws(ctx: StudyContext, draws_hl: DataFrame) -> DataFrame:
    """``study_id, window_end, month, lift`` of ok impact windows: the lift of each draw, in their order."""
    d = draws_hl.join(ctx.ok_windows("impact"), WINDOW_KEY, "left_semi")
    return LF.lift_draws(LF.counterfactual_total(d), LF.portfolio_actuals(ctx.windows, ctx.valid))


def lift_only(ctx: StudyContext, draws_hl: DataFrame) -> DataFrame:
    """Monthly lift of ok impact windows from draws (no attribution or diagnostics)."""
    d = draws_hl.join(ctx.ok_windows("impact"), WINDOW_KEY, "left_semi")
    cf = LF.counterfactual_total(d)
    return LF.lift_summary(cf, LF.portfolio_actuals(ctx.windows, ctx.valid), ctx.studies)


def impact_results(ctx: StudyContext, draws_hl: DataFrame, fitted_hl: DataFrame) -> ImpactResults:
    """Full monthly impact: lift, fit diagnostics, attribution and the impact table."""
    ok = ctx.ok_windows("impact")
    d = draws_hl.join(ok, WINDOW_KEY, "left_semi")
    fit = fitted_hl.where(F.col("phase") == "impact").join(ok, WINDOW_KEY, "left_semi")
    lift = LF.lift_summary(LF.counterfactual_total(d), LF.portfolio_actuals(ctx.windows, ctx.valid), ctx.studies)
    r2 = FQ.in_sample_r2(fit, ctx.windows, ctx.valid)
    grades = FQ.r2_grade(r2)
    res = AT.residuals(fit, ctx.windows, ctx.valid)
    cov = AT.shrunk_covariance(res)
    weights = AT.attribution_weights(cov)
    alloc = AT.allocate_lift(lift, weights, ctx.studies)
    coh = AT.coherence_check(alloc, lift)
    table = IM.impact_table(lift, ctx.windows, coh, grades, alloc, ctx.studies)
    return ImpactResults(lift, r2, grades, res, cov, weights, alloc, coh, table)


def backtest_results(ctx: StudyContext, draws_hl: DataFrame) -> BacktestResults:
    """Backtest rows of ok folds scored against the valid panel."""
    d = draws_hl.where(F.col("phase") == "backtest").join(ctx.ok_windows("backtest"), WINDOW_KEY, "left_semi")
    summary = BT.predictive_summary(d, ctx.studies)
    actuals = BT.backtest_actuals(ctx.windows, ctx.valid)
    scored = BT.scored_rows(summary, actuals)
    r2 = BT.out_of_sample_r2(scored, ctx.windows)
    table = BT.backtest_table(scored, r2, ctx.windows)
    return BacktestResults(summary, actuals, scored, r2, table)


class SamplerRuns:
    """Delivered sampler output reduced to the runs that count, in hectolitres."""

    def __init__(self, ctx: StudyContext, draws: DataFrame, fitted: DataFrame | None = None):
        self.ctx = ctx
        self.runs = materialize(SR.run_summary(draws))
        self.latest = SR.latest_runs(draws, self.runs)
        self.fitted = fitted

    @property
    def draws_hl(self) -> DataFrame:
        return SR.denormalize_draws(self.latest, self.ctx.stats)

    def clean_draws_hl(self) -> DataFrame:
        """Draws of runs whose rows are all usable and finite."""
        good = self.runs.where("run_usable AND run_finite").select(*WINDOW_KEY)
        return self.draws_hl.join(good, WINDOW_KEY, "left_semi")

    @property
    def fitted_hl(self) -> DataFrame:
        return SR.denormalize_fitted(self.fitted, self.runs, self.ctx.stats)

    def impact(self) -> ImpactResults:
        return impact_results(self.ctx, self.clean_draws_hl(), self.fitted_hl)

    def backtest(self) -> BacktestResults:
        good = self.runs.where("run_usable").select(*WINDOW_KEY)
        return backtest_results(self.ctx, self.draws_hl.join(good, WINDOW_KEY, "left_semi"))
