"""Runnable jobs: each takes a SparkSession and the folder of the input tables.

Every job reads the study's own tables with declared schemas, runs its plan on Spark
and returns a DataFrame with a fixed column order. Jobs that persist results write to
``launchlift.output.dir`` or a folder under the session's checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from launchlift import settings as S
from launchlift.operators import attribution as AT
from launchlift.operators import backtest as BT
from launchlift.operators import controls as CT
from launchlift.operators import forecast as FC
from launchlift.operators import impact as IM
from launchlift.operators import lift as LF
from launchlift.operators import markets as MK
from launchlift.operators import members as MB
from launchlift.operators import mixing as MX
from launchlift.operators import panel as P
from launchlift.operators import reports as RP
from launchlift.operators import sampler_runs as SR
from launchlift.operators import scaling as SC
from launchlift.operators import studies as ST
from launchlift.operators import windows as W
from launchlift.plans import forecasters as FM
from launchlift.plans import from_draws as FD
from launchlift.plans import many_targets as MT
from launchlift.plans.bayes import BayesianRun
from launchlift.plans.context import StudyContext
from launchlift.session import materialize, output_dir
from launchlift.sources import sinks
from launchlift.sources.tables import read_panel_csv, read_table


def _ctx(spark: SparkSession, root: str, phases=("backtest", "impact")) -> StudyContext:
    return StudyContext(read_table(spark, root, "monthly_panel"), read_table(spark, root, "studies"), phases=phases)


def _sampler(spark: SparkSession, root: str) -> FD.SamplerRuns:
    ctx = _ctx(spark, root)
    return FD.SamplerRuns(ctx, read_table(spark, root, "sampler_draws"), read_table(spark, root, "sampler_fitted"))


# ---- panel validation -------------------------------------------------------------------


def prepare_panel(spark, root):
    """Clean, chronologically indexed rows of every series that passes all panel checks."""
    return _ctx(spark, root).valid


def panel_issues(spark, root):
    """Every data-quality finding of the delivered panel, per series, rule and subject."""
    return _ctx(spark, root).issues


def missing_months(spark, root):
    """Month starts absent between each series' first and last observed month start."""
    return P.missing_months(_ctx(spark, root).parsed)


def off_grid_dates(spark, root):
    """Observed dates that are not the first of a month, with the rows carrying them."""
    return P.off_grid_dates(_ctx(spark, root).parsed)


def first_calendar_issues(spark, root):
    """The five earliest missing months and off-grid dates of each series."""
    return P.first_calendar_issues(_ctx(spark, root).parsed)


def variance_screen(spark, root):
    """Sample standard deviation of each proxy and the control per series, flagging flat ones."""
    return P.variance_screen(_ctx(spark, root).parsed)


def panel_profile(spark, root):
    """Row count and first and last month of every validated series."""
    return P.panel_profile(_ctx(spark, root).valid)


def chronological_index(spark, root):
    """Months of every valid series numbered from zero in date order."""
    return P.chronological_index(_ctx(spark, root).valid)


def ingest_panel(spark, root, out: str | None = None):
    """Validate the delivered panel and write the valid panel and its issues.

    A missing required column fails before anything is written. A rerun makes a new version
    current rather than appending.
    """
    return _ingest(spark, read_table(spark, root, "monthly_panel"), out or output_dir(spark, "ingest_panel"))


def panel_from_csv(spark, path: str, out: str | None = None, strict: bool = False):
    """Load a panel from the CSV files under ``path``, validate it and write it with its issues.

    With ``strict``, a rejected series stops the job before anything is written.
    """
    return _ingest(spark, read_panel_csv(spark, path), out or output_dir(spark, "panel_from_csv"), strict)


def _ingest(spark, panel: DataFrame, out: str, strict: bool = False) -> DataFrame:
    ctx = StudyContext(panel, None)
    issues = materialize(ctx.issues)
    if strict:
        rejected = P.rejected_series(issues).orderBy("series_id").limit(20).collect()
        if rejected:
            raise ValueError(f"rejected series (the first 20): {[r['series_id'] for r in rejected]}")
    valid = P.prepare_panel(ctx.parsed, issues)
    rejected = ctx.parsed.join(P.rejected_series(issues), "series_id", "left_semi")
    with sinks.new_version(spark, out) as version:
        sinks.write_table(issues, f"{version}/issues")
        sinks.write_table(valid, f"{version}/valid_panel")
        sinks.write_table(rejected, f"{version}/rejected_rows")
    return spark.read.schema(valid.schema).parquet(f"{version}/valid_panel").select(
        "series_id", "date", "proxy_A", "proxy_B", "control_market", "total_portfolio"
    )


# ---- studies and windows ----------------------------------------------------------------


def validate_studies(spark, root):
    """First failing configuration check of every study, NULL when it is usable."""
    ctx = _ctx(spark, root)
    return ST.validate_studies(ctx.studies, ctx.valid)


def proxies_long(spark, root):
    """One row per study, month and configured target of the valid panel."""
    ctx = _ctx(spark, root)
    return ST.proxies_long(ctx.studies, ctx.valid)


def pre_launch(spark, root):
    """Pre-launch months of every study and whether they suffice for a backtest."""
    ctx = _ctx(spark, root)
    return ST.pre_launch(ctx.studies, ctx.valid)


def baseline_precondition(spark, root):
    """How close the pre-launch total is to the sum of both proxies, per study."""
    ctx = _ctx(spark, root)
    return ST.baseline_precondition(ctx.studies, ctx.valid)


def backtest_folds(spark, root):
    """Expanding walk-forward folds before launch for every study."""
    ctx = _ctx(spark, root)
    return W.backtest_folds(ctx.studies, ctx.valid)


def incomplete_folds(spark, root):
    """Candidate folds whose forecast months are not all pre-launch panel months."""
    ctx = _ctx(spark, root)
    return W.incomplete_folds(ctx.studies, ctx.valid)


def rolling_windows(spark, root):
    """Rolling training window of every analysis month of every study."""
    ctx = _ctx(spark, root)
    return W.rolling_windows(ctx.studies, ctx.valid)


def seasonal_trim(spark, root):
    """Months kept for the fit in every window: whole seasons minus one."""
    return W.seasonal_trim(_ctx(spark, root).windows)


def rolling_training_rows(spark, root):
    """Training rows of every rolling window, flagged when kept for the fit."""
    ctx = _ctx(spark, root)
    return W.rolling_training_rows(ctx.windows, ctx.valid)


def fold_training_rows(spark, root):
    """Training rows of every backtest fold, flagged when kept for the fit."""
    ctx = _ctx(spark, root)
    return W.fold_training_rows(ctx.windows, ctx.valid)


def training_stats(spark, root):
    """Mean and sample deviation of each target and the regressor per window."""
    return _ctx(spark, root).stats


def control_fallback(spark, root):
    """Regressor of every window month: the control, or the proxies' mean when it is flat."""
    return SC.control_fallback(_ctx(spark, root).scaled)


def zscore(spark, root):
    """Targets and regressor of every window standardised with its training statistics."""
    return SC.zscore(_ctx(spark, root).scaled)


def window_status(spark, root):
    """Whether every window can be fitted, and otherwise the first reason."""
    return SC.window_status(_ctx(spark, root).facts)


def window_inputs_export(spark, root):
    """Model-ready scaled rows of every fittable window."""
    return SC.window_inputs(_ctx(spark, root).scaled)


# ---- delivered sampler output -------------------------------------------------------------


def latest_sampler_runs(spark, root):
    """Rows of the run that counts for every window sampled by the external sampler."""
    return SR.latest_sampler_runs(read_table(spark, root, "sampler_draws"))


def denormalize_draws(spark, root):
    """Delivered predictive draws in hectolitres."""
    return _sampler(spark, root).draws_hl


def denormalize_fitted(spark, root):
    """Delivered in-sample fitted values in hectolitres."""
    return _sampler(spark, root).fitted_hl


def _outcomes(sr: FD.SamplerRuns) -> DataFrame:
    f = sr.ctx.facts.select(*W.WINDOW_KEY, "status")
    j = f.join(sr.runs, W.WINDOW_KEY, "left")
    outcome = (
        F.when(F.col("status") != "ok", F.col("status"))
        .when(F.col("run_at").isNull(), F.lit("not_run"))
        .when(~F.col("run_usable"), F.lit("failed"))
        .otherwise(F.lit("fitted"))
    )
    return j.select(
        *W.WINDOW_KEY, outcome.alias("outcome"),
        F.when(outcome == "failed", F.col("message")).alias("message"),
    )


def run_status(spark, root):
    """Outcome of every window: status before the fit, or fitted, failed, not run."""
    return _outcomes(_sampler(spark, root))


def window_diagnostics(spark, root):
    """Effective sample size and split R-hat of the lift draws of every usable impact window."""
    ctx = _ctx(spark, root)
    sr = FD.SamplerRuns(ctx, read_table(spark, root, "sampler_chains"))
    usable = sr.runs.where("run_usable").join(ctx.ok_windows("impact"), W.WINDOW_KEY, "left_semi")
    draws = sr.draws_hl.join(usable, W.WINDOW_KEY, "left_semi")
    return MX.window_diagnostics(
        LF.lift_draws(LF.counterfactual_total(draws), LF.portfolio_actuals(ctx.windows, ctx.valid))
    )


def predictive_summary(spark, root):
    """Mean and equal-tailed interval of every unscaled draw set."""
    sr = _sampler(spark, root)
    return BT.predictive_summary(sr.draws_hl, sr.ctx.studies).drop("forecast_month")


def backtest_actuals(spark, root):
    """Observed target values of every fold's forecast months."""
    ctx = _ctx(spark, root)
    return BT.backtest_actuals(ctx.windows, ctx.valid).drop("window_end")


def _scored(spark, root):
    sr = _sampler(spark, root)
    summary = BT.predictive_summary(sr.draws_hl, sr.ctx.studies)
    return sr, BT.scored_rows(summary, BT.backtest_actuals(sr.ctx.windows, sr.ctx.valid))


def forecast_errors(spark, root):
    """Absolute, percentage and root squared error of every backtest forecast."""
    return BT.forecast_errors(_scored(spark, root)[1])


def interval_coverage(spark, root):
    """Whether every backtest actual lies inside its interval."""
    return BT.interval_coverage(_scored(spark, root)[1])


def out_of_sample_r2(spark, root):
    """Out-of-sample R2 of every fold and target over its forecast steps."""
    sr, scored = _scored(spark, root)
    return BT.out_of_sample_r2(scored, sr.ctx.windows)


def score_backtest_draws(spark, root, out: str | None = None):
    """Scored backtest rows of every study from the delivered draws.

    Also writes them as CSV per study, and the outcome of every fold, skipped and failed ones included.
    """
    sr = _sampler(spark, root)
    table = materialize(sr.backtest().table)
    out = out or output_dir(spark, "score_backtest_draws")
    sinks.write_csv(table, f"{out}/backtest_csv", partition_by=["study_id"])
    sinks.write_table(_outcomes(sr).where(F.col("phase") == "backtest"), f"{out}/run_status")
    return table


def backtest_table(spark, root):
    """Backtest rows with fold metadata, scores and both fold R2 values."""
    return _sampler(spark, root).backtest().table


def horizon_summary(spark, root):
    """Mean backtest accuracy per study, horizon step and target."""
    return _sampler(spark, root).backtest().horizon


def horizon_summary_wide(spark, root):
    """Horizon summary with both targets side by side."""
    return _sampler(spark, root).backtest().horizon_wide


def fold_r2_summary(spark, root):
    """Median fold R2 and share of folds above 0.70 per study and target."""
    return _sampler(spark, root).backtest().fold_r2


def backtest_gates(spark, root):
    """Advisory backtest checks per study, one row per check."""
    return _sampler(spark, root).backtest().gates


def report_backtest_fit(spark, root):
    """Table behind the backtest fit chart."""
    return RP.report_backtest_fit(backtest_table(spark, root))


def report_mape(spark, root):
    """Table behind the error-by-horizon chart."""
    return RP.report_mape(horizon_summary(spark, root))


def report_coverage(spark, root):
    """Table behind the coverage chart."""
    sr = _sampler(spark, root)
    return RP.report_coverage(sr.backtest().horizon, sr.ctx.studies)


def report_fold_r2(spark, root):
    """Table behind the R2-over-folds chart."""
    return RP.report_fold_r2(backtest_table(spark, root))


def export_backtest_csv(spark, root, out: str | None = None):
    """Backtest rows written as CSV, one folder per study, and read back."""
    table = backtest_table(spark, root)
    with sinks.new_version(spark, out or output_dir(spark, "backtest_csv")) as version:
        sinks.write_csv(table, version, partition_by=["study_id"])
    back = sinks.read_csv(spark, version, table.schema)
    return back.select(*BT.BACKTEST_COLUMNS)


# ---- lift from delivered draws ------------------------------------------------------------


def portfolio_actuals(spark, root):
    """Observed total of every analysis month of every study."""
    ctx = _ctx(spark, root)
    return LF.portfolio_actuals(ctx.windows, ctx.valid).drop("window_end")


def counterfactual_total(spark, root):
    """Counterfactual total per joint draw of every impact window."""
    return LF.counterfactual_total(_sampler(spark, root).draws_hl).drop("window_end")


def lift_summary(spark, root):
    """Monthly lift: mean, interval and probability of being positive."""
    sr = _sampler(spark, root)
    cf = LF.counterfactual_total(sr.draws_hl)
    return LF.lift_summary(cf, LF.portfolio_actuals(sr.ctx.windows, sr.ctx.valid), sr.ctx.studies).drop(
        "window_end", "n_draws"
    )


def _impact(spark, root) -> FD.ImpactResults:
    return _sampler(spark, root).impact()


def in_sample_r2(spark, root):
    """In-sample R2 of every fitted window and target."""
    sr = _sampler(spark, root)
    from launchlift.operators import fit_quality as FQ

    return FQ.in_sample_r2(sr.fitted_hl, sr.ctx.windows, sr.ctx.valid)


def r2_grade(spark, root):
    """Grade of every in-sample R2 and whether all targets of the window pass."""
    from launchlift.operators import fit_quality as FQ

    sr = _sampler(spark, root)
    return FQ.r2_grade(FQ.in_sample_r2(sr.fitted_hl, sr.ctx.windows, sr.ctx.valid))


def residuals(spark, root):
    """In-sample residuals of both targets over every impact window."""
    sr = _sampler(spark, root)
    return AT.residuals(sr.fitted_hl, sr.ctx.windows, sr.ctx.valid)


def shrunk_covariance(spark, root):
    """Ledoit-Wolf shrunk covariance of the residuals of every impact window."""
    return AT.shrunk_covariance(residuals(spark, root))


def attribution_weights(spark, root):
    """Minimum-variance split weights of the two targets per impact window."""
    return AT.attribution_weights(shrunk_covariance(spark, root))


def _lift_and_weights(spark, root):
    sr = _sampler(spark, root)
    cf = LF.counterfactual_total(sr.draws_hl)
    lift = LF.lift_summary(cf, LF.portfolio_actuals(sr.ctx.windows, sr.ctx.valid), sr.ctx.studies)
    weights = AT.attribution_weights(AT.shrunk_covariance(AT.residuals(sr.fitted_hl, sr.ctx.windows, sr.ctx.valid)))
    return sr, lift, weights


def allocate_lift(spark, root):
    """Each new product's share of the month's mean lift."""
    sr, lift, weights = _lift_and_weights(spark, root)
    return AT.allocate_lift(lift, weights, sr.ctx.studies).drop("window_end")


def coherence_check(spark, root):
    """Whether product lifts add up to the month's mean lift."""
    sr, lift, weights = _lift_and_weights(spark, root)
    return AT.coherence_check(AT.allocate_lift(lift, weights, sr.ctx.studies), lift)


def impact_table(spark, root):
    """One row per study and month with lift, attribution and diagnostics as arrays."""
    from launchlift.operators.impact import IMPACT_COLUMNS

    return _impact(spark, root).table.select(*IMPACT_COLUMNS)


def impact_wide(spark, root):
    """The impact table with one column per product and target."""
    return _impact(spark, root).wide


def lift_from_draws(spark, root, out: str | None = None):
    """Monthly lift rows from delivered draws.

    Writes the impact table, its flat CSV, and ``set_aside``: studies without any month of lift.
    """
    sr = _sampler(spark, root)
    table = materialize(sr.impact().table)
    wide = IM.impact_wide(table)
    out = out or output_dir(spark, "lift_from_draws")
    sinks.write_table(table, f"{out}/impact_table", partition_by=["study_id"])
    sinks.write_csv(wide, f"{out}/impact_csv", partition_by=["study_id"])
    sinks.write_table(
        sr.ctx.studies.select("study_id", "series_id").join(table, "study_id", "left_anti"), f"{out}/set_aside"
    )
    return wide


def export_impact_csv(spark, root, out: str | None = None):
    """Flat impact rows written as CSV per study and read back, month ascending."""
    wide = _impact(spark, root).wide
    with sinks.new_version(spark, out or output_dir(spark, "impact_csv")) as version:
        sinks.write_csv(wide, version, partition_by=["study_id"])
    back = sinks.read_csv(spark, version, wide.schema)
    from launchlift.operators.impact import WIDE_COLUMNS

    return back.select(*WIDE_COLUMNS).orderBy("study_id", "month")


def report_lift(spark, root):
    """Table behind the lift chart."""
    return RP.report_lift(_impact(spark, root).table)


def report_attribution(spark, root):
    """Table behind the stacked attribution chart."""
    imp = _impact(spark, root)
    return RP.report_attribution(imp.allocation, imp.table)


def report_fit_quality(spark, root):
    """Table behind the fit diagnostics chart."""
    imp = _impact(spark, root)
    return RP.report_fit_quality(imp.table, imp.grades)


def _impact_of_month(spark, root, month: dt.date) -> FD.ImpactResults:
    """Impact of one analysis month alone: only its windows are built and only its draws are read."""
    this = F.lit(month)
    studies = read_table(spark, root, "studies").where(
        this.between(F.col("first_analysis_month"), F.col("latest_analysis_month"))
    )
    studies = studies.withColumn("first_analysis_month", this).withColumn("latest_analysis_month", this)
    ctx = StudyContext(read_table(spark, root, "monthly_panel"), studies)
    of_month = (F.col("phase") == "impact") & (F.col("window_end") == F.add_months(this, -1))
    draws, fitted = (read_table(spark, root, t).where(of_month) for t in ("sampler_draws", "sampler_fitted"))
    return FD.SamplerRuns(ctx, draws, fitted).impact()


def monthly_lift_refresh(spark, root, month: dt.date | None = None, table: str | None = None):
    """Recompute one analysis month of every study and replace it in the impact table.

    The impact table is partitioned by month; the refresh replaces exactly month M's
    partition, so a rerun or a rerun after a stop leaves the same table. A table that isn't
    there yet, or whose first write was stopped, is written with all months. Without an
    explicit month, M is the latest analysis month with delivered impact draws.
    """
    cols = IM.WIDE_COLUMNS
    if month is None:
        draws = read_table(spark, root, "sampler_draws").where(F.col("phase") == "impact")
        month = draws.agg(F.max("forecast_month")).first()[0]
    table = table or output_dir(spark, "impact_by_month")
    if month is None or not sinks.is_finished(spark, table):
        rows = _impact(spark, root).wide.select(*cols)
        sinks.write_table(rows, table, partition_by=["month"])
    else:
        rows = _impact_of_month(spark, root, month).wide.select(*cols)
        sinks.replace_partition(rows, table, "month", month.isoformat())
    return spark.read.schema(rows.schema).parquet(table).where(F.col("month") == F.lit(month)).select(*cols)


# ---- deterministic forecaster -------------------------------------------------------------


def deterministic_forecast(spark, root):
    """Point forecasts and residual-based joint draws of the least-squares stand-in forecaster."""
    return FC.deterministic_forecast(_ctx(spark, root).scaled)


def deterministic_lift(spark, root):
    """Monthly lift of every study with the stand-in forecaster."""
    ctx = _ctx(spark, root, ("impact",))
    lift = FD.lift_only(ctx, FM.deterministic(ctx))
    return lift.select("study_id", "month", "n_draws", "delta_mean", "delta_lower", "delta_upper",
                       "prob_positive", "vcf_mean", "actual_mean")


def deterministic_backtest(spark, root):
    """Walk-forward backtest of every study with the stand-in forecaster."""
    ctx = _ctx(spark, root, ("backtest",))
    bt = FD.backtest_results(ctx, FM.deterministic(ctx))
    return bt.table.select("study_id", "fold_id", "horizon_step", "grp", "actual", "pred_mean", "pred_lower",
                           "pred_upper", "mae", "mape", "rmse", "coverage", "r2_A", "r2_B")


def placebo_lift(spark, root, model: FM.Forecaster = FM.deterministic):
    """Lift of the months before launch, where the true lift is zero, beside the lift after it."""
    ctx = _ctx(spark, root, ("impact",))
    before = StudyContext(None, ST.placebo_studies(ctx.studies, ctx.valid), ctx.valid, ("impact",))
    return LF.placebo_summary(FD.lift_only(before, model(before)), FD.lift_only(ctx, model(ctx)))


def compare_forecasters(ctx: StudyContext, models: dict[str, FM.Forecaster]) -> DataFrame:
    """Backtest every model on every study of ``ctx`` and name the most accurate."""
    tables = {name: FD.backtest_results(ctx, model(ctx)).table for name, model in models.items()}
    return BT.most_accurate(ctx.ok_windows("backtest"), tables)


def choose_forecaster(spark, root, own: dict[str, FM.Forecaster] | None = None):
    """The most accurate model of every study, out of the built-in ones and the caller's ``own``."""
    built_in = {"bayesian": FM.bayesian, "deterministic": FM.deterministic}
    return compare_forecasters(_ctx(spark, root, ("backtest",)), built_in | (own or {"naive": FM.seasonal_naive}))


# ---- member sales --------------------------------------------------------------------------


def dedupe_member_sales(spark, root):
    """One current version of every delivered sales line."""
    return MB.dedupe_member_sales(read_table(spark, root, "member_sales"))


def ingest_member_sales(spark, root, out: str | None = None):
    """Current lines split into clean lines and a quarantine with a reason per line."""
    current = MB.dedupe_member_sales(read_table(spark, root, "member_sales"))
    classified = materialize(
        MB.classify_lines(current, read_table(spark, root, "products"), read_table(spark, root, "markets"))
    )
    out = out or output_dir(spark, "member_lines")
    clean = MB.clean_lines(classified)
    sinks.write_table(clean, f"{out}/clean_lines")
    sinks.write_table(MB.quarantined_lines(classified), f"{out}/quarantine")
    return spark.read.schema(clean.schema).parquet(f"{out}/clean_lines").select(*MB.LINE_COLUMNS)


def latest_portfolio_totals(spark, root, table: str | None = None):
    """Restatements applied by a keyed upsert into a current-totals table."""
    totals = read_table(spark, root, "portfolio_totals")
    table = table or output_dir(spark, "current_totals")
    sinks.upsert_latest(spark, MB.latest_portfolio_totals(totals), table,
                        key=["market_id", "month"], order=["revision", "reported_at", "total_hl"], partition_col="month")
    from launchlift.sources.tables import PORTFOLIO_TOTALS_SCHEMA

    return spark.read.schema(PORTFOLIO_TOTALS_SCHEMA).parquet(table).select(*PORTFOLIO_TOTALS_SCHEMA.names)


def _member_inputs(spark, root, before: dt.datetime | None = None):
    sales, totals = read_table(spark, root, "member_sales"), read_table(spark, root, "portfolio_totals")
    if before:
        then = F.lit(str(before)).cast("timestamp")
        sales, totals = sales.where(F.col("loaded_at") < then), totals.where(F.col("reported_at") < then)
    return MB.dedupe_member_sales(sales), read_table(spark, root, "products"), read_table(spark, root, "markets"), totals


def build_member_panel(spark, root, before: dt.datetime | None = None):
    """Monthly study panel of every exposed or national market, if asked from what was known ``before``."""
    return MB.build_member_panel(*_member_inputs(spark, root, before))


def approx_proxy_medians(spark, root):
    """Member panel medians by approximate percentiles, for very large member tables."""
    return MB.approx_member_panel(*_member_inputs(spark, root)).select(
        "market_id", "date", "proxy_A", "proxy_B", "control_market"
    )


def default_studies(spark: SparkSession, series: DataFrame, settings: S.StudySettings = S.StudySettings()) -> DataFrame:
    """One study per series with the given settings; ``study_id`` equals ``series_id``."""
    def lit_date(d):
        return F.lit(d).cast("date")

    return series.select(
        F.col("series_id").alias("study_id"), "series_id",
        lit_date(settings.launch_date).alias("launch_date"),
        lit_date(settings.first_analysis_month).alias("first_analysis_month"),
        lit_date(settings.latest_analysis_month).alias("latest_analysis_month"),
        F.lit(settings.training_years).alias("training_years"),
        F.lit(settings.n_seasons).alias("n_seasons"),
        F.lit(settings.niter).alias("niter"),
        F.lit(settings.burnin).alias("burnin"),
        F.lit(settings.ci_level).alias("ci_level"),
        F.lit(settings.backtest_min_train).alias("backtest_min_train"),
        F.lit(settings.backtest_horizon).alias("backtest_horizon"),
        F.lit(settings.backtest_step).alias("backtest_step"),
        F.array(*[F.lit(c) for c in settings.proxy_cols]).alias("proxy_cols"),
        F.array(*[F.lit(c) for c in settings.sku_names]).alias("sku_names"),
    )


def panel_context(spark: SparkSession, panel: DataFrame, settings: S.StudySettings, validate: bool = True) -> StudyContext:
    """One study per series of a panel under one set of settings.

    ``panel`` has ``series_id, date`` and the four measures. Unless ``validate`` is off,
    series that fail the panel checks are left out. The panel is computed once, as every check reads it.
    """
    ctx = StudyContext(materialize(panel), None) if validate else StudyContext(None, None, materialize(P.with_row_index(panel)))
    ctx.studies = default_studies(spark, ctx.valid.select("series_id").distinct(), settings)
    return ctx


def panel_lift(spark: SparkSession, panel: DataFrame, settings: S.StudySettings, validate: bool = True) -> DataFrame:
    """Deterministic monthly lift of every series of a panel (see :func:`panel_context`)."""
    ctx = panel_context(spark, panel, settings, validate)
    return FD.lift_only(ctx, FM.deterministic(ctx))


def _exposed_panel(spark, root, before: dt.datetime | None = None) -> DataFrame:
    """The member-built panel of the markets that carry the launch, each a series."""
    panel = build_member_panel(spark, root, before)
    markets = read_table(spark, root, "markets").where(F.col("kind") == "exposed").select("market_id")
    return panel.join(markets, "market_id", "left_semi").withColumnRenamed("market_id", "series_id")


def market_lift_from_members(spark, root, before: dt.datetime | None = None):
    """Lift of every exposed market from its member-built panel with default settings."""
    lift = panel_lift(spark, _exposed_panel(spark, root, before), S.StudySettings())
    return lift.select(F.col("study_id").alias("market_id"), "month", "delta_mean", "delta_lower",
                       "delta_upper", "prob_positive")


def lift_by_area(spark, root):
    """Monthly lift of all exposed markets together, by country and by region."""
    ctx = panel_context(spark, _exposed_panel(spark, root), S.StudySettings())
    draws = FD.monthly_lift_draws(ctx, FM.deterministic(ctx))
    return MK.area_lift(draws.withColumnRenamed("study_id", "market_id"), read_table(spark, root, "markets"))


def restated_lift(spark, root, before: dt.datetime = dt.datetime(2025, 7, 1)):
    """Every market's monthly lift as known ``before`` a report and as known now, and the change."""
    def lift(name, until=None):
        return market_lift_from_members(spark, root, until).select("market_id", "month", F.col("delta_mean").alias(name))

    both = lift("delta_then", before).join(lift("delta_now"), ["market_id", "month"], "full")
    return both.withColumn("change_hl", F.round(F.col("delta_now") - F.col("delta_then"), 3))


def _clean_lines(spark, root) -> DataFrame:
    current = MB.dedupe_member_sales(read_table(spark, root, "member_sales"))
    return MB.clean_lines(MB.classify_lines(current, read_table(spark, root, "products"), read_table(spark, root, "markets")))


def unit_slips(spark, root, out: str | None = None):
    """Clean sales lines that were reported 100 times too large, with their typical and corrected volume.

    Writes all clean lines with these corrected, to build member panels from.
    """
    marked = materialize(MK.with_typical_volume(_clean_lines(spark, root)))
    with sinks.new_version(spark, out or output_dir(spark, "unit_slips")) as version:
        sinks.write_table(MK.corrected_volume(marked).select(*MB.LINE_COLUMNS), f"{version}/clean_lines")
    return marked.where("is_slip").select(
        "line_id", "market_id", "month", "item_code", "outlet_code", "volume_hl", "typical_hl",
        (F.col("volume_hl") / MK.SLIP_FACTOR).alias("corrected_hl"),
    )


def match_controls(spark, root, launch: dt.date = S.StudySettings.launch_date):
    """The control market whose sales moved most like each exposed market's before the launch."""
    volumes = materialize(CT.volumes_before(_clean_lines(spark, root), read_table(spark, root, "products"), launch))
    return CT.match_controls(volumes, read_table(spark, root, "markets"))


def incremental_share(spark, root):
    """How much of the new products' sales was additional in each market, and how much came from existing products."""
    return MK.incremental_share(_clean_lines(spark, root), read_table(spark, root, "products"), market_lift_from_members(spark, root))


# ---- Bayesian structural time-series fit ---------------------------------------------------


def _bayes(spark, root, phases=("backtest", "impact"), store: str | None = None) -> BayesianRun:
    return BayesianRun(_ctx(spark, root, phases), phases, store=store)


def fit_windows(spark, root):
    """Fit every window of every study; one row per window with its outcome and posterior means."""
    return _bayes(spark, root).window_summary()


def fitted_values(spark, root):
    """Posterior mean in-sample fit over the kept training months of every fitted window."""
    return _bayes(spark, root).fitted


def forecast_draws(spark, root):
    """Joint predictive draws in hectolitres per fitted window, forecast month and target."""
    d = _bayes(spark, root).draws_hl
    return d.select(*d.columns, F.size("draws_hl").alias("n_draws"))


def backtest_study(spark, root):
    """Fit every backtest fold, score it and summarise accuracy per study, step and target."""
    return _bayes(spark, root, ("backtest",)).backtest().horizon


def bayesian_backtest_rows(spark, root, out: str | None = None):
    """Scored forecasts of every fold, from the Bayesian fit.

    Writes them as CSV per study, with the summary per horizon step, the checks on it, and the
    folds that were skipped or failed.
    """
    run = _bayes(spark, root, ("backtest",))
    table = materialize(run.backtest().table)
    horizon = BT.horizon_summary(table)
    out = out or output_dir(spark, "bayesian_backtest")
    sinks.write_csv(table, f"{out}/backtest_csv", partition_by=["study_id"])
    sinks.write_table(horizon, f"{out}/horizon_summary")
    sinks.write_table(BT.backtest_gates(horizon, BT.fold_r2_summary(table)), f"{out}/backtest_gates")
    sinks.write_table(run.window_summary().where("outcome != 'fitted'"), f"{out}/not_fitted")
    return table


def measure_lift(spark, root):
    """Monthly lift and product attribution of every study from rolling-window refits."""
    return _bayes(spark, root, ("impact",)).impact().table.select(*IM.IMPACT_COLUMNS)


def cumulative_lift(spark, root, out: str | None = None):
    """Total volume each launch has added since it began, against a baseline from before the launch alone.

    Also writes which studies were skipped or failed, and why.
    """
    ctx = _ctx(spark, root)
    found = MT.cumulative_lift(ctx.valid, ctx.studies)
    set_aside = ctx.studies.select("study_id").join(found.windows, "study_id", "left").fillna("invalid_panel", ["outcome"])
    with sinks.new_version(spark, out or output_dir(spark, "cumulative_lift")) as version:
        sinks.write_table(set_aside.where("outcome != 'fitted'"), f"{version}/not_fitted")
    return found.table.select(
        "study_id", "month", F.col("actual_mean").alias("cum_actual"), F.col("delta_mean").alias("cum_mean"),
        F.col("delta_lower").alias("cum_lower"), F.col("delta_upper").alias("cum_upper"), "prob_positive",
    )


def write_study_outputs(spark, ctx: StudyContext, run, out: str) -> dict:
    """Write everything a study run delivers under ``out``.

    Validated panel and issues; the backtest rows (parquet and CSV per study), horizon
    summary and gates; the impact table (parquet) and its flat CSV; and one table per
    report chart.
    """
    schemas = {}

    def keep(name, df):
        schemas[name] = df.schema
        return df

    sinks.write_table(keep("issues", ctx.issues), f"{out}/issues")
    sinks.write_table(keep("valid_panel", ctx.valid), f"{out}/valid_panel")
    bt = run.backtest()
    table = materialize(bt.table)
    horizon = materialize(bt.horizon)
    sinks.write_table(keep("backtest", table), f"{out}/backtest", partition_by=["study_id"])
    sinks.write_csv(table, f"{out}/backtest_csv", partition_by=["study_id"])
    sinks.write_table(horizon, f"{out}/horizon_summary")
    sinks.write_table(keep("backtest_gates", bt.gates), f"{out}/backtest_gates")
    imp = run.impact()
    impact = materialize(imp.table)
    sinks.write_table(keep("impact_table", impact), f"{out}/impact_table", partition_by=["study_id"])
    sinks.write_csv(IM.impact_wide(impact), f"{out}/impact_csv", partition_by=["study_id"])
    reports = {
        "report_lift": RP.report_lift(impact),
        "report_attribution": RP.report_attribution(imp.allocation, impact),
        "report_fit_quality": RP.report_fit_quality(impact, imp.grades),
        "report_backtest_fit": RP.report_backtest_fit(table),
        "report_mape": RP.report_mape(horizon),
        "report_coverage": RP.report_coverage(horizon, ctx.studies),
        "report_fold_r2": RP.report_fold_r2(table),
    }
    for name, df in reports.items():
        sinks.write_table(df, f"{out}/reports/{name}")
    sinks.write_table(keep("windows", run.window_summary()), f"{out}/windows")
    return schemas


def study_summary(spark, ctx: StudyContext, out: str, schemas: dict) -> DataFrame:
    """One row per study from the written outputs of a study run (read with their schemas).

    Tells whether its panel was usable, what became of its windows, its months of lift, and how many
    backtest checks failed (NULL without backtest rows).
    """
    def rd(name):
        return spark.read.schema(schemas[name]).parquet(f"{out}/{name}")

    w = rd("windows").groupBy("study_id").agg(
        F.count_if(F.col("outcome") == "fitted").alias("windows_fitted"),
        F.count_if(F.col("outcome") == "failed").alias("windows_failed"),
        F.count_if(~F.col("outcome").isin("fitted", "failed")).alias("windows_skipped"),
    )
    i = rd("impact_table").groupBy("study_id").agg(F.count(F.lit(1)).alias("months_of_lift"))
    g = rd("backtest_gates").groupBy("study_id").agg(F.count_if(~F.col("passed")).cast("int").alias("gates_failed"))
    ok = rd("valid_panel").select("series_id").distinct().withColumn("panel_ok", F.lit(True))
    s = ctx.studies.select("study_id", "series_id").join(ok, "series_id", "left")
    j = s.join(w, "study_id", "left").join(i, "study_id", "left").join(g, "study_id", "left")
    counts = ["windows_fitted", "windows_failed", "windows_skipped", "months_of_lift"]
    return j.select(
        "study_id", F.coalesce("panel_ok", F.lit(False)).alias("panel_ok"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("int").alias(c) for c in counts], "gates_failed",
    )


def run_study(spark, root, out: str | None = None, strict: bool = False):
    """Whole study run: validate, backtest, lift, attribution, exports and reports; one row per study.

    All windows of both phases are fitted in one pass through the fit store under ``out``. The
    outputs become the current version there once all are written. With ``strict``, a study without
    any month of lift stops the run instead, and the earlier version stays.
    """
    out = out or output_dir(spark, "study_run")
    ctx = _ctx(spark, root)
    run = BayesianRun(ctx, store=f"{out}/fits")
    with sinks.new_version(spark, out) as version:
        summary = study_summary(spark, ctx, version, write_study_outputs(spark, ctx, run, version))
        if strict:
            stop_without_lift(ctx.studies, summary.where("months_of_lift > 0"))
    return summary


def resume_study_run(spark, root, out: str | None = None):
    """Restart a study run that stopped after its backtest fits.

    The first run fitted only the backtest windows into the fit store; the restart
    reuses them, fits only the impact windows, and finishes the run. Returns the
    impact table, which equals that of an uninterrupted run.
    """
    out = out or output_dir(spark, "resumed_run")
    store = f"{out}/fits"
    ctx = _ctx(spark, root)
    BayesianRun(ctx, ("backtest",), store=store).output
    run = BayesianRun(ctx, ("backtest", "impact"), store=store)
    with sinks.new_version(spark, out) as version:
        schemas = write_study_outputs(spark, ctx, run, version)
    return spark.read.schema(schemas["impact_table"]).parquet(f"{version}/impact_table").select(*IM.IMPACT_COLUMNS)


# ---- any number of targets -----------------------------------------------------------------

PRODUCT_COLUMNS = ["study_id", "month", "sku_pos", "sku", "target", "weight", "delta"]


def many_target_lift_from_draws(spark, root):
    """Monthly lift by new product from delivered draws, for studies with any number of targets."""
    tables = [read_table(spark, root, f"target_{name}") for name in ("panel", "studies", "draws", "fitted")]
    return MT.from_delivered_draws(*tables).select(
        *PRODUCT_COLUMNS, "share", "delta_mean", "delta_lower", "delta_upper", "prob_positive", "r2"
    )


def many_target_lift(spark, root, out: str | None = None, strict: bool = False):
    """Monthly lift by new product from the Bayesian fit, for studies with any number of targets.

    Publishes a new version under ``out``: the ``lift`` table and, in ``windows``, what became of every
    window: skipped, failed, or fitted and whether its chains have converged. With ``strict``, a study
    without any month of lift stops the job, and the earlier version stays current.
    """
    studies = read_table(spark, root, "target_studies")
    found = MT.from_bayesian_fit(read_table(spark, root, "target_panel"), studies)
    table = found.table.select(
        *PRODUCT_COLUMNS, "delta_mean", "delta_lower", "delta_upper", "actual_mean", "rhat", "converged"
    )
    out = out or output_dir(spark, "many_target_lift")
    with sinks.new_version(spark, out) as version:
        sinks.write_table(table, f"{version}/lift")
        sinks.write_table(found.windows, f"{version}/windows")
        lift = spark.read.schema(table.schema).parquet(f"{version}/lift")
        if strict:
            stop_without_lift(studies, lift)
    return lift


def stop_without_lift(studies: DataFrame, lift: DataFrame) -> None:
    """Raise an error that names the first studies without any month of lift."""
    without = studies.join(lift, "study_id", "left_anti").select("study_id").orderBy("study_id").limit(20).collect()
    if without:
        raise ValueError(f"studies without any month of lift (the first 20): {[r['study_id'] for r in without]}")
