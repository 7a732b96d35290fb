"""Studies with any number of targets, from a panel with one row per series, month and measure.

A study's months are few (84 in seven years), so each study becomes one row whose arrays hold its
whole series. Every window is a slice of those arrays: statistics, scaling and status come from
expressions on the slice, and no window is spread out into rows until the model takes it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from launchlift import settings as S
from launchlift.functions.columns import array_mean, array_variance, is_month_start, month_span, months_between_int
from launchlift.operators import windows as W
from launchlift.operators.attribution import shrunk_matrix, split_weights
from launchlift.session import ship_package


def study_series(panel: DataFrame, studies: DataFrame) -> DataFrame:
    """``studies`` with their series as arrays, one row per study whose panel passes all checks.

    ``panel`` has ``series_id, month, measure, value``; a study's panel is what it holds of the study's
    targets, the control and the total. The checks are those of a wide panel: every month of the
    span is there once, no value is NULL or NaN, and no target nor the control is constant.
    Studies with more or fewer products than targets are left out. Adds ``first_month``,
    ``values`` (an array by target for each month), ``control`` and ``total``.
    """
    measures = F.concat("proxy_cols", F.array(F.lit(S.CONTROL_COLUMN), F.lit(S.ACTUAL_COLUMN)))
    paired = studies.where(F.size("sku_names") == F.size("proxy_cols"))
    wanted = paired.select("study_id", "series_id", F.posexplode(measures).alias("slot", "measure"))
    rows = panel.select("series_id", "month", "measure", "value").distinct()
    months = rows.join(wanted, ["series_id", "measure"]).groupBy("study_id", "month").agg(
        F.array_sort(F.collect_list(F.struct("slot", "value"))).alias("cells")
    )
    series = months.groupBy("study_id").agg(F.array_sort(F.collect_list(F.struct("month", "cells"))).alias("months"))
    p, first, last = F.size("proxy_cols"), F.element_at("months", 1)["month"], F.element_at("months", -1)["month"]
    slots = F.sequence(F.lit(0), p + 1)
    complete = F.forall(
        "months",
        lambda m: is_month_start(m["month"])
        & (F.transform(m["cells"], lambda c: c["slot"]) == slots)
        & F.forall(m["cells"], lambda c: c["value"].isNotNull() & ~F.isnan(c["value"])),
    )
    value = lambda slot: F.transform("months", lambda m: F.get(m["cells"], slot)["value"])
    deviates = lambda slot: F.sqrt(array_variance(value(slot))) >= S.MIN_STD
    usable = complete & (months_between_int(last, first) + 1 == F.size("months"))
    usable = usable & F.forall(F.sequence(F.lit(0), p), lambda k: F.coalesce(deviates(k), F.lit(False)))
    return paired.join(series, "study_id").where(usable).select(
        *paired.columns,
        first.alias("first_month"),
        F.transform("months", lambda m: F.transform(F.slice(m["cells"], F.lit(1), p), lambda c: c["value"])).alias("values"),
        value(p).alias("control"),
        value(p + 1).alias("total"),
    )


def _deviation(values: Column) -> Column:
    return F.sqrt(array_variance(values))


def _constant(deviation: Column) -> Column:
    return F.coalesce(deviation < S.MIN_STD, F.lit(True))


def wide_series(valid: DataFrame, studies: DataFrame) -> DataFrame:
    """The series of :func:`study_series` from a valid panel with a column for each of the two proxies."""
    month = F.struct("date", F.array(*S.PROXY_COLUMNS).alias("values"), S.CONTROL_COLUMN, S.ACTUAL_COLUMN)
    series = valid.groupBy("series_id").agg(F.array_sort(F.collect_list(month)).alias("months"))
    take = lambda field: F.transform("months", lambda m: m[field])
    return studies.withColumn("proxy_cols", F.array(*map(F.lit, S.PROXY_COLUMNS))).join(series, "series_id").select(
        *studies.columns, F.element_at("months", 1)["date"].alias("first_month"), take("values").alias("values"),
        take(S.CONTROL_COLUMN).alias("control"), take(S.ACTUAL_COLUMN).alias("total"),
    )


def impact_windows(series: DataFrame) -> DataFrame:
    """The rolling window of every analysis month of :func:`study_series` (see :func:`fit_ready`)."""
    ends = F.array("first_month", F.add_months("first_month", F.size("total") - 1))
    spans = series.select(F.col("study_id").alias("series_id"), F.explode(ends).alias("date"))
    months = W.rolling_windows(series.withColumn("series_id", F.col("study_id")), spans)
    return fit_ready(series, months.select("study_id", "train_start", "train_end", "n_raw", F.array("month").alias("later")))


def launch_windows(series: DataFrame) -> DataFrame:
    """One window for each study: all months before the launch, to forecast those from the launch on."""
    first, last = F.col("first_month"), F.add_months("first_month", F.size("total") - 1)
    launch = F.when(is_month_start(F.col("launch_date")), F.col("launch_date")).otherwise(F.add_months(F.trunc("launch_date", "month"), 1))
    s = series.select("study_id", first.alias("train_start"), last.alias("last"), launch.alias("launch"), "latest_analysis_month")
    before = F.least(F.greatest(months_between_int(F.col("launch"), F.col("train_start")), F.lit(0)), months_between_int(F.col("last"), F.col("train_start")) + 1)
    later = month_span(F.greatest("launch", "train_start"), F.least("last", "latest_analysis_month"))
    return fit_ready(series, s.select("study_id", "train_start", F.add_months("launch", -1).alias("train_end"), before.alias("n_raw"), later.alias("later")))


def fit_ready(series: DataFrame, windows: DataFrame) -> DataFrame:
    """``windows`` of :func:`study_series` with all that a fit needs.

    A window is ``study_id, train_start, train_end, n_raw`` and ``later``, the months to forecast, which
    follow it. ``status`` is the first reason against a fit, or ``ok``, as for two targets. ``mu`` and
    ``sigma`` are the targets' statistics over the whole window; ``y`` (by month and target, as
    observed) and ``x`` (standardised) belong to the months kept for the fit, which start at
    ``fit_start``. ``later_x`` is the regressor of the months to forecast and ``actuals`` their totals.
    """
    w = windows.join(series, "study_id")
    w = w.withColumn("before", F.greatest(months_between_int(F.col("train_start"), F.col("first_month")), F.lit(0)))
    whole = lambda c: F.slice(c, F.col("before") + 1, F.col("n_raw"))
    w = w.withColumn("raw", whole("values")).withColumn("is_fallback", _constant(_deviation(whole("control"))))
    fallback = F.transform("values", array_mean)
    w = w.withColumn("regressor", F.when(F.col("is_fallback"), fallback).otherwise(F.col("control")))
    targets = F.sequence(F.lit(0), F.size("proxy_cols") - 1)
    of_target = lambda k: F.transform("raw", lambda m: F.get(m, k))
    w = w.withColumns({
        "mu": F.transform(targets, lambda k: array_mean(of_target(k))),
        "sigma": F.transform(targets, lambda k: _deviation(of_target(k))),
        "mu_x": array_mean(whole("regressor")),
        "sd_x": _deviation(whole("regressor")),
        "n_train": W.trimmed_count(F.col("n_raw"), F.col("n_seasons")),
        "places": F.transform("later", lambda m: months_between_int(m, F.col("first_month"))),
    })
    status = (
        F.when(F.col("n_raw") < S.MIN_WINDOW_ROWS, F.lit("too_few_rows"))
        .when(F.exists("sigma", _constant), F.lit("constant_target"))
        .when(F.col("is_fallback") & _constant(F.col("sd_x")), F.lit("constant_fallback"))
        .when(F.col("n_train") < S.MIN_WINDOW_ROWS, F.lit("too_few_trimmed"))
        .when((F.size("places") == 0) | F.exists("places", lambda i: (i < 0) | (i >= F.size("total"))), F.lit("missing_forecast_rows"))
        .otherwise(F.lit("ok"))
    )
    skipped = F.col("n_raw") - F.col("n_train")
    ok = F.col("status") == "ok"
    kept = lambda c: F.when(ok, F.slice(c, F.col("before") + skipped + 1, F.col("n_train")))
    scaled = lambda v: (v - F.col("mu_x")) / F.col("sd_x")
    return w.withColumn("status", status).select(
        "study_id", F.lit("impact").alias("phase"), F.col("train_end").alias("window_end"), F.get("later", F.lit(0)).alias("month"),
        "n_raw", "n_train", "later", F.size("later").alias("n_forecast"), F.size("proxy_cols").alias("n_targets"), "niter", "burnin",
        "n_seasons", "status", F.col("proxy_cols").alias("targets"), "mu", "sigma",
        F.when(ok, F.add_months("first_month", F.col("before") + skipped)).alias("fit_start"),
        kept("values").alias("y"),
        F.transform(kept("regressor"), scaled).alias("x"),
        F.when(ok, F.transform("places", lambda i: scaled(F.get("regressor", i)))).alias("later_x"),
        F.transform("places", lambda i: F.when(i >= 0, F.get("total", i))).alias("actuals"),
    )


def model_rows(windows: DataFrame) -> DataFrame:
    """Rows of ok windows as the Bayesian fit takes them, but for the seed."""
    scaled = F.transform(
        F.arrays_zip("y", "x"),
        lambda m: F.struct(
            F.transform(F.arrays_zip(m["y"], F.col("mu"), F.col("sigma")), lambda v: (v["y"] - v["mu"]) / v["sigma"]).alias("y"), m["x"].alias("x")
        ),
    )
    later = F.transform("later_x", lambda x: F.struct(F.lit(None).cast("array<double>").alias("y"), x.alias("x")))
    months = F.concat(scaled, later)
    rows = windows.where("status = 'ok'").select(
        *W.WINDOW_KEY, "fit_start", "n_train", "targets", "niter", "burnin", "n_seasons", F.posexplode(months).alias("pos", "m")
    )
    train = F.col("pos") < F.col("n_train")
    return rows.select(
        *W.WINDOW_KEY,
        F.add_months("fit_start", F.col("pos")).alias("date"),
        F.when(train, F.lit("train")).otherwise(F.lit("forecast")).alias("role"),
        F.when(train, 0).otherwise(F.col("pos") - F.col("n_train") + 1).alias("step"),
        "targets", "m.y", "m.x", "niter", "burnin", "n_seasons",
    )


def counterfactual(windows: DataFrame, draws: DataFrame) -> DataFrame:
    """``study_id, window_end, month, vcf, vcf_mean``: the sum of all targets within each joint draw.

    ``draws`` has ``study_id, window_end, horizon_step, grp, draws``, standardised; ``month`` is the forecast
    one. Months that lack a target or whose targets have unequal numbers of draws are left out.
    """
    parts = draws.groupBy("study_id", "window_end", "horizon_step").agg(F.collect_list(F.struct("grp", "draws")).alias("parts"))
    w = windows.where("status = 'ok'").select("study_id", "window_end", "later", "targets", "mu", "sigma").join(parts, ["study_id", "window_end"])
    own = F.transform("targets", lambda t: F.get(F.filter("parts", lambda part: part["grp"] == t), F.lit(0))["draws"])
    w = w.withColumn("own", own).withColumn("n", F.size(F.get("own", F.lit(0))))
    w = w.where((F.col("n") > 0) & F.forall("own", lambda d: F.coalesce(F.size(d) == F.col("n"), F.lit(False))))
    add = lambda total, t: F.zip_with(total, t["own"], lambda a, d: a + d * t["sigma"] + t["mu"])
    vcf = F.aggregate(F.arrays_zip("own", "mu", "sigma"), F.array_repeat(F.lit(0.0), F.col("n")), add)
    month = F.get("later", F.col("horizon_step") - 1)
    return w.select("study_id", "window_end", month.alias("month"), vcf.alias("vcf")).withColumn("vcf_mean", array_mean(F.col("vcf")))


def accumulated(cf: DataFrame) -> DataFrame:
    """``cf`` with every month's draws added to those of the months before it, draw by draw."""
    months = cf.groupBy("study_id", "window_end").agg(F.array_sort(F.collect_list(F.struct("month", "vcf"))).alias("months"))

    def add(done, m):
        before = F.element_at(done, -1)["vcf"]
        total = F.when(F.size(done) > 0, F.zip_with(before, m["vcf"], lambda a, b: a + b)).otherwise(m["vcf"])
        return F.concat(done, F.array(F.struct(m["month"].alias("month"), total.alias("vcf"))))

    none = F.array().cast("array<struct<month:date,vcf:array<double>>>")
    rows = months.select("study_id", "window_end", F.inline(F.aggregate("months", none, add)))
    return rows.withColumn("vcf_mean", array_mean(F.col("vcf")))


def actuals(windows: DataFrame) -> DataFrame:
    """``study_id, month, actual`` of every forecast month, and ``actual_so_far``, the sum up to it."""
    rows = windows.select("study_id", "window_end", F.inline(F.arrays_zip(F.col("later").alias("month"), F.col("actuals").alias("actual"))))
    so_far = Window.partitionBy("study_id", "window_end").orderBy("month")
    return rows.withColumn("actual_so_far", F.sum("actual").over(so_far))


def attribute(windows: DataFrame, fitted: DataFrame) -> DataFrame:
    """``study_id, window_end, weights, r2`` by target of every ok window with a fit of all targets.

    ``fitted`` has ``study_id, window_end, date, grp, value``, standardised. The weights follow from
    the residuals of the months in which all targets have a fit, at least two.
    """
    ship_package(windows.sparkSession)
    key = ["study_id", "window_end"]
    fits = fitted.groupBy(*key).agg(F.collect_list("date").alias("dates"), F.collect_list("grp").alias("grps"), F.collect_list("value").alias("fits"))
    own = windows.where("status = 'ok'").select(*key, "targets", "mu", "sigma", "fit_start", "y").join(fits, key)
    place = F.transform("dates", lambda d: months_between_int(d, F.col("fit_start")))
    own = own.select(*key, "targets", "mu", "sigma", "y", place.alias("places"), "grps", "fits")

    def weigh(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            found = [weights_and_r2(*row) for row in part[["targets", "mu", "sigma", "y", "places", "grps", "fits"]].itertuples(index=False)]
            part = part[key].assign(weights=[f and f[0] for f in found], r2=[f and f[1] for f in found])
            yield part[[f is not None for f in found]]

    return own.mapInPandas(weigh, "study_id long, window_end date, weights array<double>, r2 array<double>")


def weights_and_r2(targets, mu, sigma, y, places, grps, fits) -> tuple[list[float], list[float | None]] | None:
    """Split weights and in-sample R2 of one window by target; none without enough fitted months."""
    y = np.array([*y], dtype=float)
    fit = np.full(y.shape, np.nan)
    places, grps, fits = np.asarray(places), np.asarray(grps), np.asarray(fits, dtype=float)
    inside = (places >= 0) & (places < len(y))
    for k, target in enumerate(targets):
        own = inside & (grps == target)
        fit[places[own], k] = fits[own]
    errors = y - (fit * np.asarray(sigma) + np.asarray(mu))
    whole = ~np.isnan(errors).any(axis=1)
    if whole.sum() < 2:
        return None
    r2 = []
    for k in range(len(targets)):
        at = ~np.isnan(errors[:, k])
        total = ((y[at, k] - y[at, k].mean()) ** 2).sum()
        r2.append(float(1 - (errors[at, k] ** 2).sum() / total) if total else None)
    return split_weights(shrunk_matrix(errors[whole])).tolist(), r2


def product_lift(lift: DataFrame, attributed: DataFrame, studies: DataFrame) -> DataFrame:
    """Columns of ``lift`` by product: its target, its weight, and its part of the mean lift.

    A month whose parts don't add up to the mean lift has no row.
    """
    parts = F.arrays_zip(F.col("sku_names").alias("sku"), F.col("proxy_cols").alias("target"), F.col("weights").alias("weight"), F.col("r2").alias("r2"))
    j = lift.join(attributed, ["study_id", "window_end"]).join(studies.select("study_id", "sku_names", "proxy_cols"), "study_id")
    adds_up = F.abs(F.aggregate("weights", F.lit(0.0), lambda a, w: a + w * F.col("delta_mean")) - F.col("delta_mean")) < S.COHERENCE_TOL
    rows = j.where(adds_up).select(*lift.columns, F.posexplode(parts).alias("pos", "part"))
    delta = F.col("part.weight") * F.col("delta_mean")
    share = F.when(F.abs("delta_mean") < S.SHARE_ZERO_LIFT, F.col("part.weight")).otherwise(F.try_divide(delta, F.col("delta_mean")))
    return rows.select(
        *lift.columns, (F.col("pos") + 1).cast("int").alias("sku_pos"), "part.sku", "part.target", "part.weight",
        delta.alias("delta"), share.alias("share"), "part.r2",
    )
