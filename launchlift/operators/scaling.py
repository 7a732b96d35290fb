"""Per-window scaling statistics, the control fallback, z-scores and window status.

Statistics use a window's untrimmed training months only, so values in forecast months
never leak into the scaling. A series has few months, so it travels as one row of arrays to its
windows, each of which takes its statistics from a slice: no window is spread out into rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchlift import settings as S
from launchlift.functions.columns import array_mean, array_variance, months_between_int
from launchlift.operators.windows import WINDOW_KEY



def _fallback():
    """The fallback regressor: the mean of the two proxies."""
    return (F.col("proxy_A") + F.col("proxy_B")) / 2


def window_facts(windows: DataFrame, valid: DataFrame) -> DataFrame:
    """One row per window with its training statistics, fallback flag and status.

    ``sd_*`` are sample standard deviations (n - 1) over all training months. The
    control falls back to the proxies' mean when its deviation is below the floor or
    undefined. ``status`` is the first reason that applies: ``too_few_rows`` (impact
    windows under 18 raw months), ``constant_target``, ``constant_fallback``,
    ``too_few_trimmed`` (under 18 kept months), ``missing_forecast_rows``, else ``ok``.
    """
    months = F.struct("row_index", "proxy_A", "proxy_B", "control_market")
    series = valid.groupBy("series_id").agg(F.min("date").alias("_first"), F.array_sort(F.collect_list(months)).alias("_months"))
    before = F.greatest(months_between_int(F.col("train_start"), F.col("_first")), F.lit(0))
    f = windows.join(series, "series_id").withColumn("_raw", F.slice("_months", before + 1, F.col("n_raw")))
    values = {
        "A": lambda m: m["proxy_A"], "B": lambda m: m["proxy_B"], "C": lambda m: m["control_market"],
        "F": lambda m: (m["proxy_A"] + m["proxy_B"]) / 2,
    }
    stats = {}
    for name, value in values.items():
        stats |= {f"mu_{name}": array_mean(F.transform("_raw", value)), f"sd_{name}": F.sqrt(array_variance(F.transform("_raw", value)))}
    last = F.add_months("_first", F.size("_months") - 1)
    stats["n_forecast_rows"] = F.size(F.filter("forecast_dates", lambda d: d.between(F.col("_first"), last)))
    f = f.select(*windows.columns, *[c.alias(name) for name, c in stats.items()])
    def low(c):
        return F.col(c).isNull() | (F.col(c) < F.lit(S.MIN_STD))

    fallback = low("sd_C")
    status = (
        F.when((F.col("phase") == "impact") & (F.col("n_raw") < S.MIN_WINDOW_ROWS), F.lit("too_few_rows"))
        .when(low("sd_A") | low("sd_B"), F.lit("constant_target"))
        .when(fallback & low("sd_F"), F.lit("constant_fallback"))
        .when(F.col("n_train") < S.MIN_WINDOW_ROWS, F.lit("too_few_trimmed"))
        .when(F.coalesce(F.col("n_forecast_rows"), F.lit(0)) < F.col("n_forecast"), F.lit("missing_forecast_rows"))
        .otherwise(F.lit("ok"))
    )
    return f.select(
        "*",
        fallback.alias("is_fallback"),
        F.when(fallback, F.col("mu_F")).otherwise(F.col("mu_C")).alias("mu_X"),
        F.when(fallback, F.col("sd_F")).otherwise(F.col("sd_C")).alias("sd_X"),
        status.alias("status"),
    )


def window_status(facts: DataFrame) -> DataFrame:
    return facts.select(*WINDOW_KEY, "n_raw", "n_train", "status")


def training_stats(facts: DataFrame) -> DataFrame:
    """Mean and sample deviation of each target and the regressor, one row per variable."""
    return facts.select(
        *WINDOW_KEY,
        F.explode(
            F.array(
                F.struct(F.lit("proxy_A").alias("variable"), F.col("mu_A").alias("mu"), F.col("sd_A").alias("sigma"), F.lit(False).alias("is_fallback")),
                F.struct(F.lit("proxy_B").alias("variable"), F.col("mu_B").alias("mu"), F.col("sd_B").alias("sigma"), F.lit(False).alias("is_fallback")),
                F.struct(F.lit("control_market").alias("variable"), F.col("mu_X").alias("mu"), F.col("sd_X").alias("sigma"), F.col("is_fallback").alias("is_fallback")),
            )
        ).alias("s"),
    ).select(*WINDOW_KEY, "s.variable", "s.mu", "s.sigma", "s.is_fallback")


def _z(value, mu, sigma):
    return F.when(sigma.isNull() | (sigma == 0), F.lit(None).cast("double")).otherwise((value - mu) / sigma)


def scaled_rows(facts: DataFrame, rows: DataFrame) -> DataFrame:
    """Window rows with the regressor ``x`` (control or fallback) and z-scores.

    ``z_A``, ``z_B`` and ``z_x`` use the window's training statistics; they are NULL
    when the deviation is NULL or 0.
    """
    f = facts.select(*WINDOW_KEY, "is_fallback", "mu_A", "sd_A", "mu_B", "sd_B", "mu_X", "sd_X", "status")
    j = rows.join(f, WINDOW_KEY)
    x = F.when(F.col("is_fallback"), _fallback()).otherwise(F.col("control_market"))
    return j.select(
        *rows.columns,
        "is_fallback",
        "status",
        x.alias("x"),
        _z(F.col("proxy_A"), F.col("mu_A"), F.col("sd_A")).alias("z_A"),
        _z(F.col("proxy_B"), F.col("mu_B"), F.col("sd_B")).alias("z_B"),
        _z(x, F.col("mu_X"), F.col("sd_X")).alias("z_x"),
        "mu_A", "sd_A", "mu_B", "sd_B", "mu_X", "sd_X",
    )


def control_fallback(scaled: DataFrame) -> DataFrame:
    return scaled.select(*WINDOW_KEY, "date", "x", "is_fallback")


def zscore(scaled: DataFrame) -> DataFrame:
    """Long view of the z-scores: one row per window, month and variable."""
    return scaled.select(
        *WINDOW_KEY,
        "date",
        "role",
        F.explode(
            F.array(
                F.struct(F.lit("proxy_A").alias("variable"), F.col("proxy_A").alias("value"), F.col("z_A").alias("z")),
                F.struct(F.lit("proxy_B").alias("variable"), F.col("proxy_B").alias("value"), F.col("z_B").alias("z")),
                F.struct(F.lit("control_market").alias("variable"), F.col("x").alias("value"), F.col("z_x").alias("z")),
            )
        ).alias("v"),
    ).select(*WINDOW_KEY, "date", "v.variable", "role", "v.value", "v.z")


def window_inputs(scaled: DataFrame) -> DataFrame:
    """Model-ready rows of every fittable window: kept training months and forecast months."""
    ok = scaled.where((F.col("status") == "ok") & (F.col("in_fit") | (F.col("role") == "forecast")))
    fc = F.col("role") == "forecast"
    return ok.select(
        *WINDOW_KEY,
        "date",
        "role",
        "step",
        F.when(~fc, F.col("z_A")).alias("y_A"),
        F.when(~fc, F.col("z_B")).alias("y_B"),
        F.col("z_x").alias("x"),
    )


def _scaled_sql(select: str) -> str:
    from launchlift.operators.panel import with_valid_panel
    from launchlift.operators.windows import WINDOW_STATS_SQL

    return with_valid_panel(WINDOW_STATS_SQL + """,
window_months AS (
    SELECT t.study_id, t.phase, t.train_end AS window_end, v.date, 'train' AS role,
           v.proxy_A, v.proxy_B, v.control_market
    FROM trimmed t JOIN valid v ON v.series_id = t.series_id AND v.date BETWEEN t.train_start AND t.train_end
    UNION ALL
    SELECT t.study_id, t.phase, t.train_end, v.date, 'forecast', v.proxy_A, v.proxy_B, v.control_market
    FROM trimmed t, LATERAL (SELECT unnest(t.forecast_dates) AS d) f
    JOIN valid v ON v.series_id = t.series_id AND v.date = f.d
),
scaled AS (
    SELECT m.*, f.fallback,
           CASE WHEN f.fallback THEN (m.proxy_A + m.proxy_B) / 2 ELSE m.control_market END AS x,
           f.mu_a, f.sd_a, f.mu_b, f.sd_b,
           CASE WHEN f.fallback THEN f.mu_f ELSE f.mu_c END AS mu_x,
           CASE WHEN f.fallback THEN f.sd_f ELSE f.sd_c END AS sd_x
    FROM window_months m JOIN facts f USING (study_id, phase, window_end)
)
""" + select)


# Reference SQL (DuckDB, over the delivered tables as views) of the regressor and the
# z-scores of every window; the test suite compares the Spark results with it.
CONTROL_FALLBACK_SQL = _scaled_sql("""
SELECT study_id, phase, window_end, date, x, fallback AS is_fallback FROM scaled
""")

ZSCORE_SQL = _scaled_sql("""
SELECT study_id, phase, window_end, date, variable, role, value,
       CASE WHEN sigma IS NULL OR sigma = 0 THEN NULL ELSE (value - mu) / sigma END AS z
FROM (
    SELECT study_id, phase, window_end, date, role, 'proxy_A' AS variable, proxy_A AS value, mu_a AS mu, sd_a AS sigma FROM scaled
    UNION ALL SELECT study_id, phase, window_end, date, role, 'proxy_B', proxy_B, mu_b, sd_b FROM scaled
    UNION ALL SELECT study_id, phase, window_end, date, role, 'control_market', x, mu_x, sd_x FROM scaled
)
""")
