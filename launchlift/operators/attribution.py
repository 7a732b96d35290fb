"""Attribution of the mean lift to the new products.

Each configured product is paired with one target by position. Weights come from a
minimum-variance split of the targets' in-sample residuals, with a Ledoit-Wolf shrunk
covariance; for two targets the shrinkage, eigenvalue check and weights are closed-form
column expressions. :func:`shrunk_matrix` and :func:`split_weights` are the same for any number.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from launchlift import settings as S


def residuals(fitted_hl: DataFrame, windows: DataFrame, valid: DataFrame) -> DataFrame:
    """Panel value minus fit of both targets, per impact window and kept month.

    Only months with fits of both targets count; windows with fewer than two such
    months yield no rows.
    """
    f = fitted_hl.where(F.col("phase") == "impact").groupBy("study_id", "window_end", "date").agg(
        F.first(F.when(F.col("grp") == "proxy_A", F.col("fitted")), ignorenulls=True).alias("fit_A"),
        F.first(F.when(F.col("grp") == "proxy_B", F.col("fitted")), ignorenulls=True).alias("fit_B"),
    ).where(F.col("fit_A").isNotNull() & F.col("fit_B").isNotNull())
    w = windows.where(F.col("phase") == "impact").select("study_id", "window_end", "series_id")
    p = valid.select("series_id", "date", "proxy_A", "proxy_B")
    r = f.join(w, ["study_id", "window_end"]).join(p, ["series_id", "date"]).select(
        "study_id", "window_end", "date",
        (F.col("proxy_A") - F.col("fit_A")).alias("e_A"),
        (F.col("proxy_B") - F.col("fit_B")).alias("e_B"),
    )
    n = F.count(F.lit(1)).over(Window.partitionBy("study_id", "window_end"))
    return r.withColumn("_n", n).where(F.col("_n") >= 2).drop("_n")


def shrunk_covariance(res: DataFrame) -> DataFrame:
    """Ledoit-Wolf shrunk covariance of the two residual columns of every window."""
    w = Window.partitionBy("study_id", "window_end")
    c = res.select(
        "study_id", "window_end",
        (F.col("e_A") - F.avg("e_A").over(w)).alias("xa"),
        (F.col("e_B") - F.avg("e_B").over(w)).alias("xb"),
    )
    agg = c.groupBy("study_id", "window_end").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("xa") * F.col("xa")).alias("saa"),
        F.sum(F.col("xb") * F.col("xb")).alias("sbb"),
        F.sum(F.col("xa") * F.col("xb")).alias("sab"),
        F.sum(F.pow(F.col("xa") * F.col("xa") + F.col("xb") * F.col("xb"), 2)).alias("q"),
    )
    n = F.col("n").cast("double")
    caa, cbb, cab = F.col("saa") / n, F.col("sbb") / n, F.col("sab") / n
    p = 2.0
    m = (caa + cbb) / p
    d2 = ((caa - m) ** 2 + (cbb - m) ** 2 + 2 * cab**2) / p
    frob = caa**2 + cbb**2 + 2 * cab**2
    b2 = (F.col("q") / n - frob) / (n * p)
    lo = F.least(b2, d2)
    lam = F.when(lo <= 0, F.lit(0.0)).otherwise(lo / d2)
    out = agg.select("study_id", "window_end", F.col("n").cast("int").alias("n_months"),
                     caa.alias("caa"), cbb.alias("cbb"), cab.alias("cab"), m.alias("m"), lam.alias("shrinkage"))
    return out.select(
        "study_id", "window_end", "n_months", "shrinkage",
        ((1 - F.col("shrinkage")) * F.col("caa") + F.col("shrinkage") * F.col("m")).alias("w_aa"),
        ((1 - F.col("shrinkage")) * F.col("cab")).alias("w_ab"),
        ((1 - F.col("shrinkage")) * F.col("cbb") + F.col("shrinkage") * F.col("m")).alias("w_bb"),
    )


def attribution_weights(cov: DataFrame) -> DataFrame:
    """Minimum-variance weights ``W^-1 1 / (1' W^-1 1)`` for two targets.

    A ridge of 1e-6 is added to the diagonal when the smaller eigenvalue is not
    positive; if ``a + b - 2c`` is still 0 the weights are proportional to ``W 1``.
    Weights sum to one and are not clipped.
    """
    a, b, c = F.col("w_aa"), F.col("w_bb"), F.col("w_ab")
    eig = (a + b) / 2 - F.sqrt(((a - b) / 2) ** 2 + c**2)
    ridge = eig <= 0
    t = cov.select(
        "study_id", "window_end", ridge.alias("ridge_added"),
        F.when(ridge, a + S.RIDGE).otherwise(a).alias("a"),
        F.when(ridge, b + S.RIDGE).otherwise(b).alias("b"),
        c.alias("c"),
    )
    a, b, c = F.col("a"), F.col("b"), F.col("c")
    den = a + b - 2 * c
    wa = F.when(den != 0, (b - c) / den).otherwise((a + c) / (a + b + 2 * c))
    return t.select("study_id", "window_end", wa.alias("weight_A"), (1 - wa).alias("weight_B"), "ridge_added")


def allocate_lift(lift: DataFrame, weights: DataFrame, studies: DataFrame) -> DataFrame:
    """Each product's share of the month's mean lift, by the weight of its paired target."""
    prods = studies.select(
        "study_id", "proxy_cols", F.posexplode("sku_names").alias("pos", "sku")
    ).select(
        "study_id", "sku", (F.col("pos") + 1).cast("int").alias("sku_pos"),
        F.get(F.col("proxy_cols"), F.col("pos")).alias("grp"),
    )
    j = lift.select("study_id", "window_end", "month", "delta_mean").join(
        weights, ["study_id", "window_end"]
    ).join(prods, "study_id")
    weight = F.when(F.col("grp") == "proxy_A", F.col("weight_A")).when(
        F.col("grp") == "proxy_B", F.col("weight_B")
    )
    delta = F.col("weight") * F.col("delta_mean")
    share = F.when(F.abs(F.col("delta_mean")) < S.SHARE_ZERO_LIFT, F.col("weight")).otherwise(
        delta / F.col("delta_mean")
    )
    return j.withColumn("weight", weight).select(
        "study_id", "window_end", "month", "sku", "sku_pos", "weight", delta.alias("delta"), share.alias("share")
    )


def coherence_check(alloc: DataFrame, lift: DataFrame) -> DataFrame:
    s = alloc.groupBy("study_id", "month").agg(F.sum("delta").alias("sum_delta"))
    j = s.join(lift.select("study_id", "month", "delta_mean"), ["study_id", "month"])
    err = F.abs(F.col("sum_delta") - F.col("delta_mean"))
    return j.select("study_id", "month", err.alias("coherence_err"), (err < S.COHERENCE_TOL).alias("coherent"))


def shrunk_matrix(residuals: np.ndarray) -> np.ndarray:
    """Ledoit-Wolf shrunk covariance of residuals with a row per month and a column per target."""
    n, p = residuals.shape
    x = residuals - residuals.mean(axis=0)
    cov = x.T @ x / n
    mean = np.trace(cov) / p
    away = ((cov - mean * np.eye(p)) ** 2).sum() / p
    noise = (((x**2).sum(axis=1) ** 2).mean() - (cov**2).sum()) / (n * p)
    shrinkage = min(noise, away) / away if min(noise, away) > 0 else 0.0
    return (1 - shrinkage) * cov + shrinkage * mean * np.eye(p)


def split_weights(cov: np.ndarray) -> np.ndarray:
    """Minimum-variance weights, which sum to one; a ridge or the pseudo-inverse if there is no inverse."""
    if np.linalg.eigvalsh(cov)[0] <= 0:
        cov = cov + S.RIDGE * np.eye(len(cov))
    try:
        raw = np.linalg.solve(cov, np.ones(len(cov)))
    except np.linalg.LinAlgError:
        raw = np.linalg.pinv(cov) @ np.ones(len(cov))
    return raw / raw.sum()


_RESIDUAL_CTES = """
fits AS (
    SELECT study_id, window_end, date,
           any_value(fitted) FILTER (WHERE grp = 'proxy_A') AS fit_a,
           any_value(fitted) FILTER (WHERE grp = 'proxy_B') AS fit_b
    FROM fitted_hl WHERE phase = 'impact' GROUP BY study_id, window_end, date
),
res_all AS (
    SELECT x.study_id, x.window_end, x.date, v.proxy_A - x.fit_a AS e_A, v.proxy_B - x.fit_b AS e_B,
           count(*) OVER (PARTITION BY x.study_id, x.window_end) AS n
    FROM fits x
    JOIN trimmed t ON t.study_id = x.study_id AND t.phase = 'impact' AND t.train_end = x.window_end
    JOIN valid v ON v.series_id = t.series_id AND v.date = x.date
    WHERE x.fit_a IS NOT NULL AND x.fit_b IS NOT NULL
),
res AS (SELECT study_id, window_end, date, e_A, e_B FROM res_all WHERE n >= 2),
centred_res AS (
    SELECT study_id, window_end,
           e_A - avg(e_A) OVER (PARTITION BY study_id, window_end) AS xa,
           e_B - avg(e_B) OVER (PARTITION BY study_id, window_end) AS xb
    FROM res
),
moments AS (
    SELECT study_id, window_end, count(*) AS n, avg(xa * xa) AS caa, avg(xb * xb) AS cbb, avg(xa * xb) AS cab,
           avg(power(xa * xa + xb * xb, 2)) AS q
    FROM centred_res GROUP BY study_id, window_end
),
targets_lw AS (SELECT *, (caa + cbb) / 2 AS m FROM moments),
distances AS (
    SELECT *, (power(caa - m, 2) + power(cbb - m, 2) + 2 * power(cab, 2)) / 2 AS d2,
           (q - (power(caa, 2) + power(cbb, 2) + 2 * power(cab, 2))) / (n * 2) AS b2
    FROM targets_lw
),
shrunk AS (
    SELECT study_id, window_end, n, m, caa, cbb, cab,
           CASE WHEN least(b2, d2) <= 0 THEN 0.0 ELSE least(b2, d2) / d2 END AS lam
    FROM distances
),
cov AS (
    SELECT study_id, window_end, CAST(n AS INTEGER) AS n_months, lam AS shrinkage,
           (1 - lam) * caa + lam * m AS w_aa, (1 - lam) * cab AS w_ab, (1 - lam) * cbb + lam * m AS w_bb
    FROM shrunk
),
ridged AS (
    SELECT study_id, window_end, smallest <= 0 AS ridge_added,
           CASE WHEN smallest <= 0 THEN w_aa + 1e-6 ELSE w_aa END AS a,
           CASE WHEN smallest <= 0 THEN w_bb + 1e-6 ELSE w_bb END AS b, w_ab AS c
    FROM (SELECT *, (w_aa + w_bb) / 2 - sqrt(power((w_aa - w_bb) / 2, 2) + power(w_ab, 2)) AS smallest FROM cov)
),
weights AS (
    SELECT study_id, window_end, ridge_added,
           CASE WHEN a + b - 2 * c <> 0 THEN (b - c) / (a + b - 2 * c) ELSE (a + c) / (a + b + 2 * c) END AS weight_A
    FROM ridged
)"""


def _attribution_sql(select: str) -> str:
    from launchlift.operators.sampler_runs import fitted_sql

    return fitted_sql(_RESIDUAL_CTES + select)


# Reference SQL (DuckDB, over the delivered tables as views) of residuals, the
# Ledoit-Wolf shrunk covariance and the minimum-variance weights from delivered fits;
# the test suite compares the Spark results with it.
RESIDUALS_SQL = _attribution_sql("""
SELECT study_id, window_end, date, e_A, e_B FROM res
""")

SHRUNK_COVARIANCE_SQL = _attribution_sql("""
SELECT study_id, window_end, n_months, shrinkage, w_aa, w_ab, w_bb FROM cov
""")

ATTRIBUTION_WEIGHTS_SQL = _attribution_sql("""
SELECT study_id, window_end, weight_A, 1 - weight_A AS weight_B, ridge_added FROM weights
""")


def _allocation_sql(select: str) -> str:
    from launchlift.operators.lift import LIFT_ROWS_SQL
    from launchlift.operators.sampler_runs import fitted_sql

    return fitted_sql(_RESIDUAL_CTES + "," + LIFT_ROWS_SQL + """,
prods AS (
    SELECT study_id, proxy_cols, unnest(sku_names) AS sku, unnest(generate_series(1, len(sku_names))) AS sku_pos
    FROM studies
),
alloc AS (
    SELECT l.study_id, l.month, p.sku, CAST(p.sku_pos AS INTEGER) AS sku_pos, l.delta_mean,
           CASE p.proxy_cols[p.sku_pos] WHEN 'proxy_A' THEN w.weight_A WHEN 'proxy_B' THEN 1 - w.weight_A END AS weight
    FROM lift_rows l
    JOIN weights w ON w.study_id = l.study_id AND w.window_end = l.window_end
    JOIN prods p ON p.study_id = l.study_id
),
shares AS (
    SELECT *, weight * delta_mean AS delta,
           CASE WHEN abs(delta_mean) < 1e-6 THEN weight ELSE weight * delta_mean / delta_mean END AS share
    FROM alloc
)
""" + select)


ALLOCATE_LIFT_SQL = _allocation_sql("""
SELECT study_id, month, sku, sku_pos, weight, delta, share FROM shares
""")

COHERENCE_CHECK_SQL = _allocation_sql("""
SELECT study_id, month, abs(sum(delta) - any_value(delta_mean)) AS coherence_err,
       abs(sum(delta) - any_value(delta_mean)) < 0.01 AS coherent
FROM shares GROUP BY study_id, month
""")
